"""Entry point for `python -m trendloom` and for spark-submit."""

from trendloom.cli import main

if __name__ == "__main__":
    main()
