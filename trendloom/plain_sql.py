"""DuckDB reference implementations of the queries, used to check their results in tests.

The statements live in the `sql` directory next to each package's queries and favour readability
over speed. No job runs them. An `@name` placeholder expands to the parenthesized contents of
`name.sql`, or to a keyword list.
"""

import re
from pathlib import Path

from trendloom.functions import sentiment

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_WORD_LISTS = {
    "positive_english": sentiment.POSITIVE_ENGLISH,
    "positive_chinese": sentiment.POSITIVE_CHINESE,
    "negative_english": sentiment.NEGATIVE_ENGLISH,
    "negative_chinese": sentiment.NEGATIVE_CHINESE,
}


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL, fully expanded. It expects views named after the input tables."""
    if name in _WORD_LISTS:
        return str(list(_WORD_LISTS[name]))
    return expand_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Recursively expand every `@name` placeholder."""
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)
