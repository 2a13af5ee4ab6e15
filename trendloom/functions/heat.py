"""Parse heat (popularity) values from the text displayed on a trending list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chinese number units mapped to their base-10 exponents.
UNIT_EXPONENTS = {"万": 4, "亿": 8}

_DISPLAYED_NUMBER_PATTERN = rf"([0-9]+)(?:\.([0-9]+))? *([{''.join(UNIT_EXPONENTS)}]?)"


def heat(hot_count: Column | str) -> Column:
    """Return the heat stored in the topic table: all ASCII digits of the text as one bigint.

    Signs, decimal points and units are stripped like any other non-digit, so `4.8万` gives 48;
    use `shown_heat` for the displayed value. Returns 0 for null, no digits or overflow.
    """
    digits = F.concat(F.lit("0"), F.regexp_replace(hot_count, "[^0-9]+", ""))
    return F.coalesce(digits.try_cast("bigint"), F.lit(0))


def shown_heat(hot_count: Column | str) -> Column:
    """Parse the first number in the text, including decimals and unit: `4.8万+` gives 48000.

    Returns null if there is no number or it overflows a bigint. The decimal point is shifted with
    string operations, so no precision is lost regardless of the number of digits.
    """
    text = F.replace(hot_count, F.lit(","), F.lit(""))
    whole, fraction, unit = (
        F.regexp_extract(text, _DISPLAYED_NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    exponent = F.coalesce(
        *(F.when(unit == name, power) for name, power in UNIT_EXPONENTS.items()),
        F.lit(0),
    )
    return F.concat(whole, F.rpad(fraction, exponent, "0")).try_cast("bigint")


def exact_sum(values: Column) -> Column:
    """Sum bigints as decimal(38,0) to avoid overflow: one heat value can reach the bigint limit."""
    return F.sum(values.cast("decimal(28,0)"))
