"""Parse JSON values while preserving their type and original formatting.

When parsing to strings, `from_json` cannot distinguish `"[1]"` from `[1]`, and normalises `1.50`
to `1.5`. `tag_scalars` rewrites the JSON so that each value's type can be recovered from its string:

    string "abc"  ->  |abc          number 1.50  ->  1.50|

Booleans, nulls, objects and arrays are not tagged. Valid JSON stays valid, and invalid JSON stays
invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# `from_json` options that accept only standard JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Each match is anchored to the end of the previous one and consumes whole strings, so a colon
# inside a string is never mistaken for a key-value separator.
_UP_TO_SCALAR = rf'\G(?:"{_STRING_BODY}"|[^":]++|:(?!\s*+["\-0-9]))*+:\s*+'
_NUMBER_PARTS = r"^(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)"


def may_be_reformatted(value: Column) -> Column:
    """Return whether an untagged value, parsed as a string, may differ from its source text.

    `from_json` reformats objects, arrays, decimals and negative zero, and quotes numbers that
    overflow a double. The cheap checks skip the regex for most values.
    """
    is_decimal = value.contains(".") & value.rlike(r"^-?[0-9]+\.[0-9E-]+\z")
    return F.ascii(value).isin(*map(ord, '[{"')) | (value == "0") | is_decimal


def tag_scalars(json_text: Column | str) -> Column:
    """Tag the string and number values of every object in the JSON text."""
    pattern = f'({_UP_TO_SCALAR})(?:"({_STRING_BODY})"|({_NUMBER}))'
    return F.regexp_replace(json_text, pattern, '$1"$3|$2"')


def json_type(tagged: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, object or array."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith("|"), "string")
        .when(tagged.endswith("|"), "number")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .otherwise("boolean")
    )


def is_container(tagged: Column) -> Column:
    """Return whether a tagged value is an object or an array."""
    return F.regexp_like(tagged, F.lit(r"^[\[{]"))


def is_number(tagged: Column) -> Column:
    """Return whether a tagged value is a number."""
    return F.regexp_like(tagged, F.lit(r"^[-0-9]"))


def untag_value(tagged: Column) -> Column:
    """Strip the tag, returning a string's content or any other value's original text."""
    return F.regexp_replace(tagged, r"^([^|]*)\|", "$1")


def integer_part(number: Column) -> Column:
    """Return the digits of a JSON number truncated toward zero, avoiding float precision loss."""
    sign, whole, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = F.concat(whole, fraction)
    decimal_pos = F.length(whole) + F.coalesce(exponent.try_cast("double"), F.lit(0))
    # Cap the padding at 20 zeros, which is already enough to overflow a bigint.
    width = F.greatest(F.lit(0), F.least(decimal_pos, F.length(digits) + 20)).cast(
        "int"
    )
    return F.concat(sign, F.lit("0"), F.rpad(digits, width, "0"))
