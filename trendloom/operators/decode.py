"""Decode raw JSON messages into typed items.

A message is accepted if it starts with a valid JSON object whose known fields can all be converted.
Trailing text and unknown keys are ignored. For duplicate keys, the last value is used.

* `rank` and `first_crawled` accept a number, truncated toward zero, or a string of digits. They
  default to 0 when missing, null or empty.
* `title`, `hot_count` and `source` accept a string, or the literal text of a number or boolean.

A typed `from_json` schema would reject `"rank": "7"`, so every field is read as a string and then
cast. This is enough for nearly all messages, but a few are ambiguous: the string `"[a]"` looks
like an array, and the number `1.50` is normalized to `1.5`. Only those messages are parsed a
second time, with their scalars tagged (see `functions.json_values`).
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions import json_values
from trendloom.functions.reuse import reusable

NUMBER_FIELDS = ("rank", "first_crawled")
TEXT_FIELDS = ("title", "hot_count", "source")
KNOWN_FIELDS = NUMBER_FIELDS + TEXT_FIELDS

ITEM_COLUMNS = ("rank_num", "title", "hot_count", "first_crawled", "source")

_NESTED_FIELD_REASON = "a text field holds an object or array"
_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRING_SCHEMA = ", ".join(
    f"{name} string" for name in (*KNOWN_FIELDS, _CORRUPT_RECORD_COLUMN)
)


def decode_messages(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Add the item columns and a rejection `reason`, where null means the message is accepted.

    Supports batch and streaming input without a shuffle. If `lenient`, only the title and rank
    must be valid, and other invalid fields are treated as missing.
    """
    if lenient:
        fields = _lenient_fields("_plain", "_marked")
    else:
        fields = [*ITEM_COLUMNS, _rejection_reason("_plain", "_marked").alias("reason")]
    # A generator blocks predicate pushdown, which would duplicate the parse in each later filter.
    pushdown_barrier = F.inline(F.array(F.struct(*fields)))
    return (
        messages.withColumn("_plain", _parse(F.col("msg_value")))
        .withColumn("_marked", _reparse_if_ambiguous("_plain"))
        .select("*", *_item_columns("_plain", "_marked"))
        .select(*messages.columns, pushdown_barrier)
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the accepted rows from `decode_messages`, without the raw key and payload."""
    return decoded.filter(F.isnull("reason")).drop("reason", "msg_key", "msg_value")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected rows from `decode_messages`, with raw payload, position and reason."""
    return decoded.filter(F.isnotnull("reason")).drop(*ITEM_COLUMNS)


def without_accepted_text(decoded: DataFrame) -> DataFrame:
    """Keep the raw payload only for rejected messages, which greatly reduces row size."""
    raw_if_rejected = F.when(F.isnotnull("reason"), F.col("msg_value"))
    return decoded.drop("msg_key").withColumn("msg_value", raw_if_rejected)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into items and drop those that are malformed."""
    return filter_accepted(decode_messages(messages))


def without_malformed(messages: DataFrame) -> DataFrame:
    """Drop malformed messages and return the rest in their raw form."""
    return decode_messages(messages).filter(F.isnull("reason")).select(messages.columns)


def _parse(json_text: Column) -> Column:
    options = {
        **json_values.STRICT_JSON,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return F.from_json(json_text, _STRING_SCHEMA, options)


@reusable
def _reparse_if_ambiguous(first_parse: str) -> Column:
    """Return tagged fields if the first parse may have lost types or formatting, else null."""
    plain = F.col(first_parse)
    ambiguity_checks = [plain[name].contains(".") for name in NUMBER_FIELDS]
    ambiguity_checks += [
        json_values.may_be_reformatted(plain[name]) for name in TEXT_FIELDS
    ]
    return F.when(
        reduce(or_, ambiguity_checks), _parse(json_values.tag_scalars("msg_value"))
    )


@reusable
def _item_columns(first_parse: str, second_parse: str) -> tuple[Column, ...]:
    plain = F.col(first_parse)
    tagged = F.col(second_parse)
    text_cols = (
        F.coalesce(json_values.untag_value(tagged[name]), plain[name]).alias(name)
        for name in TEXT_FIELDS
    )
    return (
        _parse_integer(plain["rank"], tagged["rank"], "int").alias("rank_num"),
        _parse_integer(plain["first_crawled"], tagged["first_crawled"], "bigint").alias(
            "first_crawled"
        ),
        *text_cols,
    )


@reusable
def _rejection_reason(first_parse: str, second_parse: str) -> Column:
    tagged = F.col(second_parse)
    is_nested = reduce(
        or_, (json_values.is_container(tagged[name]) for name in TEXT_FIELDS)
    )
    return (
        _basic_rejection_reason(F.col(first_parse))
        .when(F.isnull("first_crawled"), "first_crawled is not a 64-bit integer")
        .when(is_nested, _NESTED_FIELD_REASON)
    )


def _basic_rejection_reason(plain: Column) -> Column:
    return (
        F.when(F.isnull("msg_value"), "no value")
        .when(
            plain.isNull() | plain[_CORRUPT_RECORD_COLUMN].isNotNull(),
            "not a JSON object",
        )
        .when(F.isnull("rank_num"), "rank is not a 32-bit integer")
    )


def _lenient_fields(first_parse: str, second_parse: str) -> list[Column]:
    is_nested = {
        name: json_values.is_container(F.col(second_parse)[name])
        for name in TEXT_FIELDS
    }
    fields = {name: F.col(name) for name in ITEM_COLUMNS}
    fields |= {
        name: F.when(is_nested[name], None).otherwise(fields[name])
        for name in TEXT_FIELDS
    }
    fields["first_crawled"] = F.zeroifnull("first_crawled")
    fields["reason"] = _basic_rejection_reason(F.col(first_parse)).when(
        is_nested["title"], _NESTED_FIELD_REASON
    )
    return [value.alias(name) for name, value in fields.items()]


def _parse_integer(plain: Column, tagged: Column, data_type: str) -> Column:
    """Cast a numeric field to `data_type`, returning null if it is invalid."""
    digits = (
        F.when(
            json_values.is_number(tagged),
            json_values.integer_part(json_values.untag_value(tagged)),
        )
        .when(plain.rlike(r"^[+-]?[0-9]+\z"), plain)
        .when(F.coalesce(plain, F.lit("")) == "", "0")
    )
    return digits.try_cast(data_type)
