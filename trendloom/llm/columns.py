"""Column expressions shared by the corpus operators, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based, end-exclusive ranges within a text.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def digest(value: Column | str) -> Column:
    """Return the first 16 bytes of a string's SHA-256 hash, to shuffle in place of the string."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluated once per row even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in log n passes. Appending one by one would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(initial: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(steps, initial, scan_step)

    return bind(values, scan)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` from `data`. Spans must be sorted and must not overlap."""

    def extract_gaps(row: Column) -> Column:
        starts = F.array_prepend(row["spans"]["end"], 0)
        ends = F.array_append(row["spans"]["start"], F.length(row["data"]))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(row["data"], start + 1, end - start).cast(
                "string"
            ),
        )

    segments = bind(F.struct(data.alias("data"), spans.alias("spans")), extract_gaps)
    return F.concat_ws("", segments).cast("binary")
