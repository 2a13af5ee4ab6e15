"""Detect personal data (PII) by regex and learned contexts, using only built-in Spark functions.

Email addresses, IP addresses, card numbers and phone numbers are matched by pattern. They are the
seeds from which `bootstrapping` learns which words tend to precede personal data. Other identifiers
that follow those words, such as local phone numbers or usernames, are then detected too.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.bootstrapping import (
    BootstrapConfig,
    extract_left_contexts,
    discover_identifiers,
)
from trendloom.llm.columns import bind, digest, null_to_empty, prefix_sums
from trendloom.llm.frames import stored, left_join_lookup
from trendloom.plans.partitioning import join_null_safe


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, to_luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# The regex and validator for each kind. The lookbehinds and possessive quantifiers do not affect
# what matches; they keep time and stack use linear on long words and digit runs.
KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}
LEARNED_KIND = "identifier"

# Candidate identifiers: groups of digits, or a token containing a digit, `@` or `_`.
_TOKEN = r"[\w.%+@/-]"
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\w.%+@/-])(?:[+(]?[0-9][ ().0-9-]{{3,40}}[0-9](?![\w@])"
    rf"|(?=[A-Za-z.%+/-]*+[0-9@_]){_TOKEN}{{4,}}[A-Za-z0-9])"
)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add the `spans` of personal data in each `text`, and the `redacted` text.

    A span has a `kind`, a `start` and an exclusive `end`, as zero-based code point offsets. Spans
    are ordered by kind (`KINDS`, then `identifier`) and by start. Matches of a rule-based kind are
    leftmost and non-overlapping; a match that fails validation is dropped and not rescanned.
    Different kinds may overlap. `redacted` has one `[KIND]` for each group of overlapping spans.

    `seeds` (`value`) may list additional known personal identifiers. These and the learned ones
    are flagged wherever they occur. A null text has no spans and stays null. Identical texts get
    identical spans, and duplicates add no evidence for or against a context.
    """
    text = null_to_empty("text")
    mentions = stored(
        docs.select(
            digest(text).alias("text_key"),
            F.inline(_find_matches(text, _CANDIDATE_PATTERN)),
        )
        .withColumn("seed", _contains_rule_based_pii(F.col("value")))
        .withColumn("contexts", extract_left_contexts(F.col("before")))
        .drop("before")
    )
    texts = docs.select(
        text.alias("text"), F.split(text, _CANDIDATE_PATTERN).alias("gaps")
    )
    identifiers = discover_identifiers(mentions, texts, seeds, settings)
    learned_spans = (
        join_null_safe(mentions.filter("NOT seed"), identifiers, ["value"], "left_semi")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set(_span(LEARNED_KIND, F.col))).alias("spans"))
    )
    spans = F.flatten(
        F.array_compact(
            F.array(*(_find_rule_based_spans(text, kind) for kind in KINDS), "spans")
        )
    )
    return (
        left_join_lookup(docs, stored(learned_spans), {"text_key": digest(text)})
        .withColumn("spans", spans)
        .withColumn(
            "redacted", F.when(F.isnotnull("text"), _redact_spans(text, F.col("spans")))
        )
    )


def _span(kind: str, get_field: Callable[[str], Column]) -> Column:
    bounds = (get_field(name).alias(name) for name in ("start", "end"))
    return F.struct(F.lit(kind).alias("kind"), *bounds)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's `value`, `start`, `end` and the text since the last match (`before`)."""

    def add_offsets(matches: Column) -> Column:
        lengths = F.transform(
            matches, lambda m: F.length(m["before"]) + F.length(m["value"])
        )
        return F.zip_with(
            matches,
            prefix_sums(lengths),
            lambda m, end: m.withField("start", end - F.length(m["value"])).withField(
                "end", end
            ),
        )

    def add_preceding_text(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern)).otherwise(values)
        return F.zip_with(
            values,
            F.slice(gaps, 1, F.size(values)),
            lambda value, gap: F.struct(value.alias("value"), gap.alias("before")),
        )

    return bind(
        bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_preceding_text),
        add_offsets,
    )


def _find_rule_based_spans(text: Column, kind: str) -> Column:
    pattern, is_valid = KINDS[kind]
    valid_matches = F.filter(
        _find_matches(text, pattern), lambda match: is_valid(match["value"])
    )
    return F.transform(valid_matches, lambda match: _span(kind, match.getField))


def _contains_rule_based_pii(value: Column) -> Column:
    conditions = (
        F.exists(F.regexp_extract_all(value, F.lit(pattern), 0), is_valid)
        for pattern, is_valid in KINDS.values()
    )
    return reduce(or_, conditions)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with `[KIND]`, sorting starts and ends separately to find the text to keep."""

    def build_segments(inputs: Column) -> Column:
        chars = inputs["letters"]
        sorted_spans = inputs["by_start"]

        def build_segment(prev_end: Column, index: Column) -> Column:
            span = F.get(sorted_spans, index)
            start = F.coalesce(span["start"], F.size(chars))
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = F.slice(chars, prev_end + 1, start - prev_end)
            return F.when(start >= prev_end, F.concat_ws("", gap, label))

        return F.transform(
            F.array_prepend(F.sort_array(sorted_spans["end"]), 0), build_segment
        )

    sortable_spans = F.arrays_zip(
        *(spans[name].alias(name) for name in ("start", "end", "kind"))
    )
    inputs = F.struct(
        F.split(text, "").alias("letters"),
        F.sort_array(sortable_spans).alias("by_start"),
    )
    return F.when(
        F.size(spans) > 0, F.concat_ws("", bind(inputs, build_segments))
    ).otherwise(text)
