"""Remove near-duplicate lines with an exact Jaccard similarity join in built-in Spark functions.

The join is PPJoin (Xiao et al. 2008). Each line's words are sorted in one global order, rarest
first. Similar lines must share a prefix word, early enough in both to reach the minimum overlap
for their lengths. Pairs that pass these filters are verified against their full word sets.

Only the existence of an earlier match matters, so exact duplicates enter the join once. Lines that
share a hot prefix token are first compared with the earliest line for that token. Those that match
are "settled" and skip the rest of the search.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.columns import bind, digest
from trendloom.llm.frames import (
    on_executor_disks,
    stored,
    left_join_lookup,
    with_struct_fields,
)
from trendloom.plans.partitioning import join_null_safe, core_count
from trendloom.session import temporary_settings

# A token is a hot key when more than this many lines are indexed under it.
_CROWD = 64

# A hot token's lines are salted into tiles of about this many rows for the join.
_TILE = 512

# Words are counted in buckets, keyed by their 32-bit hash with this many low bits dropped.
_LOW_BITS = 12
_BUCKETS = 2 ** (32 - _LOW_BITS)

# Input partitions per counting task. Each task shuffles nearly every bucket, even for small inputs.
_PARTS_PER_COUNT = 8

# Fixed-width tables (at most 50 bytes per row) are broadcast up to this many rows, else shuffled.
_BROADCAST_ROWS = 500_000

# Intermediate tables hold mostly hashes, which do not benefit from dictionary encoding, column
# statistics or higher compression levels.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Use a shuffled hash join if every partition of one side is at most this size. Larger ones still
# use a sort-merge join, because a sort can spill and a hash table cannot.
_HASH_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Size the fast first-level map of the hash aggregation to fit all word buckets.
_AGGREGATION_SETTINGS = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}

_OTHER_WHITESPACE = "\t\v\f\r"
_POSITION_COLUMNS = ["doc_id", "number"]
_POSTING_COLUMNS = [*_POSITION_COLUMNS, "size", "rest", "parity"]


@dataclass(frozen=True)
class _WordOrder:
    """Mapping from word hashes to tokens of the same width that sort by ascending frequency.

    `masks` is an array of XOR masks that replace each bucket's id with its rank. A token below
    `least_shared` occurs in only one line, and a token below `least_common` is too rare to be hot.
    """

    masks: Column
    least_shared: int
    least_common: int


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove each line of `text` whose words have a Jaccard similarity of `threshold` or more
    with those of any earlier line, removed or not. Lines are ordered by `doc_id`, then by number.

    Lines are split on line feeds. Words are lower-cased and split on ASCII whitespace. Adds
    `n_lines`, `removed_lines` (zero-based line numbers in ascending order) and `clean_text`.

    Blank lines are always kept. A null text has no lines and stays null. Lines with the same id
    and line number, as in duplicate rows, do not remove each other. Rows with a null id are
    excluded from matching: they keep all their lines and cause no removals in other rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    with temporary_settings(docs.sparkSession, _PLAIN_PARQUET_OPTIONS | _HASH_JOINS):
        removed_lines = stored(
            _find_duplicate_lines(
                docs.select("doc_id", "text").filter(F.isnotnull("doc_id")),
                min_similarity,
            )
            .groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_set("number")).alias("removed_lines"))
        )
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    clean_text = F.when(
        F.size("removed_lines") > 0, bind(F.split("text", "\n"), _join_remaining_lines)
    )
    return (
        left_join_lookup(docs, removed_lines, join_keys)
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
        .withColumn("n_lines", F.zeroifnull(newline_count + 1))
        .withColumn("clean_text", clean_text.otherwise(F.col("text")))
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line` with its `number`, normalising whitespace to spaces."""
    # Checking for other whitespace is much cheaper than replacing it, especially on binary data.
    text_bytes = F.col("text").cast("binary")
    has_other_whitespace = reduce(
        or_,
        (F.contains(text_bytes, F.lit(char.encode())) for char in _OTHER_WHITESPACE),
    )
    normalised = F.when(
        has_other_whitespace, F.regexp_replace("text", f"[{_OTHER_WHITESPACE}]", " ")
    )
    lines = F.split(normalised.otherwise(F.col("text")), "\n")
    return (
        docs.withColumn("text_hash", F.xxhash64("text"))
        .select("doc_id", "text_hash", F.posexplode(lines).alias("number", "line"))
        .filter(F.ltrim("line") != "")
    )


def _find_duplicate_lines(docs: DataFrame, least: Fraction) -> DataFrame:
    """Return the positions of lines whose similarity to an earlier line is `least` or more."""
    with on_executor_disks(_hash_lines(_explode_lines(docs))) as hashed_lines:
        occurrences = stored(
            hashed_lines.select(*_POSITION_COLUMNS, "text_hash", "line_key")
        )
        order = _build_word_order(hashed_lines)
        signatures = stored(
            _deduplicate_signatures(_build_signatures(hashed_lines, order, least))
        )

    frequent_index = _build_prefix_index(
        _build_postings(signatures, order.least_common), least
    )
    hot_tokens = _find_hot_tokens(frequent_index)
    earliest_pairs = frequent_index.join(
        _broadcast_if_small(hot_tokens), "token"
    ).filter(_is_candidate_pair(least))
    early_matches = stored(_verified(earliest_pairs, signatures, docs, least))
    candidates = _candidates(signatures, early_matches, hot_tokens, order, least)
    remaining_matches = _verified(candidates, signatures, docs, least)

    # Drop every occurrence of a line that matches an earlier one. Otherwise keep only the first.
    first_occurrences = signatures.filter("has_copies").select(
        "line_key", _line_position().alias("spared")
    )
    duplicate_keys = stored(
        first_occurrences.unionByName(
            early_matches.union(remaining_matches), allowMissingColumns=True
        )
    )
    is_retained = _line_position().eqNullSafe(F.col("spared"))
    return join_null_safe(occurrences, duplicate_keys, ["line_key"]).filter(
        ~is_retained
    )


def _join_remaining_lines(lines: Column) -> Column:
    line_numbers = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), "removed_lines"
    )
    return F.array_join(F.transform(line_numbers, lambda number: lines[number]), "\n")


def _line_position() -> Column:
    return F.struct(*_POSITION_COLUMNS)


def _alias_as_other(names: list[str]) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= _BROADCAST_ROWS else table


def _words(line_col: str) -> Column:
    return F.array_except(F.split(F.lower(line_col), " "), F.array(F.lit("")))


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Replace each line with its `line_key`, the `hashes` and count (`size`) of its distinct words,
    and a `parity` bitmap of the hashes.

    Words with the same hash keep separate entries, so a collision can only add candidate pairs.
    """

    def toggle_bit(bitmap: Column, word_hash: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), word_hash)
        )

    def build_features(hashes: Column) -> Column:
        parity = F.aggregate(hashes, F.lit(0).cast("bigint"), toggle_bit).alias(
            "parity"
        )
        return F.struct(hashes.alias("hashes"), F.size(hashes).alias("size"), parity)

    # Hash the words inline: as a separate column they would be copied into and out of each row.
    features = bind(
        F.transform(_words("line"), lambda word: F.hash(word)), build_features
    )
    return with_struct_fields(
        lines.withColumn("line_key", digest("line")), features
    ).drop("line")


def _bucket(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, _LOW_BITS)


def _bucket_counts(hashed_lines: DataFrame) -> DataFrame:
    """Count the word occurrences (`uses`) in each `bucket`, including empty buckets."""
    spark = hashed_lines.sparkSession
    word_hashes = hashed_lines.select("hashes")
    num_tasks = max(
        core_count(spark), word_hashes.rdd.getNumPartitions() // _PARTS_PER_COUNT
    )
    # Union the placeholders before exploding; a later union would split whole-stage codegen.
    start = F.shiftleft(F.col("id").cast("int"), 24)
    bucket_hashes = F.sequence(start, start + (2**24 - 1), F.lit(2**_LOW_BITS))
    placeholders = spark.range(2**8, numPartitions=1).select(
        bucket_hashes.alias("hashes")
    )
    return (
        word_hashes.coalesce(num_tasks)
        .union(placeholders)
        .select(F.explode("hashes").alias("word"))
        .groupBy(_bucket(F.col("word")).alias("bucket"))
        .agg((F.count("*") - 1).alias("uses"))
    )


def _build_word_order(hashed_lines: DataFrame) -> _WordOrder:
    """Rank the fixed set of hash buckets by their exact word counts.

    Any word order gives the same result. Bucket collisions only overestimate a word's frequency.
    """

    # Packed integers sort much faster than two-field structs.
    def pack_sort_key(major: Column, minor: Column) -> Column:
        return major * _BUCKETS + minor

    def build_mask(entry: Column) -> Column:
        bucket = (entry / _BUCKETS).cast("int")
        rank = (entry % _BUCKETS).cast("int")
        return F.shiftleft(bucket.bitwiseXOR(rank - _BUCKETS // 2), _LOW_BITS)

    frequency = F.col("uses")
    by_frequency = F.sort_array(
        F.collect_list(pack_sort_key(frequency, F.col("bucket")))
    )
    ranked = F.transform(
        by_frequency, lambda entry, rank: pack_sort_key(entry % _BUCKETS, rank)
    )
    summary = _bucket_counts(hashed_lines).agg(
        F.transform(F.sort_array(ranked), build_mask).alias("masks"),
        F.count_if(frequency <= 1).alias("unshared"),
        F.count_if(frequency <= _CROWD).alias("uncommon"),
    )
    with temporary_settings(hashed_lines.sparkSession, _AGGREGATION_SETTINGS):
        summary = stored(summary)
    rank_cutoffs = summary.select("unshared", "uncommon").first()
    token_cutoffs = ((rank - _BUCKETS // 2) << _LOW_BITS for rank in rank_cutoffs)
    return _WordOrder(summary.select("masks").scalar(), *token_cutoffs)


def _prefix_length(size: Column, least: Fraction) -> Column:
    max_unmatched = (
        size.cast("bigint") * (least.denominator - least.numerator) / least.denominator
    )
    return max_unmatched.cast("int") + 1


def _build_signatures(
    hashed_lines: DataFrame, order: _WordOrder, least: Fraction
) -> DataFrame:
    """Replace each line's `hashes` with a `prefix` of its rarest tokens."""

    def to_token(word_hash: Column) -> Column:
        # Non-nullable elements let Spark sort the array as primitives.
        return word_hash.bitwiseXOR(
            F.coalesce(F.get("masks", _bucket(word_hash)), F.lit(0))
        )

    tokens = F.sort_array(F.transform("hashes", to_token))
    prefix = F.slice(tokens, 1, _prefix_length(F.col("size"), least))
    return hashed_lines.withColumn("masks", order.masks).select(
        "line_key", *_POSITION_COLUMNS, "size", "parity", prefix.alias("prefix")
    )


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    # Duplicates share these values. Grouping keys pass through; an aggregate would rebuild them.
    group_keys = ["line_key", "size", "parity", "prefix"]
    first_position = F.min(_line_position()).alias("first")
    has_copies = (F.count("*") > 1).alias("has_copies")
    return (
        signatures.groupBy(*group_keys)
        .agg(first_position, has_copies)
        .select(*group_keys, "has_copies", "first.*")
    )


def _build_postings(signatures: DataFrame, min_token: int) -> DataFrame:
    """Return one row per prefix `token` at or above `min_token`. `rest` is the number of words
    remaining in the sorted line, including that token."""
    tokens = signatures.select("*", F.posexplode("prefix").alias("position", "token"))
    return tokens.filter(F.col("token") >= min_token).withColumn(
        "rest", F.expr("size - position")
    )


def _build_prefix_index(postings: DataFrame, least: Fraction) -> DataFrame:
    """Keep the postings that can match a line of equal or greater size, up to `reach` words."""
    return postings.withColumn("reach", _max_match_size("rest", least)).filter(
        "reach >= size"
    )


def _max_match_size(overlap_col: str, least: Fraction) -> Column:
    """Return the largest word count that can match a line of `size` words, given their overlap."""
    ratio_sum = least.numerator + least.denominator
    return F.floor(
        F.col(overlap_col).cast("bigint") * ratio_sum / least.numerator
    ) - F.col("size")


def _size_class(size: Column) -> Column:
    """Return floor(log2(size))."""
    return F.length(F.bin(size)) - 1


def _find_hot_tokens(index: DataFrame) -> DataFrame:
    """Return each hot `token` with its count of `lines` and its earliest posting as `other_*`."""
    token_counts = index.groupBy("token").agg(
        F.count("*").alias("lines"), F.min("doc_id").alias("doc_id")
    )
    token_counts = _broadcast_if_small(
        stored(token_counts.filter(F.col("lines") > _CROWD))
    )
    # A single numeric join key is faster to look up than a composite key.
    hot_postings = index.join(
        token_counts.withColumnRenamed("doc_id", "first_id"), "token"
    )
    earliest_by_token = hot_postings.filter("doc_id <= first_id").groupBy(
        "token", "lines"
    )
    hot_tokens = earliest_by_token.agg(
        F.min(F.struct(*_POSTING_COLUMNS)).alias("first")
    ).select("*", "first.*")
    return stored(
        hot_tokens.select("token", "lines", *_alias_as_other(_POSTING_COLUMNS))
    )


def _meets_threshold(doubled_overlap: Column, least: Fraction) -> Column:
    """Check whether an overlap meets the threshold for lines of `size` and `other_size` words."""
    total_size = F.col("size").cast("bigint") + F.col("other_size")
    ratio_sum = least.numerator + least.denominator
    return doubled_overlap.cast("bigint") * ratio_sum >= total_size * (
        2 * least.numerator
    )


def _is_candidate_pair(least: Fraction) -> Column:
    """Check whether a posting can match an `other_*` one, assuming no earlier token is shared.

    The overlap is at most the remaining word count of either line. It is also at most their mean
    size minus half the Hamming distance between their parity bitmaps (Sandes et al. 2020).
    """
    positional_filter = _meets_threshold(2 * F.least("rest", "other_rest"), least)
    bitmap_filter = _meets_threshold(
        F.expr("size + other_size - bit_count(parity ^ other_parity)"), least
    )
    # Evaluate the most selective filter first.
    return (
        bitmap_filter
        & positional_filter
        & F.expr("doc_id != other_doc_id OR number != other_number")
    )


def _candidates(
    signatures: DataFrame,
    settled: DataFrame,
    crowds: DataFrame,
    order: _WordOrder,
    least: Fraction,
) -> DataFrame:
    """Return the posting pairs that pass all filters, with the shorter line as `other_*`.

    The length filter is part of the join key, so lines only join within a size class. Lines under
    a hot token (`crowds`) are salted into tiles. Lines that already have a match (`settled`) get
    separate tiles with negative ids, which only unmatched lines need to probe.
    """
    settled_flags = _broadcast_if_small(settled.withColumn("is_settled", F.lit(True)))
    signatures = signatures.join(settled_flags, "line_key", "left")
    is_settled = F.isnotnull("is_settled")
    settled_index = _build_prefix_index(
        _build_postings(signatures.filter(is_settled), order.least_common), least
    )
    settled_index = settled_index.groupBy("token").count()
    tile_ranges = crowds.join(settled_index, "token", "left").select(
        "token",
        (-F.ceil(F.col("count") / _TILE)).cast("int").alias("first_tile"),
        ((F.col("lines") - F.zeroifnull("count")) / _TILE)
        .cast("int")
        .alias("last_tile"),
    )
    tile_ranges = _broadcast_if_small(
        stored(tile_ranges.filter("first_tile < 0 OR last_tile > 0"))
    )
    first_tile = F.zeroifnull("first_tile")
    last_tile = F.zeroifnull("last_tile")
    salt = F.hash(*_POSITION_COLUMNS)

    # Compute size classes once per line, before exploding into postings.
    size_class = _size_class(F.col("size"))
    match_classes = F.sequence(size_class, _size_class(_max_match_size("size", least)))
    postings = _build_postings(
        signatures.withColumns({"class": size_class, "classes": match_classes}),
        order.least_shared,
    ).join(tile_ranges, "token", "left")
    settled_tile = F.when(
        is_settled & (first_tile < 0), first_tile + F.pmod(salt, -first_tile)
    )
    index_side = (
        _build_prefix_index(postings, least)
        .withColumn("tile", settled_tile.otherwise(F.pmod(salt, last_tile + 1)))
        .withColumn("class", F.explode_outer("classes"))
        .filter("shiftleft(1L, class) <= reach")
    )
    probe_tiles = F.sequence(F.when(is_settled, 0).otherwise(first_tile), last_tile)
    probe_side = postings.withColumn("tile", F.explode(probe_tiles))
    is_other_shorter = F.expr(
        "other_size < size OR other_size = size AND other_doc_id <= doc_id"
    )
    return _join_postings(probe_side, index_side).filter(
        _is_candidate_pair(least) & is_other_shorter
    )


def _join_postings(postings: DataFrame, other_postings: DataFrame) -> DataFrame:
    """Join postings to `other_*` postings on a hash of their `token`, `class` and `tile`.

    Every column of a shuffled row takes eight bytes, so 32-bit columns are packed in pairs.
    """
    packed_layout = {
        "key_and_number": ("key", "number"),
        "size_and_rest": ("size", "rest"),
    }

    def pack_columns(df: DataFrame) -> DataFrame:
        packed_cols = (
            (F.shiftleft(F.col(high).cast("bigint"), 32) + F.col(low)).alias(name)
            for name, (high, low) in packed_layout.items()
        )
        keyed = df.withColumn("key", F.hash("token", "class", "tile"))
        return keyed.select("doc_id", "parity", *packed_cols)

    unpacked_cols = {}
    for prefix in ("", "other_"):
        for name, (high, low) in packed_layout.items():
            unpacked_cols[prefix + high] = F.shiftright(prefix + name, 32)
            unpacked_cols[prefix + low] = (
                F.col(prefix + name).bitwiseAND(2**32 - 1).cast("int")
            )
    left = pack_columns(postings)
    right = pack_columns(other_postings)
    joined = left.join(
        right.select(_alias_as_other(right.columns)),
        unpacked_cols["key"] == unpacked_cols["other_key"],
    )
    return joined.withColumns(unpacked_cols)


def _verified(
    candidates: DataFrame, signatures: DataFrame, docs: DataFrame, least: Fraction
) -> DataFrame:
    """Verify candidate pairs and return the `line_key` of the later line in each match.

    Texts are fetched only if the prefix overlap, plus all tokens after the prefix that ends first,
    can meet the threshold. This prunes long lines, for which the bitmap filter is weak.
    """
    other_position_cols = [f"other_{name}" for name in _POSITION_COLUMNS]

    def join_both_sides(pairs: DataFrame, features: DataFrame) -> DataFrame:
        return pairs.join(features, _POSITION_COLUMNS).join(
            features.select(_alias_as_other(features.columns)), other_position_cols
        )

    def filter_to_paired_lines(pairs: DataFrame, df: DataFrame) -> DataFrame:
        position_hashes = pairs.select(
            F.explode(
                F.array(
                    F.xxhash64(*_POSITION_COLUMNS), F.xxhash64(*other_position_cols)
                )
            )
        )
        distinct_hashes = _broadcast_if_small(
            stored(position_hashes.toDF("place").distinct())
        )
        return df.join(
            distinct_hashes,
            F.xxhash64(*_POSITION_COLUMNS) == F.col("place"),
            "left_semi",
        )

    max_size = F.greatest("size", "other_size")
    prefix_overlap = F.size("prefix") - F.size(F.array_except("prefix", "other_prefix"))
    pairs = stored(
        candidates.select(*_POSITION_COLUMNS, *other_position_cols).distinct()
    )
    pairs = stored(
        join_both_sides(
            pairs,
            stored(
                filter_to_paired_lines(
                    pairs, signatures.select(*_POSITION_COLUMNS, "size", "prefix")
                )
            ),
        )
        .filter(
            _meets_threshold(
                2 * (prefix_overlap + max_size - _prefix_length(max_size, least)), least
            )
        )
        .select(*_POSITION_COLUMNS, *other_position_cols)
    )
    doc_ids = pairs.select(
        F.explode(F.array("doc_id", "other_doc_id")).alias("doc_id")
    ).distinct()
    candidate_docs = docs.join(
        _broadcast_if_small(stored(doc_ids)), "doc_id", "left_semi"
    )
    line_words = stored(
        filter_to_paired_lines(pairs, _explode_lines(candidate_docs))
        .withColumn("line_key", digest("line"))
        .select(
            *_POSITION_COLUMNS,
            "line_key",
            F.array_join(_words("line"), " ").alias("words"),
        )
        .distinct()
        .withColumn("size", F.size(F.split("words", " ")))
    )
    unmatched_count = F.size(
        F.array_except(F.split("words", " "), F.split("other_words", " "))
    )
    is_later = F.array(*_POSITION_COLUMNS) > F.array(*other_position_cols)
    # Use a sort-merge join: similar texts compress so well that shuffle size understates memory use.
    return (
        join_both_sides(pairs, line_words.hint("merge"))
        .filter(_meets_threshold(2 * (F.col("size") - unmatched_count), least))
        .select(F.when(is_later, F.col("line_key")).otherwise(F.col("other_line_key")))
        .toDF("line_key")
        .distinct()
    )
