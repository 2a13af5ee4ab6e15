"""Find topics that co-occur in the same crawls.

A naive self-join is quadratic in the size of every crawl. Four optimizations avoid that cost
without changing the result:

* A topic's presence in a block of up to 64 crawls of one source (a `stretch`) is encoded as a
  bitmask. Two topics are joined once per block, and one bitwise AND counts their shared crawls.
* Topics that appear in too few crawls to have a partner are filtered out before the join.
* Topics that appear in exactly the same crawls (`twins`) are grouped. Only the first few of a
  large group are searched, because they are the top partners of all the other members.
* Topics in oversized crawls, such as bulk imports, carry an array of those crawl ids, so a pair's
  count needs no aggregation. Each task keeps only the top N pairs per topic before the shuffle.
  Partners must share n crawls, so a topic's n - 1 largest crawls are excluded from that search
  (prefix filtering).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.times import HOUR, period_index
from trendloom.operators.readings import filter_ranked_items
from trendloom.plans.ordered import top_n_per_group
from trendloom.plans.partitioning import join_null_safe, tiled_join
from trendloom.plans.workspace import materialize

# A crawl with more rows than this is oversized. Real trending lists have a few dozen.
_MAX_REGULAR_CRAWL_SIZE = 256

_STRETCH = ["source", "period", "stretch"]

# Two titles in code point order, and the sum of their crawl counts.
_PAIR_COLUMNS = ["one", "other", "crawls"]


def find_top_partners(
    items: DataFrame, places: int = 5, min_shared_crawls: int = 5
) -> DataFrame:
    """Return each topic's top `places` co-occurring topics, ranked by `overlap`.

    `together` counts the crawls containing both topics. `overlap` is the Jaccard similarity:
    `together` divided by the number of crawls containing either topic.
    """
    masks = materialize(_build_presence_masks(items))
    topics = materialize(_group_identical_masks(masks, places, min_shared_crawls))
    is_redundant = F.coalesce(F.col("title") > F.get("twins", places), F.lit(False))

    candidate_masks = join_null_safe(
        masks, topics.filter(~is_redundant).select("title", "crawls"), ["title"]
    )
    partners = _find_candidate_partners(candidate_masks, places, min_shared_crawls)

    identical_partners = F.posexplode(F.slice("twins", 1, places)).alias(
        "index", "partner"
    )
    return (
        topics.filter(is_redundant)
        .select("title", "crawls", identical_partners)
        .selectExpr(
            "title",
            "index + 1 AS place",
            "partner",
            "crawls AS together",
            "1D AS overlap",
        )
        .unionByName(
            _select_top_partners(partners, places, min_shared_crawls).drop("crawls")
        )
    )


def _build_presence_masks(items: DataFrame) -> DataFrame:
    """Build a `mask` per topic and block, with one bit set for each crawl containing the topic.

    An oversized crawl gets its own block, with its row count in `oversize`.
    """
    ranked_items = filter_ranked_items(items).select("source", "crawled_at", "title")
    # Number crawls within each period so that no task sorts a source's entire history.
    period_window = Window.partitionBy("source", "period").orderBy("crawled_at")
    crawls = (
        ranked_items.groupBy("source", "crawled_at")
        .agg(
            F.when(F.count("*") > _MAX_REGULAR_CRAWL_SIZE, F.count("*")).alias(
                "oversize"
            )
        )
        .withColumn("period", period_index("crawled_at", 3 * HOUR))
        .withColumn("number", F.row_number().over(period_window) - 1)
        .withColumn(
            "stretch", F.expr("if(oversize IS NULL, number DIV 64, -1 - number)")
        )
    )
    return (
        join_null_safe(ranked_items, crawls, ["source", "crawled_at"])
        .groupBy(*_STRETCH, "oversize", "title")
        .agg(F.expr("bit_or(shiftleft(1L, number % 64))").alias("mask"))
    )


def _group_identical_masks(masks: DataFrame, places: int, min_crawls: int) -> DataFrame:
    """Return the topics that appear in at least `min_crawls` crawls, with their crawl counts.

    Topics are grouped by a 128-bit fingerprint of all their masks. For groups larger than
    `places`, `twins` holds the first `places + 1` titles; otherwise it is null.
    """
    hash_columns = ["print_a", "print_b"]
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(h), *_STRETCH, "mask")).alias(h)
        for h in hash_columns
    ]
    topics = (
        masks.groupBy("title")
        .agg(F.sum(F.bit_count("mask")).alias("crawls"), *fingerprint)
        .filter(F.col("crawls") >= min_crawls)
    )
    group_keys = ["crawls", *hash_columns]
    large_groups = (
        top_n_per_group(topics, group_keys, ["title"], places + 1)
        .groupBy(group_keys)
        .agg(F.sort_array(F.collect_list("title")).alias("twins"))
        .filter(F.size("twins") > places)
    )
    return join_null_safe(topics, large_groups, group_keys, "left").select(
        "title", "crawls", "twins"
    )


def _select_top_partners(
    partners: DataFrame, places: int, min_shared_crawls: int
) -> DataFrame:
    shared_count = F.col("together")
    scored = partners.filter(shared_count >= min_shared_crawls).withColumn(
        "overlap", shared_count / (F.col("crawls") - shared_count)
    )
    return top_n_per_group(
        scored, ["title"], [F.desc("overlap"), F.desc("together"), "partner"], places
    )


def _find_candidate_partners(
    masks: DataFrame, places: int, min_shared_crawls: int
) -> DataFrame:
    """Return a superset of each title's top partners as (`title`, `partner`, `crawls`, `together`).

    A pair that co-occurs in a regular crawl gets an exact count. The oversized-crawl search
    undercounts such a pair, which can only lower its rank there, so it displaces no other pair.
    """
    regular_pairs = _meetings(masks.filter(F.isnull("oversize")))
    oversized = masks.filter(F.isnotnull("oversize"))
    if oversized.isEmpty():
        return regular_pairs.select(_stack_symmetric_pairs(), "crawls", "together")

    crawl = F.struct("oversize", F.xxhash64(*_STRETCH).alias("id"))
    crawl_ids_by_size = F.sort_array(F.collect_list(crawl))["id"]
    bulk_topics = materialize(
        oversized.groupBy("title", "crawls").agg(crawl_ids_by_size.alias("bulk"))
    )
    for side in ("one", "other"):
        bulk_lookup = bulk_topics.selectExpr(f"title AS {side}", f"bulk AS {side}_bulk")
        regular_pairs = join_null_safe(regular_pairs, bulk_lookup, [side], "left")
    bulk_count = F.zeroifnull(F.array_size(F.array_intersect("one_bulk", "other_bulk")))
    pair_counts = regular_pairs.select(
        _stack_symmetric_pairs(),
        "crawls",
        (F.col("together") + bulk_count).alias("together"),
    )
    top_bulk_pairs = _select_top_partners(
        _find_oversized_crawl_pairs(bulk_topics, min_shared_crawls),
        places,
        min_shared_crawls,
    )
    return (
        pair_counts.unionByName(top_bulk_pairs.select(pair_counts.columns))
        .groupBy("title", "partner", "crawls")
        .agg(F.max("together").alias("together"))
    )


def _find_oversized_crawl_pairs(
    bulk_topics: DataFrame, min_shared_crawls: int
) -> DataFrame:
    """Count shared oversized crawls per ordered pair, emitting it only for its first shared crawl."""
    prefix = F.slice(
        "bulk", 1, F.greatest(F.size("bulk") - min_shared_crawls + 1, F.lit(0))
    )
    return (
        tiled_join(
            bulk_topics.withColumn("crawl", F.explode(prefix)), ["crawl"], "title"
        )
        .withColumn("shared", F.array_intersect("a.bulk", "b.bulk"))
        .filter("a.title != b.title AND shared[0] = crawl")
        .selectExpr(
            "a.title",
            "b.title AS partner",
            "a.crawls + b.crawls AS crawls",
            "bigint(size(shared)) AS together",
        )
    )


def _meetings(masks: DataFrame) -> DataFrame:
    return (
        tiled_join(masks.drop("oversize"), _STRETCH, "title")
        .filter("a.mask & b.mask != 0 AND a.title < b.title")
        .selectExpr(
            "a.title AS one",
            "b.title AS other",
            "a.crawls + b.crawls AS crawls",
            "bit_count(a.mask & b.mask) AS together",
        )
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )


def _stack_symmetric_pairs() -> Column:
    return F.stack(F.lit(2), "one", "other", "other", "one").alias("title", "partner")
