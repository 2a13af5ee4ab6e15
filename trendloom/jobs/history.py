"""Version history of topic table rows, for point-in-time queries.

The upsert does not retain previous values. This job derives an SCD Type 2 history from the same
items, in one shuffle by id. To handle skew, hot keys are split into blocks by `seq` range. Each
block is versioned independently, and the results are combined using one boundary row per block.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.identity import topic_id
from trendloom.functions.sentiment import score_to_label
from trendloom.operators.enrich import enrich
from trendloom.plans import ordered
from trendloom.plans.partitioning import repartition_if_small
from trendloom.schemas import TOPIC_COLUMNS
from trendloom.sinks.keyed_table import save_table

# Columns the upsert overwrites, except the label, which is derived from the score. Never null.
_TRACKED_COLUMNS = ("rank_num", "hot_count", "sentiment_score", "event_time")


def write_history(
    items: DataFrame, target: str, clock_ms: int | None = None
) -> DataFrame:
    """Write the full version history of each topic table row."""
    return save_table(build_row_versions(items, clock_ms), target)


def build_row_versions(items: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """Return one row per version of each id, valid from `from_seq` to `to_seq` (exclusive).

    An item starts a new version if it changes any tracked column. The current version has a null
    `to_seq`. Every version keeps the first title seen for its id.
    """
    row_count = items.count()
    id_expr = topic_id("title", "rank_num")
    hot_keys = ordered.find_hot_keys(items, id_expr, row_count)
    block_items = repartition_if_small(
        ordered.with_blocks(items, "seq", row_count=row_count), "seq"
    )
    block = F.when(F.col("id").isin(hot_keys), F.col("block")).otherwise(0)
    versions = _build_block_versions(
        enrich(block_items, clock_ms).withColumn("block", block)
    )
    boundaries = _compute_block_boundaries(
        _build_block_versions(
            enrich(block_items.filter(id_expr.isin(hot_keys)), clock_ms)
        )
    )
    title = F.when(F.isnull("earlier"), F.col("title")).otherwise(F.col("first_title"))
    return (
        versions.join(boundaries, ["id", "block"], "left")
        .withColumn("number", F.col("number") - F.zeroifnull("continued"))
        .filter(F.col("number") > 0)
        .withColumns(
            {
                "title": title,
                "sentiment_label": score_to_label(F.col("sentiment_score")),
                "version_no": F.zeroifnull("earlier") + F.col("number"),
                "from_seq": F.col("seq"),
                "to_seq": F.coalesce("to_seq", "next_seq"),
            }
        )
        .select(*TOPIC_COLUMNS, "version_no", "from_seq", "to_seq")
    )


def get_table_as_of(versions: DataFrame, seq: int) -> DataFrame:
    """Return a snapshot of the topic table immediately after item `seq` was applied."""
    is_valid = (F.col("from_seq") <= seq) & (
        F.isnull("to_seq") | (F.col("to_seq") > seq)
    )
    return versions.filter(is_valid).select(*TOPIC_COLUMNS)


def _build_block_versions(updates: DataFrame) -> DataFrame:
    """Build versions independently for each id and block, with block-local `number` and `to_seq`.

    A redelivered item changes nothing, so it is dropped like any other consecutive duplicate.
    """
    block_window = Window.partitionBy("id", "block").orderBy("seq")
    state = F.struct(*_TRACKED_COLUMNS)
    return (
        updates.select("id", "block", "seq", "title", *_TRACKED_COLUMNS)
        .withColumns(
            {f"old_{name}": F.lag(name).over(block_window) for name in _TRACKED_COLUMNS}
        )
        .filter(state != F.struct(*(f"old_{name}" for name in _TRACKED_COLUMNS)))
        .select(
            "id",
            "block",
            "seq",
            *_TRACKED_COLUMNS,
            F.first("title").over(block_window).alias("title"),
            F.row_number().over(block_window).alias("number"),
            F.lead("seq").over(block_window).alias("to_seq"),
        )
    )


def _compute_block_boundaries(versions: DataFrame) -> DataFrame:
    """Compute the per-block metadata needed to merge an id's blocks into one history.

    `first_title` is the id's first title, `earlier` is the version count of preceding blocks, and
    `next_seq` is where the next version starts in a later block. `continued` is 1 if the block's
    first state equals the previous block's last state.
    """
    state = F.struct(*_TRACKED_COLUMNS)
    blocks = versions.groupBy("id", "block").agg(
        F.min_by(F.struct("seq", "to_seq", "title", state.alias("state")), "seq").alias(
            "opening"
        ),
        F.max_by(state, "seq").alias("closing"),
        F.count("*").alias("versions"),
    )
    asc_window = Window.partitionBy("id").orderBy("block")
    desc_window = Window.partitionBy("id").orderBy(F.desc("block"))
    preceding, following = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    is_continuation = F.col("opening.state").eqNullSafe(
        F.lag("closing").over(asc_window)
    )
    continued = F.col("continued")
    first_change_seq = F.when(continued == 1, F.col("opening.to_seq")).otherwise(
        F.col("opening.seq")
    )
    return blocks.withColumn("continued", is_continuation.cast("int")).select(
        "id",
        "block",
        "continued",
        F.first("opening.title").over(asc_window).alias("first_title"),
        F.zeroifnull(F.sum(F.col("versions") - continued).over(preceding)).alias(
            "earlier"
        ),
        F.min(first_change_seq).over(following).alias("next_seq"),
    )
