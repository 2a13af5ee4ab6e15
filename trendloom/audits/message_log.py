"""Audits of the raw message log: rejects, missing values, schema drift and partition health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.heat import heat
from trendloom.functions.json_values import STRICT_JSON, json_type, tag_scalars
from trendloom.functions.times import HOUR, needs_clock_fallback, period_start
from trendloom.operators.decode import KNOWN_FIELDS, decode_messages
from trendloom.plans.ordered import previous_value, with_running_aggregates, with_blocks


def audit_hourly_quality(messages: DataFrame) -> DataFrame:
    """Count rejected messages, and accepted messages with defaulted fields, per `sent_at` hour."""
    is_accepted = F.isnull("reason")
    issue_conditions = {
        "no_title": F.coalesce("title", F.lit("")) == "",
        "no_rank": F.col("rank_num") < 1,
        "zero_heat": heat("hot_count") == 0,
        "clock_time": needs_clock_fallback(F.col("first_crawled")),
    }
    return (
        decode_messages(messages)
        .groupBy(period_start("sent_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count("reason").alias("rejected"),
            *(
                F.count_if(is_accepted & condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )


def audit_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last send time per top-level JSON key and type."""
    # `from_json` keeps duplicate keys in the map, so count only the last occurrence of each.
    fields = F.from_json(tag_scalars("msg_value"), "map<string,string>", STRICT_JSON)
    is_last = F.col("position") + F.array_position(
        "names", F.col("field_name")
    ) == F.size("names")
    return (
        messages.select("sent_at", F.explode(F.array(fields)).alias("fields"))
        .withColumn("names", F.reverse(F.map_keys("fields")))
        .select(
            "sent_at",
            "names",
            F.posexplode("fields").alias("position", "field_name", "value"),
        )
        .filter(is_last)
        .groupBy("field_name", json_type(F.col("value")).alias("kind"))
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .withColumn("is_known", F.col("field_name").isin(*KNOWN_FIELDS))
    )


def audit_partition_health(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps, out-of-order records and top key per log partition."""
    value_size = F.zeroifnull(F.octet_length("msg_value")).alias("size")
    records = messages.select("partition_id", "msg_offset", "sent_at", value_size)
    lag_aggs = {
        f"previous_{name}": previous_value(F.col(name))
        for name in ("msg_offset", "sent_at")
    }
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    offset_stats = (
        with_running_aggregates(
            with_blocks(records, "msg_offset"),
            ["partition_id"],
            ["msg_offset"],
            lag_aggs,
        )
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("records"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - (F.count("*") - 1) - first_offset).alias("missing_offsets"),
            F.count_if(F.col("msg_offset") > F.col("previous_msg_offset") + 1).alias(
                "gaps"
            ),
            F.count_if(F.col("sent_at") < F.col("previous_sent_at")).alias(
                "out_of_order"
            ),
            F.sum("size").alias("value_bytes"),
        )
    )
    top_keys = (
        messages.filter(F.isnotnull("msg_key"))
        .groupBy("partition_id", "msg_key")
        .count()
        .groupBy("partition_id")
        .agg(
            F.min_by("msg_key", F.struct(-F.col("count"), "msg_key")).alias("top_key"),
            F.max("count").alias("top_key_records"),
        )
    )
    return offset_stats.join(top_keys, "partition_id", "left").fillna(
        0, ["top_key_records"]
    )
