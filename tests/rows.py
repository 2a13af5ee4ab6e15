"""Helpers for building small test inputs. All data is synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trendloom import schemas

START_TIME = datetime(2024, 2, 28, 21, 0, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(minutes: float) -> datetime:
    """Return `START_TIME` plus the given number of minutes."""
    return START_TIME + timedelta(minutes=minutes)


def make_item(
    seq, minutes=0, title="topic", rank=1, heat="1", source="list", first_crawled=1
) -> tuple:
    """Build a `schemas.ITEMS_SCHEMA` row."""
    return seq, time_at(minutes), rank, title, heat, first_crawled, source


def make_message(seq, minutes=0, text=None, **fields) -> tuple:
    """Build a `schemas.MESSAGES_SCHEMA` row. Its value is `fields` as JSON if given, else `text`."""
    return seq, 0, seq, time_at(minutes), None, json.dumps(fields) if fields else text


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], arrow_schema)


def write_rows(rows: list[tuple], schema: str, path: Path) -> None:
    """Write rows to a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that evaluating it starts no Python workers."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def items(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, schemas.ITEMS_SCHEMA)


def messages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, schemas.MESSAGES_SCHEMA)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, with nulls first and timestamps in UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    tuples = [tuple(record.values()) for record in records]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def sum_plan_metric(
    df: DataFrame, node_prefix: str, metric: str = "numOutputRows"
) -> int:
    """Run a query and sum `metric` over the plan nodes whose name starts with `node_prefix`."""

    def sum_subtree(plan) -> int:
        class_name = plan.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return sum_subtree(plan.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value()
            if plan.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(n)) for n in range(plan.children().size())
        )

    df.toArrow()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")
