"""Map job parameters to command-line options.

A parameter `max_gap` becomes the option `--max-gap`, with the parameter's type and default. Input
DataFrames are passed as paths. `messages` and `pacing` each expand to a group of options, and a job
that takes `pacing` reads its messages and items as streams.
"""

import inspect
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, timedelta
from fractions import Fraction
from pathlib import Path
from pkgutil import resolve_name
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from trendloom import schemas
from trendloom.functions.times import DAY, HOUR, MINUTE, SECOND
from trendloom.jobs.outside_scores import Scorer
from trendloom.session import build_session, local_session
from trendloom.sinks.keyed_table import is_table, load_table
from trendloom.sources.files import stream_folder
from trendloom.sources.message_log import DEFAULT_BATCH_RECORDS, KafkaLog, MirroredLog
from trendloom.streaming.runner import LIVE, TriggerPolicy

_HELP = {
    # Inputs
    "items": "Parquet folder of decoded items",
    "stored": "the topic table, as plain Parquet or as a job keeps it",
    "initial": "topics with which a new table starts",
    "labels": "Parquet table of readers' judgements",
    "user_terms": "Parquet table of the users' own sentiment words",
    "lexicon": "Parquet table of the users' own sentiment words, read anew for each batch",
    "log_folder": "folder in which Parquet files of messages arrive",
    "topics": "the topic table that `rebuild` has written",
    "dumps": "folder of plain or compressed text files",
    "data": "folder with the input tables",
    "name": "name of a query",
    "folder": "folder that a job has written",
    "version": "an earlier version of the table",
    # Outputs
    "target": "folder of the table to write",
    "output": "folder for the results",
    "table": "the table's folder, or its name in the database",
    "archive": "the archive's folder",
    "model_path": "folder of the saved model",
    "side_output": "folder for the raw tap and the quarantine",
    "quarantine": "folder for messages that cannot be decoded",
    "late_output": "folder for rows that come after their window has closed",
    "progress": "folder for the job's saved progress and state",
    "jdbc_url": "keep the table in this MySQL or Derby database",
    "jdbc_user": "database user",
    "jdbc_password_file": "file that holds the database password",
    "batch_size": "rows per JDBC batch",
    "report": "folder of the published report",
    "answers": "folder that keeps the scorer's answers between runs",
    # Tuning
    "clock_ms": "event time, in epoch milliseconds, of items that have none (default: now)",
    "day": "write only this UTC day",
    "prefix": "mark at the start of each line",
    "window_ms": "length of a window in milliseconds",
    "length": "length of a window, such as 10m",
    "wait": "how long a window stays open, such as 10m",
    "within": "greatest age of the rank that is compared, such as 30m",
    "max_gap": "longest quiet time that is no break, such as 15m",
    "max_lateness": "drop rows that are later than this, such as 2d, and keep the state bounded",
    "min_share": "least share of negative heat, such as 1/4",
    "min_sightings": "least number of rows in a window",
    "min_places": "least number of places climbed",
    "places": "number of topics per window",
    "clusters": "number of clusters",
    "themes": "number of themes",
    "key": "what tells topics apart: id, or title-and-rank",
    "hash_buckets": "number of buckets that terms are hashed into",
    "iterations": "most passes of training",
    "max_word_length": "most characters in a word",
    "request_size": "titles per request",
    "max_retries": "retries of a failed request",
    "retry_pause_ms": "pause before the first retry",
    "scorer": "MODULE:FUNCTION that answers a list of titles with -1, 0 or 1 for each",
    "seed": "seed of the random start",
}

_INPUT_SCHEMAS = {
    "items": schemas.ITEMS_SCHEMA,
    "stored": schemas.TOPICS_SCHEMA,
    "initial": schemas.TOPICS_SCHEMA,
    "labels": schemas.LABELS_SCHEMA,
    "user_terms": schemas.LEXICON_SCHEMA,
}

# These commands keep the first or last message by `seq`, which is unrelated to file modification
# time. They therefore read all pending files at once and process the backlog in `seq` ranges.
_SEQ_ORDERED_COMMANDS = {"stream", "drop-resends", "new-topics"}

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """Parse a duration such as `90s`, `15m`, `6h` or `2d`."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise ValueError(f"not a duration: {text!r}")
    return int(match[1]) * _UNITS[match[2]]


_PARSERS = {
    int: int,
    Fraction: Fraction,
    Path: Path,
    Scorer: resolve_name,
    date: date.fromisoformat,
    timedelta: duration,
}


def add_options(parser: ArgumentParser, function: Callable) -> None:
    """Add the options for all parameters of `function`."""
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "messages":
            _add_message_source(parser, _is_streaming(function))
        elif name == "pacing":
            _add_pacing(parser)
        elif name != "spark":
            _add_parameter_option(parser, parameter)


def resolve_arguments(function: Callable, args: Namespace) -> list:
    """Return the argument values for `function`, starting Spark only if an argument needs it."""

    def resolve_argument(name: str):
        if name == "spark":
            return _create_session(args)
        if name == "pacing":
            interval_ms = None if args.once else args.interval_ms
            slice_rows = (
                args.max_batch_records if _needs_ordered_batches(args) else None
            )
            return TriggerPolicy(interval_ms, args.max_retries, slice_rows=slice_rows)
        if name == "messages":
            read_log = _subscribe if _is_streaming(function) else _scan_log
            return read_log(_create_session(args), args)
        value = getattr(args, name)
        if name not in _INPUT_SCHEMAS or value is None:
            return value
        read = (
            stream_folder
            if name == "items" and _is_streaming(function)
            else _read_parquet
        )
        return read(_create_session(args), value, _INPUT_SCHEMAS[name])

    return [resolve_argument(name) for name in inspect.signature(function).parameters]


def _create_session(args: Namespace) -> SparkSession:
    if active_session := SparkSession.getActiveSession():
        return active_session
    return (
        local_session(args.command, args.local)
        if args.local
        else build_session(args.command)
    )


def _is_streaming(function: Callable) -> bool:
    return "pacing" in inspect.signature(function).parameters


def _needs_ordered_batches(args: Namespace) -> bool:
    return args.command in _SEQ_ORDERED_COMMANDS and not args.kafka


def _add_parameter_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    is_required = parameter.default is parameter.empty
    default = None if is_required else parameter.default
    help_text = _HELP[parameter.name] + (
        "" if default is None else " (default: %(default)s)"
    )
    kwargs = {
        "type": _PARSERS.get(param_type, str),
        "default": default,
        "help": help_text,
    }
    if parameter.kind is parameter.POSITIONAL_ONLY:
        parser.add_argument(
            parameter.name, nargs=None if is_required else "?", **kwargs
        )
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, required=is_required, **kwargs)


def _add_message_source(parser: ArgumentParser, is_streaming: bool) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    kafka_kwargs = {"nargs": 3, "metavar": ("BROKERS", "TOPIC", "GROUP")}
    if is_streaming:
        source.add_argument(
            "--kafka", **kafka_kwargs, help="subscribe at the topic's current end"
        )
        source.add_argument(
            "--mirror", help="file copy of the log, also read from its end"
        )
        source.add_argument(
            "--inbox", help="folder in which Parquet files of messages arrive"
        )
        parser.add_argument(
            "--max-batch-records",
            type=int,
            default=DEFAULT_BATCH_RECORDS,
            help="records per batch from Kafka, or from files cut by seq (default: %(default)s)",
        )
    else:
        source.add_argument(
            "--kafka", **kafka_kwargs, help="read all that the topic retains"
        )
        source.add_argument("--messages", help="Parquet table of messages")


def _add_pacing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval-ms",
        type=int,
        default=LIVE.interval_ms,
        help="time between writes (default: %(default)s)",
    )
    parser.add_argument(
        "--max-retries",
        type=int,
        default=LIVE.max_retries,
        help="retries of a failed write (default: %(default)s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what has arrived, then stop"
    )


def _subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return KafkaLog(*args.kafka, args.max_batch_records).subscribe(spark)
    batch_bytes = sys.maxsize if _needs_ordered_batches(args) else None
    if args.mirror:
        return MirroredLog(args.mirror, args.progress, batch_bytes).subscribe(spark)
    return stream_folder(spark, args.inbox, schemas.MESSAGES_SCHEMA, batch_bytes)


def _scan_log(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return KafkaLog(*args.kafka).scan(spark)
    return _read_parquet(spark, args.messages, schemas.MESSAGES_SCHEMA)


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if is_table(spark, path):
        return load_table(spark, path)
    return spark.read.schema(schema).parquet(path)
