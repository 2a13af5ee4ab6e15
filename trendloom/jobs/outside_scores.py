"""Score titles with an external language service, which is slow, costs money and can fail.

Executors send each distinct title once, in fixed-size requests. Scores are cached in a table, so
later runs only request new titles. A request that keeps failing is bisected until the failing
titles are isolated. Those fall back to the keyword score and are retried on the next run.
"""

import logging
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.sentiment import keyword_score, score_to_label
from trendloom.plans.partitioning import core_count
from trendloom.plans.workspace import materialize
from trendloom.sinks import retry
from trendloom.sinks.keyed_table import KeyedTable, TableLayout, save_table

log = logging.getLogger(__name__)

# Pickle task code by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(retry)

_SCORE_CACHE_LAYOUT = TableLayout("title string, answer int", keys=["title"])


class Scorer(Protocol):
    """A scoring service client. It must be picklable, since it runs on the executors."""

    def __call__(self, titles: Sequence[str]) -> Sequence[int]:
        """Return -1, 0 or 1 for each title, or raise on failure."""


def score_titles(
    items: DataFrame,
    scorer: Scorer,
    answers: str,
    target: str,
    request_size: int = 100,
    max_retries: int = 3,
    retry_pause_ms: int = 1000,
) -> DataFrame:
    """Write each distinct title with its `score` and `label` from an external scorer.

    `scored_by` is KEPT for a score cached by an earlier run, ASKED for a newly fetched one, and
    FALLBACK if the scorer fails even on a single-title request. A malformed response counts as a
    failure. Null and empty titles are skipped.
    """
    if request_size < 1:
        raise ValueError(f"the request size must be positive, not {request_size}")
    spark = items.sparkSession
    score_cache = KeyedTable(spark, answers, _SCORE_CACHE_LAYOUT)
    distinct_titles = items.select("title").filter(F.col("title") != "").distinct()
    titles = materialize(distinct_titles.join(score_cache.read(), "title", "left"))

    def request_scores(title_batch: Sequence[str]) -> list[int]:
        return retry.with_retries(
            lambda: _score_and_validate(scorer, title_batch),
            max_retries,
            retry_pause_ms,
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), request_size):
                chunk = batch[start : start + request_size]
                scores = _bisect_on_failure(request_scores, chunk["title"].to_pylist())
                yield chunk.append_column("answer", pa.array(scores, pa.int32()))

    cache_misses = titles.filter(F.isnull("answer")).select("title")
    fetched_scores = materialize(
        cache_misses.repartition(core_count(spark), "title").mapInArrow(
            score_batches, _SCORE_CACHE_LAYOUT.schema
        )
    )
    score_cache.upsert(fetched_scores.dropna(), f"run-{uuid.uuid4().hex}")

    score_source = F.when(F.isnull("answer"), "FALLBACK").otherwise("ASKED")
    scored = (
        fetched_scores.withColumn("scored_by", score_source)
        .union(titles.dropna().withColumn("scored_by", F.lit("KEPT")))
        .withColumn("score", F.coalesce("answer", keyword_score("title")))
        .select(
            "title", "score", score_to_label(F.col("score")).alias("label"), "scored_by"
        )
    )
    return save_table(scored, target)


def trial_scorer(titles: Sequence[str]) -> list[int]:
    """Score titles by length and reject long ones. A stub service for trying out the job."""
    if any(len(title) > 200 for title in titles):
        raise ValueError("a title is too long")
    return [len(title) % 3 - 1 for title in titles]


def _score_and_validate(scorer: Scorer, titles: Sequence[str]) -> list[int]:
    scores = list(scorer(titles))
    if len(scores) != len(titles) or not set(scores) <= {-1, 0, 1}:
        raise ValueError("the scorer must answer -1, 0 or 1 for each title")
    return [int(score) for score in scores]


def _bisect_on_failure(
    request_scores: Callable[[Sequence[str]], list[int]], titles: Sequence[str]
) -> list[int | None]:
    try:
        return request_scores(titles)
    except Exception as error:
        if len(titles) == 1:
            log.warning("the scorer fails on %.40r: %s", titles[0], error)
            return [None]
    mid = len(titles) // 2
    return _bisect_on_failure(request_scores, titles[:mid]) + _bisect_on_failure(
        request_scores, titles[mid:]
    )
