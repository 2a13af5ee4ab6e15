"""Helpers for building and checking small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])


def create_df(spark, rows, schema=DOCUMENT_SCHEMA, num_partitions=3):
    """Create a DataFrame from tuples and repartition it into `num_partitions` partitions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def collect_sorted_rows(df, *columns):
    """Collect the selected columns as tuples in a deterministic order."""
    rows = df.select(*columns).toArrow().to_pylist()
    return sort_rows(tuple(row.values()) for row in rows)


def sort_rows(rows):
    return sorted(rows, key=repr)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    """Map an integer to a unique alphabetic word."""
    syllables = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "tö", "vu", "ze"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def make_edge_case_documents(first_id: int) -> list[tuple]:
    """Return rows covering nulls, blank text, duplicate rows and ids, and special characters."""
    duplicate_text = (
        "a row that the table holds twice, with the same id and the same text in both"
    )
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "\n\n",
        "One",
        "ÀÉ İstanbul ß 😀😀 \x00 中文",
        duplicate_text,
    ]
    return [
        *enumerate(texts, first_id),
        (first_id + len(texts) - 1, duplicate_text),
        (
            first_id + len(texts) - 1,
            "another text under an id that is already in use by a row",
        ),
        (None, duplicate_text),
        (None, None),
    ]


def with_conflicting_columns(df, *result_columns):
    """Add columns whose names collide with result or internal columns, or need quoting."""
    names = [*result_columns, *PASSTHROUGH_COLUMNS]
    return df.withColumns({name: F.lit("given") for name in names})


def assert_passthrough_columns_unchanged(df):
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    values = collect_sorted_rows(df, *(f"`{name}`" for name in PASSTHROUGH_COLUMNS))
    assert set(values) == {("given",) * len(PASSTHROUGH_COLUMNS)}


PASSTHROUGH_COLUMNS = [
    *("key", "count", "root", "value", "text_key", "text_hash", "group", "a.b"),
    *(
        "_fields",
        "_block",
        "_group",
        "_run",
        "_rows",
        "_row",
        "_keys",
        "_own_key",
        "_their_spans",
    ),
]


def reference_component_roots(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node in its connected component, by brute force."""
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def min_ids_by_component(ids, roots) -> list:
    """Return the minimum non-null id in each node's connected component."""
    return [
        min(
            (i for i, r in zip(ids, roots) if r == root and i is not None), default=None
        )
        for root in roots
    ]
