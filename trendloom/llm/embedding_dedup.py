"""Exact near-duplicate detection for embeddings, using spherical k-means to prune comparisons.

Each vector is assigned to the cell of its nearest centroid (`home`). Its candidate cells (`reach`)
are those that an angular bound cannot prune. Identical vectors are deduplicated and counted, then
the distinct vectors are sorted by cell and packed into blocks. Two blocks form a tile if the
candidate cells of one overlap the assigned cells of the other. Each tile is evaluated with one
matrix multiplication and emits only link counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.arrays import expand_counts, find_run_boundaries, union_components
from trendloom.llm.columns import digest
from trendloom.llm.frames import stored, left_join_lookup
from trendloom.plans.components import connected_components
from trendloom.plans.partitioning import join_null_safe
from trendloom.session import temporary_settings

_BLOCK_SCHEMA = (
    "block binary, width int, homes array<int>, reach array<int>, members binary"
)
_SAMPLES_PER_CELL = 16
_LLOYD_ITERATIONS = 8

# Approximate limit on the number of vector-centroid dot products computed per batch.
_MAX_PRODUCTS_PER_BATCH = 1 << 21

# Each block is stored in one row, so high-dimensional vectors get smaller blocks and Arrow batches
# are limited to a few tiles.
_BLOCK_VALUES = 1 << 18
_TILE_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}

# Fallback cell for all vectors whose dimension differs from that of the centroids.
_NO_CELL = -1

# Safety margin for pruning a cell, well above any floating-point rounding error.
_TOLERANCE = 1e-5


def link_embeddings(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.95,
    probes: int = 6,
    cells: int | None = None,
    sample_values: int = 1 << 24,
    tile_side: int = 1024,
) -> DataFrame:
    """Cluster rows (`vec_id`, `embedding`) by linking pairs with cosine similarity >= `threshold`.

    Adds `n_links` (the number of other directly linked rows), `component_id` (the minimum `vec_id`
    in the connected component) and `kept` (true for the row with that ID). Similarity is computed
    in double precision, with no false positives or false negatives. The other parameters affect
    only performance. The cost is quadratic when no cell can be pruned, as in large groups of
    near-duplicates or in data with no cluster structure.

    For each vector, cells are pruned using their boundaries with its `probes` nearest cells.
    `cells` defaults to sqrt(distinct vectors * probes). Centroids are fitted on a sample of at most
    `sample_values` elements (vectors * dimension), which also bounds the broadcast size.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors
    of different dimensions are never linked. Duplicate rows are counted individually. A row with a
    null ID can still connect other rows, but is kept only if all IDs in its component are null.
    """
    if not -1 <= threshold <= 1 or min(probes, tile_side, cells or 1) < 1:
        raise ValueError(
            "the threshold must be a cosine; probes, cells and tiles must be positive"
        )
    values = F.col("embedding").cast("array<double>")
    key = F.when(_is_finite_nonzero(values), digest(values.cast("string")))
    distinct_df = stored(
        vectors_df.select(key.alias("key"), "embedding", "vec_id")
        .filter(F.isnotnull("key"))
        .groupBy("key", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    )
    spark = vectors_df.sparkSession
    centroids = spark.sparkContext.broadcast(
        _fit_centroids(distinct_df, probes, cells, sample_values)
    )
    width = F.size("embedding").alias("width")
    cell_id = _assign_cell(centroids).alias("home")
    blocks = stored(
        stored(distinct_df.select("key", "embedding", "copies", width, cell_id))
        .orderBy("width", "home", "key")
        .mapInArrow(
            partial(_pack_blocks, centroids, threshold, probes, tile_side),
            _BLOCK_SCHEMA,
        )
    )
    with temporary_settings(spark, _TILE_BATCH_CONF):
        compare = partial(_compare_tiles, threshold=threshold)
        links_df = stored(
            _tiles(blocks).mapInArrow(compare, "key binary, root binary, links bigint")
        )

    components_df = (
        distinct_df.drop("embedding")
        .join(links_df.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(
            connected_components(links_df, "key", "root").toDF("key", "root"),
            "key",
            "left",
        )
        .selectExpr(
            "key",
            "vec_id",
            "coalesce(root, key) AS root",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("vec_id").alias("component_id")
    )
    lookup_df = join_null_safe(components_df, component_ids_df, ["root"]).select(
        "key", "n_links", "component_id"
    )
    return (
        left_join_lookup(vectors_df, lookup_df, {"key": key})
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def spherical_k_means(sample: np.ndarray, cells: int) -> np.ndarray:
    """Fit unit-norm centroids with Lloyd's algorithm. `sample` must be in random order."""
    sample = _normalize_rows(sample).astype(np.float32)
    centroids = sample[:cells]
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalize_rows(sums), centroids
        )
    return centroids


def _is_finite_nonzero(values: Column) -> Column:
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(values, lambda value: value != 0)


def _fit_centroids(
    distinct_df: DataFrame, probes: int, cells: int | None, max_sample_values: int
) -> np.ndarray:
    """Fit centroids of the most common embedding dimension and return them in double precision."""
    count, width = distinct_df.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    if not count:
        return np.ones((1, 1))
    cells = cells or math.ceil(math.sqrt(count * probes))
    sample_size = max(min(cells * _SAMPLES_PER_CELL, max_sample_values // width), 1)
    # Keys are hashes, so the smallest form a random sample. Filter first to avoid a full sort.
    hash_fraction = (
        F.conv(F.hex(F.substring("key", 1, 6)), 16, 10).cast("bigint") / 2.0**48
    )
    sample_df = (
        distinct_df.filter(hash_fraction * count <= 2 * sample_size + 64)
        .orderBy("key")
        .limit(sample_size)
    )
    vectors = (
        sample_df.select(F.slice("embedding", 1, width)).toArrow()[0].combine_chunks()
    )
    return _order_by_nearest_neighbor(
        _normalize_rows(
            spherical_k_means(_to_scaled_matrix(vectors, width), cells).astype(float)
        )
    )


def _order_by_nearest_neighbor(centroids: np.ndarray) -> np.ndarray:
    """Order centroids greedily by nearest neighbor so that a block's cells are close together."""
    ordered = centroids.copy()
    for i in range(1, len(ordered)):
        nearest = i + (ordered[i:] @ ordered[i - 1]).argmax()
        ordered[[i, nearest]] = ordered[[nearest, i]]
    return ordered


def _assign_cell(centroids: Broadcast) -> Column:
    """Return a column with the cell ID of each row's `embedding`."""

    @F.arrow_udf("int")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        width = centroids.value.shape[1]
        nearest = _find_nearest_centroids(
            _to_scaled_matrix(vectors, width), centroids.value, 1
        )[:, 0]
        return pa.array(
            np.where(vectors.value_lengths().to_numpy() == width, nearest, _NO_CELL)
        )

    return find_nearest_cell("embedding")


def _find_candidate_cells(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float, probes: int
) -> np.ndarray:
    """Return the cells that could contain a match for any of the given unit vectors.

    A cell lies entirely on one side of the hyperplane bisecting its centroid and any other. If a
    vector is beyond that hyperplane by more than the threshold angle, it has no match in the cell.
    """
    threshold_sine = math.sqrt(1 - max(threshold, 0) ** 2)
    is_candidate = np.zeros(len(centroids), bool)
    batch_size = max(_MAX_PRODUCTS_PER_BATCH // len(centroids), 1)
    for start in range(0, len(vectors), batch_size):
        batch = vectors[start : start + batch_size]
        dot_products = batch @ centroids.T
        within_bound = np.ones(dot_products.shape, bool)
        for probe_cells in _find_nearest_centroids(
            batch, centroids, min(probes, len(centroids))
        ).T:
            unique_cells, inverse_idx = np.unique(probe_cells, return_inverse=True)
            distances = np.sqrt(
                np.maximum(2 - 2 * centroids[unique_cells] @ centroids.T, 0)
            )
            margins = (
                np.take_along_axis(dot_products, probe_cells[:, None], axis=1)
                - dot_products
            )
            within_bound &= (
                margins <= (threshold_sine * distances + _TOLERANCE)[inverse_idx]
            )
        is_candidate |= within_bound.any(axis=0)
    return np.flatnonzero(is_candidate)


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by exact powers of two so squares cannot overflow."""
    row_idx, col_idx = expand_counts(vectors.value_lengths().to_numpy())
    in_bounds = col_idx < width
    matrix = np.zeros((len(vectors), width))
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    nearest = np.empty((len(vectors), count), np.int32)
    batch_size = max(_MAX_PRODUCTS_PER_BATCH // len(centroids), 1)
    for start in range(0, len(vectors), batch_size):
        dot_products = vectors[start : start + batch_size] @ centroids.T
        for rank in range(count):
            nearest[start : start + batch_size, rank] = best_idx = dot_products.argmax(
                axis=1
            )
            dot_products[np.arange(len(dot_products)), best_idx] = -np.inf
    return nearest


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], side: int
) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by `width` into blocks of up to `side` vectors of the same dimension."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        widths, blocks = batch["width"].to_numpy(), []
        for start, end in pairwise(find_run_boundaries(widths)):
            block_size = min(side, max(_BLOCK_VALUES // widths[start], 1))
            blocks += [
                batch[i : min(i + block_size, end)]
                for i in range(start, end, block_size)
            ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _pack_blocks(
    centroids: Broadcast,
    threshold: float,
    probes: int,
    side: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each block into one row, using its first key as the block ID."""
    for block in _split_into_blocks(batches, side):
        width = block["width"][0].as_py()
        assigned_cells = candidate_cells = np.unique(block["home"])
        if _NO_CELL not in assigned_cells:
            vectors = _normalize_rows(_to_scaled_matrix(block["embedding"], width))
            candidate_cells = _find_candidate_cells(
                vectors, centroids.value, threshold, probes
            ).astype(np.int32)
        members = block.select(["key", "embedding", "copies"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, members.schema) as writer:
            writer.write_batch(members)
        yield pa.record_batch(
            {
                "block": block["key"][:1],
                "width": block["width"][:1],
                "homes": [assigned_cells],
                "reach": [candidate_cells],
                "members": [sink.getvalue().to_pybytes()],
            }
        )


def _tiles(blocks: DataFrame) -> DataFrame:
    """Return each candidate pair of blocks once, including self-pairs.

    Linked vectors are always in each other's candidate cells, so checking one direction is enough.
    Tasks read blocks directly from storage, since a shuffle would rewrite each block once per tile.
    """
    join_condition = F.expr(
        "one.width = other.width AND one.block <= other.block "
        "AND arrays_overlap(one.reach, other.homes)"
    )
    return (
        blocks.alias("one")
        .join(blocks.hint("shuffle_replicate_nl").alias("other"), join_condition)
        .selectExpr("one.width", "one.members AS rows", "other.members AS columns")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width, *payloads in zip(*batch.columns):
            blocks = (
                pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
                for payload in payloads
            )
            yield _compare_tile(*blocks, width.as_py(), threshold)


def _compare_tile(
    rows: pa.RecordBatch, columns: pa.RecordBatch, width: int, threshold: float
) -> pa.RecordBatch:
    """Compare two blocks and return each linked vector's component root and link count.

    When a block is compared with itself, only the row side is counted to avoid double counting.
    """
    tile = pa.concat_batches([columns, rows])
    num_columns = len(columns)
    matrix = _to_scaled_matrix(tile["embedding"], width)
    norms = np.linalg.norm(matrix, axis=1)
    similarities = matrix[num_columns:] @ matrix[:num_columns].T
    similarities /= np.outer(norms[num_columns:], norms[:num_columns])
    keys = tile["key"].dictionary_encode()
    node_ids = keys.indices.to_numpy()
    num_nodes = len(keys.dictionary)
    is_link = (similarities >= threshold) & (
        node_ids[num_columns:, None] != node_ids[:num_columns]
    )
    row_idx, col_idx = np.divmod(np.flatnonzero(is_link), num_columns)
    row_idx += num_columns

    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(node_ids[row_idx], copies[col_idx], num_nodes)
    if num_nodes > num_columns:
        link_counts += np.bincount(node_ids[col_idx], copies[row_idx], num_nodes)
    roots = union_components(np.arange(num_nodes), node_ids[row_idx], node_ids[col_idx])
    linked_nodes = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "key": keys.dictionary.take(linked_nodes),
            "root": keys.dictionary.take(roots[linked_nodes]),
            "links": link_counts[linked_nodes].astype(np.int64),
        }
    )
