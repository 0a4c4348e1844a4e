"""Build an approximate cosine k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour too. Starting from random edges, each
round compares every node's forward and reverse neighbours pairwise, and each node keeps its nearest candidates so far.

To limit skew, identical vectors are deduplicated into one node and each round uses a bounded sample of a node's
incoming edges. Nodes are processed in blocks of bounded size, and a vector is sent once to each block that needs it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_repeat,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    first,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    pmod,
    rint,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from inkledger.llm.frames import checkpoint_and_release_shuffle, limit_arrow_batch_size
from inkledger.operators.ordering import rank_within

# Unit vectors are quantized by scaling to this norm and rounding. Their products are integers below 2^24, which float32
# sums exactly in any order, so the squared distance (``gap``) is deterministic across machines and retries.
_CODE_LENGTH = 4000
_MAX_DISTANCE = 1 << 30
_BLOCK_BYTES = 64 << 20
# Task memory needed for the few candidates that one pivot generates for a node.
_CANDIDATE_BYTES = 96
_NEIGHBOUR_LIST_SCHEMA = "node long, others array<long>, gaps array<int>, new long"


class _CandidateEdges(NamedTuple):
    """Candidate edges within a task, as parallel arrays: source index, neighbour id, squared distance and new flag."""

    taker: np.ndarray
    other: np.ndarray
    gap: np.ndarray
    new: np.ndarray


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN index. ``rows`` comes from ``prepare_vectors``; ``nodes`` holds each distinct vector and its ``links``.

    ``node`` ids run from 0 to ``size - 1``, ordered by each node's smallest row id.
    """

    rows: DataFrame
    nodes: DataFrame
    size: int
    dimensions: int


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two array columns in double precision."""
    return aggregate(
        zip_with(left, right, lambda x, y: x.cast("double") * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def top_n_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. Each task applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def prepare_vectors(df: DataFrame, key: str, embedding: str) -> DataFrame:
    """Return ``id``, ``digest``, ``vector`` and ``norm`` for distinct rows with an id and a finite, non-zero vector.

    Vectors are scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    vectors_df = df.select(col(key).alias("id"), col(embedding).alias("vector"))
    element_type = "float" if vectors_df.dtypes[1][1] == "array<float>" else "double"
    # Spark orders NaN above all other numbers, so the infinity check also rejects null and NaN components.
    max_abs = array_max(
        transform(
            "vector", lambda x: coalesce(F.abs(x.cast("double")), lit(float("nan")))
        )
    )
    scales = array_repeat(
        F.pow(2.0, least(floor(log2(max_abs)), lit(1023))), F.size("vector")
    )
    return (
        vectors_df.filter(
            col("id").isNotNull() & (max_abs > 0) & (max_abs < float("inf"))
        )
        .withColumn(
            "vector",
            zip_with("vector", scales, lambda x, scale: (x / scale).cast(element_type)),
        )
        .withColumn(
            "digest", concat_ws(":", xxhash64("vector"), xxhash64(lit(1), "vector"))
        )
        .dropDuplicates(["id", "digest"])
        .withColumn("norm", sqrt(dot("vector", "vector")))
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into parallel arrays of row indices and values."""
    row_idx = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return row_idx, pc.list_flatten(lists).to_numpy()


def compute_block_count(
    spark: SparkSession, num_nodes: int, required_bytes: int
) -> int:
    """Return a block count that bounds memory per block and, given enough nodes, provides two blocks per core."""
    return max(
        min(2 * spark.sparkContext.defaultParallelism, num_nodes // 256),
        required_bytes // _BLOCK_BYTES + 1,
    )


def split_by_block(df: DataFrame, nodes_col: str, num_blocks: int) -> DataFrame:
    """Split each row into one row per ``block`` in its ``nodes_col`` array, keeping only that block's nodes."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, node_ids = flatten_lists(batch[nodes_col])
            group_keys = row_idx * num_blocks + node_ids % num_blocks
            order = group_keys.argsort()
            starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
            node_lists = pa.ListArray.from_arrays(
                np.append(starts, len(order)), node_ids[order]
            )
            payload = batch.drop_columns(nodes_col)
            first_idx = order[starts]
            chunk_size = 1 + _BLOCK_BYTES // 16 * len(payload) // max(1, payload.nbytes)
            for start in range(0, len(first_idx), chunk_size):
                chunk_idx = first_idx[start : start + chunk_size]
                chunk = payload.take(row_idx[chunk_idx]).append_column(
                    nodes_col, node_lists[start : start + chunk_size]
                )
                yield chunk.append_column(
                    "block", pa.array(node_ids[chunk_idx] % num_blocks)
                )

    template_df = df.select(
        *df.drop(nodes_col).columns, nodes_col, lit(0).cast("long").alias("block")
    )
    return df.mapInArrow(split_batches, template_df.schema.toNullable())


def _select_nearest_candidates(
    node_ids: np.ndarray, candidates: _CandidateEdges, degree: int
) -> pa.Table:
    """Select each node's ``degree`` nearest distinct candidates and count the new ones. The first duplicate is kept."""
    order = np.lexsort((candidates.other, candidates.taker << 32 | candidates.gap))
    order = order[
        (np.diff(candidates.taker[order], prepend=-1) != 0)
        | (np.diff(candidates.other[order], prepend=-1) != 0)
    ]
    source_idx = candidates.taker[order]
    nearest_idx = order[
        np.arange(len(order)) - source_idx.searchsorted(source_idx) < degree
    ]
    starts = np.flatnonzero(np.diff(candidates.taker[nearest_idx], prepend=-1))
    offsets = np.append(starts, len(nearest_idx))
    return pa.table(
        {
            "node": node_ids[candidates.taker[nearest_idx[starts]]],
            "others": pa.ListArray.from_arrays(offsets, candidates.other[nearest_idx]),
            "gaps": pa.ListArray.from_arrays(offsets, candidates.gap[nearest_idx]),
            "new": np.add.reduceat(candidates.new[nearest_idx], starts, dtype=np.int64),
        }
    )


def _generate_candidates(
    block: pa.Table, degree: int, is_first_round: bool
) -> pa.Table:
    """Compare each pivot's neighbours pairwise and return candidates within each node's distance threshold (``bar``).

    The first round has no thresholds yet, so each node gets its two nearest candidates per pivot.
    """
    node_ids = block["node"].to_numpy()
    thresholds = block["bar"].to_numpy()
    codes = as_matrix(block["code"]).astype(np.float32)
    squared_norms = np.einsum("ij,ij->i", codes, codes).astype(np.int32)
    row_idx, pivots = flatten_lists(block["pivots"])
    order, candidates = pivots.argsort(), []
    for group in np.split(row_idx[order], np.flatnonzero(np.diff(pivots[order])) + 1):
        distance_matrix = (
            squared_norms[group, None]
            + squared_norms[group]
            - 2 * (codes[group] @ codes[group].T).astype(np.int32)
        )
        np.fill_diagonal(distance_matrix, _MAX_DISTANCE + 1)
        group_thresholds = (
            np.partition(distance_matrix, 1)[:, 1]
            if is_first_round and len(group) > 2
            else thresholds[group]
        )
        rows, cols = np.nonzero(distance_matrix <= group_thresholds[:, None])
        candidates.append(
            (group[rows], node_ids[group[cols]], distance_matrix[rows, cols])
        )
    source_idx, neighbour_ids, distances = map(
        np.concatenate, zip(*candidates, strict=True)
    )
    return _select_nearest_candidates(
        node_ids,
        _CandidateEdges(
            source_idx, neighbour_ids, distances, np.ones(len(distances), bool)
        ),
        degree,
    )


def _merge_neighbour_lists(block: pa.Table, degree: int) -> pa.Table:
    """Merge each node's current neighbour list (``new`` is 0) with its candidate lists."""
    block = block.sort_by("new")
    node_ids, source_idx = np.unique(block["node"].to_numpy(), return_inverse=True)
    (row_idx, neighbour_ids), (_, distances) = flatten_lists(
        block["others"]
    ), flatten_lists(block["gaps"])
    return _select_nearest_candidates(
        node_ids,
        _CandidateEdges(
            source_idx[row_idx],
            neighbour_ids,
            distances,
            block["new"].to_numpy()[row_idx] > 0,
        ),
        degree,
    )


def _group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    # Set the partition count explicitly: repeated vectors compress so well that AQE would coalesce too many blocks.
    return df.repartition(4 * num_blocks, "block").groupBy("block")


def _run_nn_descent_round(
    codes: DataFrame,
    neighbour_lists: DataFrame,
    degree: int,
    num_blocks: int,
    round_idx: int,
) -> DataFrame:
    """Run one NN-descent round, keeping each node's nearest among its neighbours and their neighbours."""
    edges = neighbour_lists.select("node", explode("others").alias("other"))
    sampled_edges = top_n_per_group(
        edges, ["other"], [xxhash64("node", "other", lit(round_idx))], degree
    )
    both_directions = array(
        struct("node", "other"),
        struct(col("other").alias("node"), col("node").alias("other")),
    )
    pivots = (
        sampled_edges.select(inline(both_directions))
        .groupBy("node")
        .agg(collect_set("other").alias("pivots"))
    )
    thresholds = neighbour_lists.select(
        "node", coalesce(get("gaps", degree - 1), lit(_MAX_DISTANCE)).alias("bar")
    )
    replicated_codes = split_by_block(
        codes.join(pivots, "node").join(thresholds, "node"), "pivots", num_blocks
    )
    candidates = _group_by_block(replicated_codes, num_blocks).applyInArrow(
        lambda block: _generate_candidates(block, degree, round_idx == 0),
        _NEIGHBOUR_LIST_SCHEMA,
    )
    combined_lists = candidates.unionByName(
        neighbour_lists.withColumn("new", lit(0))
    ).withColumn("block", col("node") % num_blocks)
    return checkpoint_and_release_shuffle(
        _group_by_block(combined_lists, num_blocks).applyInArrow(
            lambda block: _merge_neighbour_lists(block, degree), _NEIGHBOUR_LIST_SCHEMA
        )
    )


def _random_neighbours(num_nodes: int, num_samples: int) -> Column:
    """Sample up to ``num_samples`` distinct nodes by hash, excluding the row's own node."""
    node = col("node")
    num_other_nodes = lit(max(1, num_nodes - 1))
    sample_idx = sequence(lit(1), lit(num_samples))
    return array_distinct(
        transform(
            sample_idx,
            lambda i: (node + 1 + pmod(xxhash64(node, i), num_other_nodes)) % num_nodes,
        )
    )


def _build_knn_edges(
    nodes: DataFrame,
    num_nodes: int,
    dimensions: int,
    degree: int,
    max_rounds: int,
    min_change: float,
) -> DataFrame:
    quantized_vector = transform(
        "vector", lambda x: rint(x / col("norm") * _CODE_LENGTH).cast("short")
    )
    # A block holds each vector at most once, so vector memory only matters if the full set exceeds one block.
    vector_bytes = 4 * dimensions if num_nodes * 4 * dimensions > _BLOCK_BYTES else 0
    num_blocks = compute_block_count(
        nodes.sparkSession,
        num_nodes,
        num_nodes * 2 * degree * (_CANDIDATE_BYTES + vector_bytes),
    )
    codes = checkpoint_and_release_shuffle(
        nodes.select("node", quantized_vector.alias("code")).repartition(
            num_blocks, "node"
        )
    )
    neighbour_lists = codes.select(
        "node", _random_neighbours(num_nodes, degree).alias("others")
    )
    neighbour_lists = neighbour_lists.withColumn(
        "gaps", array_repeat(lit(_MAX_DISTANCE), F.size("others"))
    )
    for round_idx in range(max_rounds):
        neighbour_lists = _run_nn_descent_round(
            codes, neighbour_lists, degree, num_blocks, round_idx
        )
        if (
            neighbour_lists.agg(F.sum("new")).first()[0]
            <= min_change * num_nodes * degree
        ):
            break
    return neighbour_lists.select(
        "node", inline(arrays_zip("others", "gaps")).alias("other", "gap")
    )


def build_graph(
    vectors: DataFrame,
    *,
    degree: int = 64,
    min_change: float = 0.25,
    max_rounds: int = 30,
    key: str = "vec_id",
    embedding: str = "embedding",
) -> NeighbourGraph:
    """Build a neighbour graph over all rows, stopping once the fraction of new edges is at most ``min_change``.

    Each node links to its ``degree`` nearest neighbours and up to ``degree`` reverse neighbours. Edges to the next node
    and two random nodes keep separate clusters connected. Each round is checkpointed to the shared directory.

    Rows are skipped if the id is null, or if the vector is null, empty or zero, has a null or non-finite component, or
    differs from the most common length. Duplicate rows are indexed once.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    valid_df = checkpoint_and_release_shuffle(prepare_vectors(vectors, key, embedding))
    most_common = (
        valid_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions = most_common.length if most_common else 0
    valid_df = valid_df.filter(F.size("vector") == dimensions)
    deduplicated_df = valid_df.groupBy("digest").agg(
        F.min("id").alias("id"), *(first(c).alias(c) for c in ("vector", "norm"))
    )
    ranked_df = rank_within(
        deduplicated_df.withColumn("all", lit(0)), "all", ["id", "digest"]
    )
    nodes = checkpoint_and_release_shuffle(
        ranked_df.select(col("rank").alias("node"), "digest", "vector", "norm")
    )
    num_nodes = nodes.count()
    if num_nodes < 2:
        return NeighbourGraph(
            valid_df, nodes.withColumn("links", array("node")), num_nodes, dimensions
        )

    edges = _build_knn_edges(
        nodes, num_nodes, dimensions, degree, max_rounds, min_change
    )
    reverse_edges = top_n_per_group(edges, ["other"], ["gap", "node"], degree).select(
        "other", "node"
    )
    adjacency_lists = (
        edges.select("node", "other")
        .union(reverse_edges)
        .groupBy("node")
        .agg(collect_set("other").alias("links"))
    )
    long_range_links = array_append(
        _random_neighbours(num_nodes, 2), (col("node") + 1) % num_nodes
    )
    linked_nodes = nodes.join(adjacency_lists, "node").withColumn(
        "links", sort_array(array_union("links", long_range_links))
    )
    return NeighbourGraph(
        valid_df, checkpoint_and_release_shuffle(linked_nodes), num_nodes, dimensions
    )
