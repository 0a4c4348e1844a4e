"""Approximate nearest-neighbour search using greedy beam search over a ``NeighbourGraph``.

Each query keeps a beam of the nearest nodes visited so far, and each step expands the best unexpanded ones until none
remain. All queries advance together: a join fetches the edges, and each query vector is sent once to every block that
contains one of its candidates. Neither the graph nor the queries need to fit on a single machine.

If recall is still too low at the maximum beam width, the search falls back to a blockwise brute-force comparison.
"""

import warnings
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from inkledger.llm.frames import checkpoint_and_release_shuffle
from inkledger.llm.neighbour_graph import (
    NeighbourGraph,
    as_matrix,
    compute_block_count,
    flatten_lists,
    top_n_per_group,
    split_by_block,
    prepare_vectors,
)
from inkledger.operators.joins import lookup_join
from inkledger.session import get_shuffle_partitions

_ENTRY_POINTS = 16
# A beam entry's cost is its negative cosine similarity. The entry stays open until its node is expanded.
_BEAM_SCHEMA = "array<struct<cost: double, node: bigint, open: boolean>>"
_COMPONENTS_PER_BATCH = 1 << 17
_COSINES_PER_BATCH = 1 << 21
# Upper bound on the floating-point difference between two ways of computing the same cosine.
_ROUNDING_TOLERANCE = 1e-9


def _init_searches(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Create one search per distinct vector, starting from hash-sampled entry points and its own node, if indexed."""
    num_nodes = max(1, graph.size)
    sample_idx = sequence(lit(1), lit(_ENTRY_POINTS))
    entry_points = transform(
        sample_idx, lambda i: pmod(xxhash64("digest", i), lit(num_nodes))
    )
    searches = queries.dropDuplicates(["digest"]).join(
        graph.nodes.select("digest", "node"), "digest", "left"
    )
    return searches.select(
        col("digest").alias("search"),
        "vector",
        "norm",
        array().cast(_BEAM_SCHEMA).alias("beam"),
        array().cast("array<bigint>").alias("seen"),
        array_distinct(array_compact(array_append(entry_points, col("node")))).alias(
            "followed"
        ),
    )


def _find_nearest_candidates(
    asks: pa.RecordBatch, nodes: pa.Table, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield beam entries for each request's ``width`` nearest ``next`` nodes within its cost threshold (``bar``)."""
    (request_idx, node_ids), query_vectors, node_vectors = (
        flatten_lists(asks["next"]),
        as_matrix(asks["vector"]),
        as_matrix(nodes["vector"]),
    )
    node_idx = nodes["node"].to_numpy().searchsorted(node_ids)
    costs = np.empty(len(node_ids))
    chunk_size = 1 + _COMPONENTS_PER_BATCH // node_vectors.shape[1]
    for start in range(0, len(node_ids), chunk_size):
        chunk = slice(start, start + chunk_size)
        costs[chunk] = -np.multiply(
            query_vectors[request_idx[chunk]],
            node_vectors[node_idx[chunk]],
            dtype=float,
        ).sum(axis=1)
    costs /= asks["norm"].to_numpy()[request_idx] * nodes["norm"].to_numpy()[node_idx]
    nearest_idx = np.flatnonzero(costs <= asks["bar"].to_numpy()[request_idx])
    nearest_idx = nearest_idx[
        np.lexsort(
            (node_ids[nearest_idx], costs[nearest_idx], request_idx[nearest_idx])
        )
    ]
    nearest_idx = nearest_idx[
        np.arange(len(nearest_idx))
        - request_idx[nearest_idx].searchsorted(request_idx[nearest_idx])
        < width
    ]
    entries = pa.StructArray.from_arrays(
        [costs[nearest_idx], node_ids[nearest_idx], np.ones(len(nearest_idx), bool)],
        ["cost", "node", "open"],
    )
    offsets = request_idx[nearest_idx].searchsorted(np.arange(len(asks) + 1))
    yield pa.record_batch(
        {"search": asks["search"], "found": pa.ListArray.from_arrays(offsets, entries)}
    )


def _find_nearest_in_block(
    asks: pa.RecordBatch, nodes: pa.Table, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield beam entries for the ``width`` nearest nodes in each request's block.

    Matrix product rounding varies by batch, so it is only used to build a shortlist, which is then rescored the same
    way as in beam search.
    """
    for block in np.unique(asks["block"].to_numpy()):
        block_requests, block_nodes = (
            table.filter(table["block"].to_numpy() == block) for table in (asks, nodes)
        )
        unit_vectors = (
            as_matrix(block_nodes["vector"]) / block_nodes["norm"].to_numpy()[:, None]
        )
        node_ids = block_nodes["node"].to_numpy()
        chunk_size = 1 + _COSINES_PER_BATCH // len(block_nodes)
        kth = -min(width, len(block_nodes))
        for start in range(0, len(block_requests), chunk_size):
            chunk = block_requests.slice(start, chunk_size)
            cosines = (
                as_matrix(chunk["vector"])
                / chunk["norm"].to_numpy()[:, None]
                @ unit_vectors.T
            )
            request_idx, node_idx = np.nonzero(
                cosines >= np.partition(cosines, kth)[:, [kth]] - _ROUNDING_TOLERANCE
            )
            shortlists = pa.ListArray.from_arrays(
                request_idx.searchsorted(np.arange(len(chunk) + 1)), node_ids[node_idx]
            )
            yield from _find_nearest_candidates(
                chunk.append_column("next", shortlists), block_nodes, width
            )


def _process_search_requests(
    batches: Iterator[pa.RecordBatch], nearest: Callable
) -> Iterator[pa.RecordBatch]:
    """Buffer the partition's nodes, which are sorted first, then stream any number of requests through ``nearest``."""
    node_batches, nodes = [], None
    for batch in batches:
        first_request_idx = len(batch) - batch["node"].null_count
        if first_request_idx:
            node_batches.append(
                batch.slice(0, first_request_idx).select(
                    ["node", "vector", "norm", "block"]
                )
            )
        if first_request_idx < len(batch):
            nodes = nodes or pa.Table.from_batches(node_batches).combine_chunks()
            yield from nearest(batch.slice(first_request_idx), nodes)


def _compute_graph_block_count(graph: NeighbourGraph) -> int:
    return compute_block_count(
        graph.nodes.sparkSession, graph.size, graph.size * graph.dimensions * 8
    )


def _query_blocks(
    graph: NeighbourGraph, asks: DataFrame, num_blocks: int, nearest: Callable
) -> DataFrame:
    """Co-partition requests and nodes by ``block`` and apply ``nearest``, returning ``search`` and ``found``."""
    return (
        asks.unionByName(
            graph.nodes.select(
                "node", "vector", "norm", (col("node") % num_blocks).alias("block")
            ),
            True,
        )
        .repartition(num_blocks, "block")
        .sortWithinPartitions(asc_nulls_last("node"))
        .mapInArrow(
            partial(_process_search_requests, nearest=nearest),
            f"search string, found {_BEAM_SCHEMA}",
        )
    )


def _advance_beam(graph: NeighbourGraph, searches: DataFrame, width: int) -> DataFrame:
    """Expand each search's frontier (``followed``), score unvisited nodes, update the beam and pick a new frontier."""
    spark = searches.sparkSession
    frontier = searches.select("search", explode("followed").alias("node"))
    # Repartition explicitly: search rows are small but expensive to process, so size is a poor guide to parallelism.
    reached_nodes = (
        lookup_join(frontier, graph.nodes.select("node", "links"), "node", "inner")
        .repartition(get_shuffle_partitions(spark), "search")
        .groupBy("search")
        .agg(flatten(collect_list(concat("links", array("node")))).alias("reached"))
    )
    searches = searches.join(reached_nodes, "search").withColumn(
        "next", array_except("reached", "seen")
    )

    num_blocks = _compute_graph_block_count(graph)
    cost_threshold = coalesce(get("beam", width - 1)["cost"], lit(float("inf")))
    requests = split_by_block(
        searches.select(
            "search", "vector", "norm", cost_threshold.alias("bar"), "next"
        ),
        "next",
        num_blocks,
    )
    candidates = (
        _query_blocks(
            graph, requests, num_blocks, partial(_find_nearest_candidates, width=width)
        )
        .groupBy("search")
        .agg(flatten(collect_list("found")).alias("found"))
    )
    next_frontier = F.slice(
        F.filter("beam", lambda entry: entry["open"])["node"], 1, max(1, width // 2)
    )

    def close_if_in_frontier(entry: Column) -> Column:
        return entry.withField(
            "open", entry["open"] & ~array_contains("followed", entry["node"])
        )

    return (
        searches.join(candidates, "search", "left")
        .withColumn(
            "beam",
            F.slice(sort_array(concat("beam", coalesce("found", array()))), 1, width),
        )
        .withColumn("followed", next_frontier)
        .withColumns(
            {
                "beam": transform("beam", close_if_in_frontier),
                "seen": concat("seen", "next"),
            }
        )
        .drop("reached", "next", "found")
    )


def _beam_search(
    graph: NeighbourGraph, queries: DataFrame, k: int, width: int
) -> DataFrame:
    """Run beam search to completion and return the top ``k`` entries per ``search``, with ``node`` and ``cost``."""
    searches = checkpoint_and_release_shuffle(_init_searches(graph, queries))
    beams = None
    is_finished = size("followed") == 0
    while beams is None or not searches.isEmpty():
        updated_df = checkpoint_and_release_shuffle(
            _advance_beam(graph, searches, width)
        )
        finished_df = updated_df.filter(is_finished).select("search", "beam")
        searches = updated_df.filter(~is_finished)
        beams = finished_df if beams is None else beams.union(finished_df)
    return beams.select("search", inline(F.slice("beam", 1, k)))


def _exact_search(graph: NeighbourGraph, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest nodes per ``search`` by replicating each distinct query vector to every block."""
    num_blocks = _compute_graph_block_count(graph)
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    searches = queries.dropDuplicates(["digest"]).select(
        col("digest").alias("search"), "vector", "norm"
    )
    requests = searches.withColumn("bar", lit(float("inf"))).withColumn(
        "block", block_ids
    )
    candidates = _query_blocks(
        graph, requests, num_blocks, partial(_find_nearest_in_block, width=k)
    )
    return top_n_per_group(
        candidates.select("search", inline("found")), ["search"], ["cost", "node"], k
    ).drop("rank")


def _rank_nearest_rows(
    graph: NeighbourGraph, queries: DataFrame, nearest: DataFrame, k: int
) -> DataFrame:
    """Return ``rank``, ``neighbour`` and ``score`` of the k nearest other rows per query ``id`` and ``search``."""
    # Keeping k + 1 nodes and k + 1 rows per node leaves enough results after excluding the self-match.
    members = top_n_per_group(
        graph.rows.select("digest", "id"), ["digest"], ["id"], k + 1
    )
    node_row_ids = members.join(graph.nodes, "digest").select(
        "node", col("id").alias("neighbour")
    )
    candidates = lookup_join(nearest, node_row_ids, "node", "inner").withColumn(
        "score", 0.0 - col("cost")
    )
    query_candidates = lookup_join(
        queries.select("id", col("digest").alias("search")),
        candidates,
        "search",
        "inner",
    )
    neighbours = query_candidates.filter(col("id") != col("neighbour"))
    return checkpoint_and_release_shuffle(
        top_n_per_group(neighbours, ["id", "search"], [desc("score"), "neighbour"], k)
    )


def _estimate_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    sample_size: int,
) -> float:
    """Estimate recall@k against a brute-force search on ``sample_size`` queries."""
    sample = (
        queries.orderBy(xxhash64("id", "digest"))
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
    )
    if not sample.num_rows:
        return 1.0
    unit_vectors = as_matrix(sample["vector"]) / sample["norm"].to_numpy()[:, None]
    query_keys = (
        sample.select(["id", "digest"]).rename_columns(["id", "search"]).to_batches()[0]
    )

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids = query_keys["id"].to_numpy(zero_copy_only=False)[:, None]
        top_scores = np.full((len(unit_vectors), k), -np.inf)
        for batch in batches:
            scores = (
                unit_vectors @ as_matrix(batch["vector"]).T / batch["norm"].to_numpy()
            )
            scores[query_ids == batch["id"].to_numpy(zero_copy_only=False)] = -np.inf
            top_scores = np.partition(np.hstack([top_scores, scores]), -k)[:, -k:]
        query_idx, score_idx = np.nonzero(top_scores > -np.inf)
        yield query_keys.take(query_idx).append_column(
            "score", pa.array(top_scores[query_idx, score_idx])
        )

    exact_scores = graph.rows.mapInArrow(
        compute_top_scores, results.select("id", "search", "score").schema
    )
    ground_truth = top_n_per_group(
        exact_scores, ["id", "search"], [desc("score")], k
    ).groupBy("id", "search")
    thresholds = ground_truth.agg(
        F.min("score").alias("bar"),
        count("*").alias("wanted"),
        collect_list("score").alias("best"),
    )
    # Rows tied with the k-th score are interchangeable, but must not count in place of a missed closer neighbour.
    thresholds = thresholds.withColumn(
        "tied",
        size(F.filter("best", lambda score: score - col("bar") <= _ROUNDING_TOLERANCE)),
    )
    margin = col("score") - col("bar")
    hits = (
        count_if(margin > _ROUNDING_TOLERANCE)
        + least(count_if(F.abs(margin) <= _ROUNDING_TOLERANCE), "tied")
    ).alias("hits")
    hits_per_query = (
        thresholds.join(results, ["id", "search"], "left")
        .groupBy("id", "search", "wanted", "tied")
        .agg(hits)
    )
    recall = hits_per_query.agg(F.sum("hits") / F.sum("wanted")).first()[0]
    return 1.0 if recall is None else recall


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 64,
    min_recall: float = 0.93,
    audited_queries: int = 200,
    max_beam: int = 2048,
    key: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return each query's approximate k nearest rows: ``query_id``, 1-based ``rank``, id and exact cosine ``score``.

    The row with the query's own id is excluded, and ties are broken by smallest id. Graphs with at most ``beam`` nodes
    are searched exhaustively. Queries that are invalid for indexing return no rows, and duplicates are searched once.

    Recall is measured against brute force on a hash-based sample of ``audited_queries`` queries. While it is below
    ``min_recall``, all queries are rerun with double the beam width. If ``max_beam`` is not enough, all queries fall
    back to exact search with a warning, since that takes O(queries * nodes) time.
    """
    queries = checkpoint_and_release_shuffle(
        prepare_vectors(queries, key, embedding).filter(
            size("vector") == graph.dimensions
        )
    )
    width = max(beam, k + 1)
    while True:
        results = _rank_nearest_rows(
            graph, queries, _beam_search(graph, queries, k + 1, width), k
        )
        recall = _estimate_recall(graph, queries, results, k, audited_queries)
        if recall >= min_recall:
            break
        if 2 * width > max_beam:
            warnings.warn(
                f"recall is only {recall:.3f} with a beam of {width}; searching exactly",
                stacklevel=2,
            )
            results = _rank_nearest_rows(
                graph, queries, _exact_search(graph, queries, k + 1), k
            )
            break
        width *= 2
    return results.select(
        col("id").alias("query_id"), "rank", col("neighbour").alias(key), "score"
    )
