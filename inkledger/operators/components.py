"""Distributed connected components for graphs of any topology and size."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from inkledger.operators.joins import lookup_join
from inkledger.session import materialize


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's representative (``leader``): the node within two hops that has the lowest seeded hash."""
    adjacency = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    priorities = [
        struct(xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("node"))
        for endpoint in adjacency.columns
    ]
    candidates = adjacency.groupBy("neighbour").agg(
        F.min(least(*priorities)).alias("candidate")
    )
    return (
        lookup_join(adjacency, candidates, "neighbour", "inner")
        .groupBy("node")
        .agg(F.min("candidate")["node"].alias("leader"))
    )


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined_df = lookup_join(df, representatives.toDF(column, "_leader"), column)
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to its component's ``leader``. Self-loops are ignored.

    Each iteration merges every node into a nearby representative and continues on the contracted graph (local
    contraction; Łącki, Mirrokni and Włodarczyk, 2018). A star collapses in one iteration and a path shrinks to a third
    of its length, so the iteration count is logarithmic in the size of the largest component. A node's neighbours are
    never collected in a single task.
    """
    edges = materialize(_deduplicate_edges(edges))
    contractions = []
    for seed in count():
        representatives = materialize(_choose_representatives(edges, seed))
        contractions.append(representatives)
        edges = materialize(
            _deduplicate_edges(
                _map_to_representatives(
                    _map_to_representatives(edges, "a", representatives),
                    "b",
                    representatives,
                )
            )
        )
        if edges.isEmpty():
            break
    components = contractions.pop()
    for representatives in reversed(contractions):
        components = _map_to_representatives(representatives, "leader", components)
    return components
