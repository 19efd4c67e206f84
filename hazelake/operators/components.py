"""Connected components by iterative graph contraction.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). In each iteration, every node merges into the node with the lowest hash among
itself and its neighbours. Each iteration removes a constant fraction of the nodes regardless of
topology, so a chain of n nodes needs about log n iterations on progressively smaller tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, min_by, when, xxhash64

from hazelake.operators.selection import join_aggregates
from hazelake.sources.scratch import Scratch


def label_connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add a ``component`` label, shared by all connected nodes, to rows with a 64-bit ``node`` ID.

    ``edges_df`` has columns ``a`` and ``b``. Edge direction, duplicates and self-loops are ignored.
    The label is the ID of one of the component's nodes. The result depends on tables staged in
    ``scratch``.
    """
    symmetric_edges_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    remaining_edges_df = scratch.stage(symmetric_edges_df.filter("a != b").distinct())
    mappings = []
    while not remaining_edges_df.isEmpty():
        mappings.append(_assign_representatives(remaining_edges_df, seed=len(mappings)))
        remaining_edges_df = scratch.stage(
            _contract_edges(remaining_edges_df, mappings[-1])
        )

    # Compose the mappings in reverse order so that the smallest tables are joined first.
    labels_df = None
    for mapping_df in reversed(mappings):
        labels_df = mapping_df if labels_df is None else _relabel(mapping_df, labels_df)
    singletons_df = nodes_df.withColumn("component", col("node"))
    return singletons_df if labels_df is None else _relabel(singletons_df, labels_df)


def _assign_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` that has an edge to the ``component`` it merges into in this iteration."""
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    min_hash_node = when(hash_a < hash_b, col("a")).otherwise(col("b"))
    representative = min_by(min_hash_node, least(hash_a, hash_b))
    return edges_df.groupBy(col("a").alias("node")).agg(
        representative.alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined_df = join_aggregates(
            edges_df, mapping_df.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges_df = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges_df.filter("a != b").distinct()


def _relabel(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Replace each ``component`` with its label in ``labels_df``, keeping unmatched values."""
    lookup_df = labels_df.select(
        col("node").alias("component"), col("component").alias("onward")
    )
    joined_df = join_aggregates(df, lookup_df, ["component"], "left")
    return joined_df.withColumn("component", coalesce("onward", "component")).select(
        df.columns
    )
