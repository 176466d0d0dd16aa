"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the size of the largest component, and no task has to collect
a whole component or all of a node's neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from ratemill.operators.skew import with_group_aggregate
from ratemill.sources.scratch import Scratch


def component_roots(
    input_edges_df: DataFrame, group_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Map each connected `node` to its component's minimum node as `parent`; roots are omitted.

    `input_edges_df` has the undirected endpoints `node` and `parent`, plus the `group_cols` that
    scope node IDs. Each step is materialised in `scratch` to truncate the lineage.
    """
    edges_df = scratch.hold(
        _canonicalize_edges(input_edges_df, group_cols, "node", "parent")
    )
    while not _is_star_forest(edges_df, group_cols):
        edges_df = scratch.hold(
            _small_star(scratch.hold(_large_star(edges_df, group_cols)), group_cols)
        )
    return edges_df


def _large_star(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_df = edges_df.select(
        *group_cols, col("parent").alias("node"), col("node").alias("parent")
    )
    neighbours_df = _with_min_neighbour(
        reversed_df, edges_df.unionByName(reversed_df), group_cols
    )
    return _canonicalize_edges(
        neighbours_df.withColumn("least", least("least", "node")),
        group_cols,
        "parent",
        "least",
    )


def _small_star(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    neighbours_df = _with_min_neighbour(edges_df, edges_df, group_cols)
    endpoints_df = neighbours_df.withColumn("end", explode(array("node", "parent")))
    return _canonicalize_edges(endpoints_df, group_cols, "end", "least")


def _with_min_neighbour(
    edges_df: DataFrame, graph_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return with_group_aggregate(
        edges_df,
        graph_df,
        key=[*group_cols, "node"],
        split_by="parent",
        name="least",
        partial=F.min("parent"),
        combine=F.min,
    )


def _canonicalize_edges(
    edges_df: DataFrame, group_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Drop self-loops, orient edges from larger `node` to smaller `parent`, and deduplicate."""
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "parent"
    )
    return (
        edges_df.filter(col(src_col) != col(dst_col))
        .select(*group_cols, *endpoints)
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Check that every node has at most one parent and that every parent is a root."""
    parents_df = edges_df.select(*group_cols, col("parent").alias("node")).distinct()
    node_counts_df = (
        edges_df.select(*group_cols, "node")
        .unionByName(parents_df)
        .groupBy(*group_cols, "node")
        .count()
    )
    return node_counts_df.filter(col("count") > 1).isEmpty()
