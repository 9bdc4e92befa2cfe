"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.storage import ScratchSpace


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``id`` to its ``component``, the minimum reachable id. Root nodes are omitted.

    ``edges_df`` has two id columns. Each edge is directed toward its lower id. An iteration hooks
    a node's other parents onto its minimum parent, then advances every edge one hop (pointer
    jumping). The edge count never grows, and the graph converges to one star per component. The
    result is read from ``scratch``.
    """
    pairs_df = edges_df.toDF("one", "other").filter("one != other")
    parents_df = scratch.table(
        pairs_df.selectExpr(
            "greatest(one, other) AS id", "least(one, other) AS component"
        ).distinct()
    )
    prev_checksum = (0, None)
    checksum = _convergence_checksum(parents_df)
    while checksum != prev_checksum:
        # Materialize so Spark can broadcast it or split join partitions skewed by hub nodes.
        min_parent_df = scratch.table(
            parents_df.groupBy("id").agg(F.min("component").alias("least"))
        )
        hooked_df = parents_df.join(min_parent_df, "id").selectExpr(
            "IF(component = least, id, component) AS id", "least"
        )
        shortcut_df = hooked_df.join(
            min_parent_df.toDF("least", "further"), "least", "left"
        ).selectExpr("id", "coalesce(further, least) AS component")
        parents_df = scratch.advance(parents_df, shortcut_df.distinct())
        scratch.release(min_parent_df)
        prev_checksum = checksum
        checksum = _convergence_checksum(parents_df)
    return parents_df


def _convergence_checksum(parents_df: DataFrame) -> tuple:
    """Return the edge count and endpoint sum. Any update merges edges or lowers an endpoint."""
    endpoint_sum = "CAST(id AS decimal(28)) + CAST(component AS decimal(28))"
    return tuple(parents_df.selectExpr("count(*)", f"sum({endpoint_sum})").first())
