"""Connected components by randomised contraction, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from basketry.scale.scratch import materialize, materialize_and_count
from basketry.scale.skew import salted_join


def _map_to_representatives(
    df: DataFrame, column: str, mapping_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined_df = salted_join(df, mapping_df.toDF(column, "followed"), [column], "left")
    return joined_df.withColumn(column, coalesce("followed", column)).select(
        *df.columns
    )


def _contract_graph(edges_df: DataFrame) -> list[DataFrame]:
    """Merge nodes until no edges remain; return each iteration's ``(node, leader)`` mapping.

    Each node maps to the node with the lowest hash among itself and its neighbours. The hash is
    reseeded every iteration, so a constant expected fraction of nodes is eliminated even on a
    long path.
    """
    mappings = []
    while True:
        canonical_df = edges_df.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges_df, n_edges = materialize_and_count(canonical_df.distinct(), lit(True))
        if not n_edges:
            return mappings
        hash_a, hash_b = (
            xxhash64(lit(len(mappings)), endpoint) for endpoint in ("a", "b")
        )
        candidates_df = edges_df.select(
            explode(array("a", "b")).alias("node"),
            when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("leader"),
            least(hash_a, hash_b).alias("rank"),
        )
        representative = min_by("leader", "rank").alias("leader")
        mapping_df = materialize(candidates_df.groupBy("node").agg(representative))
        mappings.append(mapping_df)
        edges_df = _map_to_representatives(
            _map_to_representatives(edges_df, "a", mapping_df), "b", mapping_df
        )


def find_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each node in ``nodes_df (node, id)`` with its component's minimum id, ``component_id``.

    ``edges_df (a, b)`` is undirected and may contain duplicates. The number of iterations is
    logarithmic in the size of the largest component. High-degree nodes are aggregated map-side and
    salted in joins, so no task holds an entire neighbourhood or component.
    """
    mappings = _contract_graph(edges_df)
    if not mappings:
        return nodes_df.selectExpr("node", "id AS component_id")
    roots_df = mappings.pop()
    for mapping_df in reversed(mappings):
        roots_df = materialize(_map_to_representatives(mapping_df, "leader", roots_df))
    joined_df = materialize(nodes_df.join(roots_df, "node", "left"))
    connected_df = joined_df.filter("leader IS NOT NULL")
    isolated_df = joined_df.filter("leader IS NULL")
    min_ids_df = connected_df.groupBy("leader").agg(F.min("id").alias("component_id"))
    labelled_df = salted_join(connected_df, min_ids_df, ["leader"]).select(
        "node", "component_id"
    )
    return labelled_df.union(isolated_df.select("node", "id"))
