"""Traverse category hierarchies and item replacement chains to any depth.

Both use pointer doubling. Each iteration doubles the distance covered, so a path of length d takes
about log2(d) joins. Each iteration is materialized to truncate the plan and allow recovery.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketry.scale.scratch import materialize_and_count
from basketry.scale.skew import salted_join


def find_ancestors(category_tree: DataFrame) -> DataFrame:
    """Return the transitive closure of the hierarchy as ``category, ancestor, distance``.

    Each category is its own ancestor at distance 0. Each pair appears once, even in a cycle.
    """
    closure = category_tree.selectExpr(
        "category", "category AS ancestor", "0L AS distance"
    ).unionByName(
        category_tree.filter("parent <> category").selectExpr(
            "category", "parent AS ancestor", "1L AS distance"
        )
    )
    max_distance, frontier_size = 1, True
    while frontier_size:
        frontier = closure.filter(f"distance = {max_distance}").selectExpr(
            "category", "ancestor AS via"
        )
        next_hops = closure.selectExpr(
            "category AS via", "ancestor", f"distance + {max_distance} AS distance"
        )
        extended = closure.unionByName(
            salted_join(frontier, next_hops, ["via"]).drop("via")
        )
        max_distance *= 2
        closure, frontier_size = materialize_and_count(
            extended.groupBy("category", "ancestor").agg(
                F.min("distance").alias("distance")
            ),
            col("distance") == max_distance,
        )
    return closure


def find_transitive_successors(catalog: DataFrame) -> DataFrame:
    """Return ``item, successor, n_steps`` for every direct or indirect replacement of each item."""
    paths = find_ancestors(
        catalog.selectExpr("item AS category", "replaced_by AS parent")
    )
    return paths.filter("distance > 0").toDF("item", "successor", "n_steps")


def resolve_final_successors(catalog: DataFrame) -> DataFrame:
    """Resolve each item's final replacement, returning ``item, final_item, n_steps, status``.

    ``status`` is ``current``, ``replaced``, ``unknown`` if the chain references an item missing
    from the catalog, or ``loop``. While any terminating path is unresolved, each iteration resolves
    at least the one closest to its end. Once an iteration makes no progress, the remaining paths
    are therefore exactly those that lead into a cycle.
    """
    paths = catalog.selectExpr(
        "item",
        "coalesce(replaced_by, item) AS final_item",
        "if(replaced_by IS NULL, 0L, 1L) AS n_steps",
        "if(replaced_by IS NULL, 'current', 'open') AS status",
    )
    is_unresolved = col("status") == "open"
    resolved_dfs: list[DataFrame] = []
    prev_n_unresolved, n_unresolved = None, -1
    while n_unresolved not in (0, prev_n_unresolved):
        next_hops = reduce(DataFrame.unionByName, resolved_dfs, paths).toDF(
            "final_item", "next_item", "next_steps", "next_status"
        )
        extended = salted_join(
            paths.filter(is_unresolved), next_hops, ["final_item"], "left"
        ).selectExpr(
            "item",
            "coalesce(next_item, final_item) AS final_item",
            "n_steps + coalesce(next_steps, 0) AS n_steps",
            """CASE WHEN next_status IS NULL THEN 'unknown'
                    WHEN next_status = 'current' THEN 'replaced' ELSE next_status END AS status""",
        )
        resolved_dfs.append(paths.filter(~is_unresolved))
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = materialize_and_count(extended, is_unresolved)
    cyclic_paths = paths.filter(is_unresolved).selectExpr("item", "'loop' AS status")
    resolved_paths = reduce(
        DataFrame.unionByName, resolved_dfs, paths.filter(~is_unresolved)
    )
    return resolved_paths.unionByName(cyclic_paths, allowMissingColumns=True)
