"""Compute and cluster spending profiles: each basket's weight shares by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from basketry.defaults import BASKET_KEYS, YEARS
from basketry.functions.years import alias_exprs
from basketry.models.kmeans import assign_clusters
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join, with_group_aggregates

# For clustering, categories are hashed into this many buckets to bound the size of the centroids.
N_POSITIONS = 1 << 20


def compute_category_shares(
    wide: DataFrame, categories: DataFrame, year: int
) -> DataFrame:
    """Return each basket's weight ``share`` in each of ``categories``, keeping their columns."""
    weights = (
        wide.filter(col(f"weight_{year}") > 0)
        .groupBy(*BASKET_KEYS, "category")
        .agg(F.sum(f"weight_{year}").alias("weight"))
    )
    joined = salted_join(weights, categories, ["category"], sized_by=wide)
    with_totals = with_group_aggregates(
        joined, BASKET_KEYS, {"total": F.sum("weight")}, sized_by=wide
    )
    return with_totals.withColumn("share", expr("weight / total")).drop(
        "weight", "total"
    )


def cluster_profiles(
    wide: DataFrame, tree: DataFrame, n_clusters: int = 5, year: int = YEARS[-1]
) -> tuple[DataFrame, DataFrame]:
    """Cluster baskets by k-means on their profiles, over any number of categories.

    Returns each basket's ``n_categories, cluster_no`` and ``distance`` to its centroid, and each
    cluster's ``n_baskets`` and ``mean_share`` in the categories it uses. Centroids and distances
    are computed by joining on the original categories, so hash collisions cannot distort them.
    """
    shares = materialize(compute_category_shares(wide, tree.select("category"), year))
    hash_bucket = pmod(xxhash64("category"), lit(N_POSITIONS)).alias("position")
    points = materialize(
        shares.groupBy(*BASKET_KEYS, hash_bucket)
        .agg(*alias_exprs(share="round(sum(share), 12)"))
        .groupBy(*BASKET_KEYS)
        .agg(
            *alias_exprs(
                cells="sort_array(collect_list(struct(share, position)), false)"
            )
        )
    )
    clusters = materialize(assign_clusters(points, *BASKET_KEYS, n_clusters))
    members = materialize(salted_join(shares, clusters, BASKET_KEYS))

    # Both broadcast tables are small: one row per cluster.
    cluster_sizes = broadcast(
        clusters.groupBy("cluster_no").agg(*alias_exprs(n_baskets="count(*)"))
    )
    centroids = materialize(
        members.groupBy("cluster_no", "category")
        .agg(*alias_exprs(total="sum(share)"))
        .join(cluster_sizes, "cluster_no")
        .selectExpr(
            "cluster_no", "n_baskets", "category", "total / n_baskets AS mean_share"
        )
    )
    centroid_aggs = alias_exprs(
        n_in_mean="count(*)", mean_squares="sum(mean_share * mean_share)"
    )
    centroid_stats = broadcast(centroids.groupBy("cluster_no").agg(*centroid_aggs))
    basket_aggs = alias_exprs(
        n_categories="count(*)",
        inside="sum((share - mean_share) * (share - mean_share))",
        covered="sum(mean_share * mean_share)",
    )
    unmatched_squares = (
        "if(n_categories = n_in_mean, 0, greatest(mean_squares - covered, 0))"
    )
    distances = (
        salted_join(members, centroids, ["cluster_no", "category"])
        .groupBy(*BASKET_KEYS, "cluster_no")
        .agg(*basket_aggs)
        .join(centroid_stats, "cluster_no")
        .selectExpr(
            *BASKET_KEYS,
            "n_categories",
            "cluster_no",
            f"sqrt(inside + {unmatched_squares}) AS distance",
        )
    )
    return distances, centroids
