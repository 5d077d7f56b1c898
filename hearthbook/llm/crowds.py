"""Split a Jaccard join into tasks of bounded size, even when a third of the corpus is near-duplicates of one text.

A *member* is a shingle set identified by its ``digest``. It is assigned to join keys (``host``) and must
be compared with all other members under each key. A key with more members than one task should hold is *skewed*.

Most members of a skewed key usually lie close to its centroid, the shingles that a majority of them share.
By the triangle inequality they link without being compared, forming a *dense cluster* (``huddle``). Only the
outliers are compared with all members of the key, tile by tile, so the cost is members times outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.scaling import skew_aware_join, top_k_per_group
from hearthbook.sources.literals import empty_table
from hearthbook.sources.scratch import materialize

NODE_TYPE = "struct<rank: long, digest: binary>"
# Each member counts as at least this many shingles, which also bounds the number of members per tile.
_MIN_WEIGHT = 256
# Members sampled for the majority-vote centroid. Any centroid gives exact results; a good one gives a larger cluster.
_CONSENSUS_SAMPLE_SIZE = 31


def demand(distance, size, ratio: tuple[int, int]):
    """Return the scaled amount by which a set exceeds its share of the link distance budget, as a number or a column.

    With threshold a/b, two sets link when their symmetric difference is at most (b - a)/(b + a) of their summed
    sizes. Given each set's ``distance`` from any common centroid, a link is guaranteed if their demands sum to <= 0.
    """
    numerator, denominator = ratio
    return (denominator + numerator) * distance - (denominator - numerator) * size


def explode_host_assignments(documents: DataFrame) -> DataFrame:
    """Return one row per distinct ``digest`` and ``host``, with the ``weight`` that it adds to a task."""
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    return documents.select(
        "digest", weight, F.explode(F.array_distinct("hosts")).alias("host")
    ).distinct()


def find_dense_clusters(
    members: DataFrame,
    assignments: DataFrame,
    ratio: tuple[int, int],
    tile_shingles: int,
    all_linked: bool,
) -> DataFrame:
    """Return ``digest``, ``node``, ``copies`` and the cluster id (``huddle``) for each member of a dense cluster.

    With ``all_linked``, every pair in a cluster links. Otherwise all members link to the most central
    one, which is enough to connect them and doubles the cluster's radius.
    """
    host_sizes = assignments.groupBy("host").agg(
        F.sum("weight").alias("crowd"), F.count("*").alias("visitors")
    )
    skewed_hosts = materialize(
        host_sizes.filter(
            (F.col("crowd") > tile_shingles)
            & (F.col("visitors") >= _CONSENSUS_SAMPLE_SIZE)
        )
    )
    if skewed_hosts.isEmpty():
        return empty_table(
            members.sparkSession,
            f"digest binary, node {NODE_TYPE}, copies long, huddle long",
        )

    largest_host = F.max_by("host", F.struct("crowd", "host")).alias("huddle")
    candidates = materialize(
        members.join(
            skew_aware_join(assignments, skewed_hosts, "host")
            .groupBy("digest")
            .agg(largest_host),
            "digest",
        )
    )
    sample = top_k_per_group(
        candidates, "huddle", ["digest"], _CONSENSUS_SAMPLE_SIZE, "place"
    )
    token_counts = (
        sample.select("huddle", F.explode("tokens").alias("token"))
        .groupBy("huddle", "token")
        .count()
    )
    centroids = (
        token_counts.filter(F.col("count") > _CONSENSUS_SAMPLE_SIZE // 2)
        .groupBy("huddle")
        .agg(F.collect_list("token").alias("centre"))
    )

    size = F.col("n_shingles")
    distance = (
        size + F.size("centre") - 2 * F.size(F.array_intersect("tokens", "centre"))
    )
    scored = skew_aware_join(candidates, materialize(centroids), "huddle").withColumn(
        "demand", demand(distance, size, ratio)
    )
    if all_linked:
        clustered = scored.filter("demand <= 0")
    else:
        min_demands = materialize(
            scored.groupBy("huddle").agg(F.min("demand").alias("least"))
        )
        clustered = skew_aware_join(scored, min_demands, "huddle").filter(
            "demand + least <= 0"
        )
    return materialize(clustered.select("digest", "node", "copies", "huddle"))


def summarize_cluster_links(clusters: DataFrame) -> DataFrame:
    """Return each ``node`` with its cluster's minimum node as ``root`` and its number of ``links`` within the cluster."""
    totals = clusters.groupBy("huddle").agg(
        F.min("node").alias("root"), F.sum("copies").alias("documents")
    )
    links = (F.col("documents") - F.col("copies")).alias("links")
    return skew_aware_join(clusters, totals, "huddle").select("node", "root", links)


def assign_host_partitions(
    assignments: DataFrame, clusters: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign each row a partition of its host (``side``), to be compared with the first ``faces`` partitions.

    A partition weighs about ``tile_shingles``. The host's largest cluster takes the last partitions, which are
    compared only with those before the cluster, so a host with no other members needs no search.
    """

    def count_partitions(weight: Column, member_count: Column) -> Column:
        return F.least(member_count, F.ceil(weight / tile_shingles))

    with_clusters = assignments.join(
        clusters.select("digest", "huddle"), "digest", "left"
    )
    cluster_sizes = with_clusters.groupBy("host", "huddle").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("visitors")
    )
    largest_cluster = F.max(
        F.when(F.col("huddle").isNotNull(), F.struct("weight", "visitors", "huddle"))
    )
    weight, member_count = (
        F.coalesce(largest_cluster[name], F.lit(0)) for name in ("weight", "visitors")
    )
    partition_plans = cluster_sizes.groupBy("host").agg(
        largest_cluster["huddle"].alias("largest"),
        count_partitions(weight, member_count).alias("inner_sides"),
        count_partitions(
            F.sum("weight") - weight, F.sum("visitors") - member_count
        ).alias("outer_sides"),
        F.sum("visitors").alias("all_visitors"),
    )
    in_largest_cluster = F.col("huddle") == F.col("largest")
    digest_hash = F.xxhash64("digest")
    n_inner = F.col("inner_sides")
    n_outer = F.col("outer_sides")
    return skew_aware_join(
        with_clusters,
        partition_plans.filter("all_visitors > 1 AND outer_sides > 0"),
        "host",
    ).select(
        "digest",
        "host",
        "huddle",
        F.when(in_largest_cluster, n_outer + F.pmod(digest_hash, n_inner))
        .otherwise(F.pmod(digest_hash, n_outer))
        .alias("side"),
        F.when(in_largest_cluster, n_outer).otherwise(n_outer + n_inner).alias("faces"),
    )


def tiles(members: DataFrame, partition_assignments: DataFrame) -> DataFrame:
    """Replicate each member into every tile (``host``, ``low``, ``high``) in which it must be compared."""
    replicated = members.join(partition_assignments, "digest").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("faces") - 1))
    )
    return replicated.withColumns(
        {"low": F.least("side", "other"), "high": F.greatest("side", "other")}
    )
