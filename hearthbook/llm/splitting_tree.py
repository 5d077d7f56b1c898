"""Allocate exact block quotas to shards, distributed as in a global random shuffle but without moving data.

If all blocks were randomly permuted and split into shards, the per-source block counts in the first
half of the shards would be multivariate hypergeometric. Sampling those counts and recursing into each
half gives the same distribution, using a tree whose nodes are independently processed rows. All
randomness comes from hashes in SQL expressions, so results are deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outcomes beyond this many standard deviations from the mean, plus a margin, have total probability below 1e-15.
_DEVIATIONS, _MARGIN = 9, 25
# Repartition the nodes across all executors after this many tree levels.
_LEVELS_PER_STAGE = 8


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample the success count in ``draws`` draws without replacement from ``total`` items with ``successes`` successes.

    Uses the Gumbel-max trick: each outcome is scored by its log probability plus Gumbel noise derived
    from ``rng_key``, and the highest-scoring outcome is returned.
    """
    mean = draws.cast("double") * successes / F.greatest(total, F.lit(1))
    half_width = _DEVIATIONS * F.sqrt(mean) + _MARGIN
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - half_width)
    )
    upper_bound = F.least(draws, successes, F.ceil(mean + half_width))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(rng_key, outcome), 12) + 0.5
        ) / 2.0**52
        candidate = _struct(
            bid=acc["log_chance"] - F.log(-F.log(uniform)), outcome=outcome
        )
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        return _struct(
            log_chance=acc["log_chance"] + F.log(pmf_ratio),
            best=F.greatest(acc["best"], candidate),
        )

    initial = _struct(
        log_chance=F.lit(0.0),
        best=_struct(bid=F.lit(float("-inf")), outcome=lower_bound),
    )
    return F.aggregate(F.sequence(lower_bound, upper_bound), initial, update_argmax)[
        "best"
    ]["outcome"]


def _sample_multivariate_hypergeometric(
    categories: Column, total: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample the number of draws from each category in turn, conditional on the preceding categories."""

    def sample_category(acc: Column, category: Column) -> Column:
        sampled_count = sample_hypergeometric(
            acc["total"],
            category["count"],
            acc["draws"],
            F.xxhash64(rng_key, category["source"]),
        )
        # Wrap the sample in a one-element array so that it is evaluated once despite being used twice.
        return F.transform(
            F.array(sampled_count),
            lambda count: _struct(
                total=acc["total"] - category["count"],
                draws=acc["draws"] - count,
                drawn=F.concat(acc["drawn"], F.array(count)),
            ),
        )[0]

    return F.aggregate(
        categories,
        _struct(total=total, draws=draws, drawn=F.array().cast("array<long>")),
        sample_category,
    )["drawn"]


def allocate_shard_quotas(
    quotas: DataFrame, blocks_per_shard: int, seed: int = 0
) -> DataFrame:
    """Split each ``source``'s ``quota`` across shards of ``blocks_per_shard`` blocks; the last shard holds the remainder.

    Returns ``shard``, ``source``, ``first`` and ``count``. For each source, the ranges
    ``[first, first + count)`` are disjoint and cover its quota exactly. Each tree node stores one entry per source.
    """
    total_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(-(-total_blocks // blocks_per_shard), 1)
    full_range = _struct(
        source=F.col("source"),
        first=F.lit(0).cast("long"),
        count=F.col("quota").cast("long"),
    )
    nodes_df = quotas.filter("quota > 0").agg(
        F.sort_array(F.collect_list(full_range)).alias("piles")
    )
    nodes_df = nodes_df.select(
        F.lit(0).cast("long").alias("low"),
        F.lit(num_shards).cast("long").alias("high"),
        "piles",
    )

    low, high = F.col("low"), F.col("high")
    mid = F.shiftright(low + high + 1, 1)

    def count_blocks_before(shard: Column) -> Column:
        return (
            F.least(shard * blocks_per_shard, F.lit(total_blocks))
            - low * blocks_per_shard
        )

    def split_left(source_range: Column, left_count: Column) -> Column:
        return _struct(
            source=source_range["source"], first=source_range["first"], count=left_count
        )

    def split_right(source_range: Column, left_count: Column) -> Column:
        return _struct(
            source=source_range["source"],
            first=source_range["first"] + left_count,
            count=source_range["count"] - left_count,
        )

    rng_key = F.xxhash64(F.lit(seed), low, high)
    left_counts = _sample_multivariate_hypergeometric(
        F.col("piles"), count_blocks_before(high), count_blocks_before(mid), rng_key
    )
    halves = [
        _struct(
            low=start,
            high=end,
            piles=F.filter(
                F.zip_with("piles", "drawn", split_fn),
                lambda source_range: source_range["count"] > 0,
            ),
        )
        for start, end, split_fn in ((low, mid, split_left), (mid, high, split_right))
    ]
    children = F.inline(
        F.filter(F.array(*halves), lambda node: node["low"] < node["high"])
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes_df = nodes_df.withColumn("drawn", left_counts).select(children)
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism
            )
    return nodes_df.select(low.alias("shard"), F.inline("piles"))
