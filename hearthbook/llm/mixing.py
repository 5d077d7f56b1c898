"""Weighted mixing of sources into shuffled shards, using only DataFrame operations.

Each source's documents are randomly ordered and concatenated, once per epoch. The range up to the source's
target is divided into fixed-size blocks, and each document is assigned to the block containing its midpoint,
so documents are never split. A splitting tree determines how many blocks of each source go to each shard,
a permutation determines which ones, and documents are then shuffled within each shard.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm.documents import DOCUMENT_KEY, document_key_columns
from hearthbook.llm.splitting_tree import allocate_shard_quotas
from hearthbook.llm.words import NON_BLANK
from hearthbook.operators.scaling import skew_aware_join, ensure_parallelism
from hearthbook.sources.scratch import materialize, materialize_result

# The prime exceeds every quota, so multiplying by it modulo a quota permutes the range [0, quota).
_PRIME = 2**61 - 1
_ROW_KEY = [*DOCUMENT_KEY, "source"]
_ROW_POSITION_COLUMNS = ["source", "band", "place"]


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture, with sizes measured in words.

    ``weights`` is either a mapping from source to weight (0 for omitted sources) or a sequence that is
    cycled over the sources in code-point order, nulls last. The total target is ``budget`` times the corpus
    size. Each source is capped at ``max_epochs`` times its own size, and the excess is redistributed to the rest.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    blocks_per_shard: int = 128
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        sizes = self.max_epochs, self.block_words, self.blocks_per_shard
        if not weights or min(*weights, self.budget) < 0 or min(sizes) < 1:
            raise ValueError(
                "a mixture needs weights, none of them negative, and positive sizes"
            )


def _source() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").alias("name")).alias("source")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    name = F.col("source.name")
    if not isinstance(weights, Mapping):
        source_index = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
        return F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)), F.lit(list(named_weights.values()))
    ).cast("map<string, double>")
    return F.when(name.isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(weight_map[name], F.lit(0.0))
    )


def _compute_source_targets(sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per source, with its ``target`` in words and its ``quota`` in blocks.

    Uses water-filling: sources reach their caps in order of cap per unit weight. Capping all sources before a
    given one yields a candidate level (words per unit weight) for the rest, and the true level is the maximum.
    """
    num_bands = F.ceil(F.sqrt(F.count("*"))).alias("bands")
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), num_bands
    )
    weight = F.col("weight")
    global_window = Window.partitionBy()
    cap = F.when(
        weight > 0, F.col("source_size") * float(mixture.max_epochs)
    ).otherwise(0.0)
    cap_window = Window.orderBy(F.try_divide(cap, weight), "source")
    capped_words = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    uncapped_weight = F.sum(weight).over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget_words = F.sum("source_size").over(global_window) * mixture.budget
    return (
        sources_df.withColumn("weight", _source_weight(mixture.weights))
        .withColumn("level", F.try_divide(budget_words - capped_words, uncapped_weight))
        .withColumn("target", F.least(cap, weight * F.max("level").over(global_window)))
        .withColumn("quota", F.ceil(F.col("target") / mixture.block_words))
        .drop("weight", "level")
    )


def _with_word_offsets(
    sizes_df: DataFrame, targets_df: DataFrame, seed: int
) -> DataFrame:
    """Add ``middle``, the word offset of each document's midpoint in its source's random order.

    A source with n rows is hashed into sqrt(n) buckets (``band``), so each window sorts only about sqrt(n) rows.
    """
    doc_hash = F.xxhash64(F.lit(seed), *DOCUMENT_KEY)
    banded_df = skew_aware_join(sizes_df, targets_df, "source").withColumns(
        {"draw": doc_hash, "band": F.pmod(doc_hash, "bands")}
    )
    band_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("band")
    ) - F.col("words")
    band_offsets_df = (
        banded_df.groupBy("source", "band")
        .agg(F.sum("size").alias("words"))
        .withColumn("words", band_offset)
    )
    band_window = Window.partitionBy("source", "band").orderBy("draw", *DOCUMENT_KEY)
    running_window = band_window.rowsBetween(Window.unboundedPreceding, 0)
    midpoint = F.col("words") + F.sum("size").over(running_window) - F.col("size") / 2
    offsets_df = banded_df.join(band_offsets_df, ["source", "band"]).withColumns(
        {"place": F.row_number().over(running_window), "middle": midpoint}
    )
    return offsets_df.drop("words", "draw", "bands")


def _with_epochs(offsets_df: DataFrame) -> DataFrame:
    """Drop empty documents and add ``epochs``, the number of times each document is sampled.

    An epoch includes a document if its midpoint is before the target. The total can be off by half of a long
    document, so each source's last epoch then adds or drops the one document, if any, that minimises the error.
    """
    target = F.col("target")
    size = F.col("size")
    epochs = F.col("epochs")
    epochs_df = offsets_df.filter(size > 0).withColumn(
        "epochs", F.ceil(F.try_divide(target - F.col("middle"), "source_size"))
    )
    residuals_df = materialize(
        epochs_df.groupBy("source").agg(
            (F.max(target) - F.sum(size * epochs)).alias("miss")
        )
    )

    epoch_delta = F.signum(target - epochs * F.col("source_size"))
    remaining_error = F.abs(F.col("miss") - epoch_delta * size)
    candidates_df = skew_aware_join(epochs_df, residuals_df, "source").filter(
        remaining_error < F.abs("miss")
    )
    nearest_df = materialize(
        candidates_df.groupBy("source").agg(
            F.min(F.struct(remaining_error, "band", "place")).alias("nearest")
        )
    )
    is_nearest = (F.col("nearest.band") == F.col("band")) & (
        F.col("nearest.place") == F.col("place")
    )
    adjusted_epochs = (epochs + F.when(is_nearest, epoch_delta).otherwise(0)).cast(
        "int"
    )
    return skew_aware_join(epochs_df, nearest_df, "source", "left").withColumn(
        "epochs", adjusted_epochs
    )


def _assign_block_shards(targets_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of every ``source``."""
    ranges_df = skew_aware_join(
        materialize(
            allocate_shard_quotas(targets_df, mixture.blocks_per_shard, mixture.seed)
        ),
        targets_df,
        "source",
    )
    draws_df = ranges_df.withColumn(
        "draw", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    )
    block = F.pmod(
        F.col("draw").cast("decimal(18, 0)") * _PRIME
        + F.xxhash64(F.lit(mixture.seed), "source"),
        "quota",
    )
    return draws_df.select("source", block.cast("long").alias("block"), "shard")


def _build_mix_plan(docs: DataFrame, mixture: Mixture) -> tuple[DataFrame, DataFrame]:
    """Return per-document metadata (without text), and one row per sampled copy with its ``epoch`` and ``shard``."""
    size = (
        F.coalesce(F.regexp_count("text", F.lit(NON_BLANK)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    texts_df = ensure_parallelism(docs.select("doc_id", "text", "source"))
    sizes_df = materialize(
        texts_df.select("doc_id", *document_key_columns(), _source(), size)
    )
    targets_df = materialize(_compute_source_targets(sizes_df, mixture))
    offsets_df = materialize(_with_word_offsets(sizes_df, targets_df, mixture.seed))

    offset = F.col("epoch") * F.col("source_size") + F.col("middle")
    block = F.least(F.floor(offset / mixture.block_words), F.col("quota") - 1)
    epochs_df = _with_epochs(offsets_df).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(mixture.max_epochs - 1)))
    )
    samples_df = epochs_df.filter("epoch < epochs").withColumn("block", block)
    return offsets_df, samples_df.join(
        _assign_block_shards(targets_df, mixture), ["source", "block"]
    )


def build_mix_report(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Report how ``mix_sources`` samples each row, without shuffling any text.

    Returns one row per input row with ``doc_id``, its ``size`` in words, its source's ``source_size`` and
    ``target``, the number of words ``taken`` (including repeats), and the ``shards`` it is assigned to.
    """

    def build_report() -> DataFrame:
        offsets_df, samples_df = _build_mix_plan(docs, mixture)
        shards_df = samples_df.groupBy(_ROW_POSITION_COLUMNS).agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array())
        sampled_words = (F.col("size") * F.size(shards)).alias("taken")
        report_df = offsets_df.join(shards_df, _ROW_POSITION_COLUMNS, "left")
        return report_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            shards.alias("shards"),
        )

    return materialize_result(build_report)


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each row once per time it is sampled, with its ``epoch``, ``shard`` and ``position`` in the shard.

    Each source's word count is within half a document of its target, and much closer when lengths vary.
    Sample counts of documents in the same source differ by at most one. The result depends on the rows and
    the seed, not on row order or partitioning.

    A null source is treated as a separate source. Null, empty and blank texts have size 0 and are never sampled,
    and long texts are never truncated. Duplicate rows count as separate documents; if id, text and source all
    match, the other columns come from an arbitrary one of them. Empty input yields empty output.
    """
    samples_df = materialize_result(
        lambda: _build_mix_plan(docs, mixture)[1].select(
            *_ROW_KEY, "place", "epoch", "shard"
        )
    )
    deduplicated_df = docs.select(
        *document_key_columns(), _source(), F.struct("*").alias("row")
    ).dropDuplicates(_ROW_KEY)
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(mixture.seed), *_ROW_KEY, "place", "epoch")
    )
    mixed_df = deduplicated_df.join(samples_df, _ROW_KEY).withColumn(
        "position", F.row_number().over(shard_window) - 1
    )
    added_columns = ["epoch", "shard", "position"]
    return mixed_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_columns
        ),
        *added_columns
    )
