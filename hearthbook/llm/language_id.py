"""Language identification with unigram models that marginalise over all segmentations.

Each language assigns a probability to every subword piece of a fixed, public vocabulary. The likelihood
of a text is the sum over all of its segmentations, which avoids the bias of a single tokenisation that
suits some languages better than others. Pieces never cross word boundaries, so the sum factorises by
word and the forward algorithm runs once per distinct word in a batch.
"""

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import concat_ranges
from hearthbook.llm.documents import apply_text_udf, iter_utf8_bytes, with_struct_fields
from hearthbook.llm.piece_lattice import PieceTrie, iter_lattices, read_pieces
from hearthbook.llm.words import ALPHABETIC, Words, lowercase_texts
from hearthbook.operators.batches import distributed_sum
from hearthbook.operators.scaling import ensure_parallelism
from hearthbook.sources.literals import create_local_df
from hearthbook.sources.scratch import materialize, temporary_steps

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Interpolation weight of the background distribution, which gives any text a non-zero probability.
_SMOOTHING = 0.01
# Longer words are split into chunks to prevent likelihood underflow.
_MAX_WORD_BYTES = 56
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has one row per ``trie`` piece and one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray
    trie: PieceTrie

    def log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words = Words.split(lowercase_texts(texts), ALPHABETIC)
        codes, unique_hashes = pd.factorize(
            words.hashes, size_hint=len(words.hashes) // 4 + 1
        )
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        word_indices, starts, lengths = _split_long_words(
            words.starts[unique_indices], words.ends[unique_indices]
        )
        chunk_scores = np.empty((len(starts), len(self.languages)))
        for chunk_indices, lattice in iter_lattices(
            self.trie, words.data, starts, lengths
        ):
            chunk_scores[chunk_indices] = np.log(
                lattice.likelihoods(self.probabilities)
            )
        text_indices = words.owners
        word_scores = (
            np.bincount(word_indices, scores)[codes] for scores in chunk_scores.T
        )
        return np.column_stack(
            [np.bincount(text_indices, scores, len(texts)) for scores in word_scores]
        )

    def predict(self, texts: list[bytes]) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            alpha_indices = np.flatnonzero(
                pc.match_substring_regex(pa.array(texts, pa.large_string()), r"\p{L}")
            )
            log_joint = self.log_likelihoods(texts)[alpha_indices] + self.log_priors
            lang_ids[alpha_indices] = log_joint.argmax(axis=1)
            scores[alpha_indices] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _split_long_words(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split words into chunks of bounded length and return each chunk's word index, start offset and length."""
    chunk_counts = -((starts - ends) // _MAX_WORD_BYTES)
    word_indices = np.repeat(np.arange(len(starts)), chunk_counts)
    starts = starts[word_indices] + _MAX_WORD_BYTES * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return (
        word_indices,
        starts,
        np.minimum(ends[word_indices] - starts, _MAX_WORD_BYTES),
    )


def _run_em_step(
    word_counts: DataFrame,
    trie: PieceTrie,
    probabilities: np.ndarray,
    background: np.ndarray,
) -> np.ndarray:
    """Run one expectation-maximisation step for all languages and return the updated probabilities."""

    def accumulate_counts(acc: np.ndarray, entries: pa.StructArray) -> None:
        words = Words.split(
            lowercase_texts(list(iter_utf8_bytes(entries.field("word")))), ALPHABETIC
        )
        word_indices, starts, lengths = _split_long_words(words.starts, words.ends)
        lang_ids, weights = (
            entries.field(name).to_numpy()[words.owners[word_indices]]
            for name in ("language", "count")
        )
        for lang_id in np.unique(lang_ids):
            lang_chunks = np.flatnonzero(lang_ids == lang_id)
            for indices, lattice in iter_lattices(
                trie, words.data, starts[lang_chunks], lengths[lang_chunks]
            ):
                acc[lang_id] += lattice.expected_counts(
                    probabilities[:, lang_id].copy(), weights[lang_chunks[indices]]
                )

    counts = (
        distributed_sum(word_counts, "entry", probabilities.T.shape, accumulate_counts)
        + background
    )
    return (
        (1 - _SMOOTHING) * counts / counts.sum(axis=1, keepdims=True)
        + _SMOOTHING * background
    ).T.copy()


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    texts_per_language: int = 2000,
    iterations: int = 2,
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang``; rows where either is null are ignored.

    The vocabulary is a rank file, by default ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.
    A language with more than ``texts_per_language`` rows is downsampled to about that many by a hash
    of the text, and texts are deduplicated per language. Priors are computed from all labelled rows.
    """
    spark = docs.sparkSession
    pieces = read_pieces(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    trie = PieceTrie(pieces)
    background = (
        np.array([len(piece) == 1 for piece in pieces]) / 256 + 1 / len(pieces)
    ) / 2
    labelled_df = docs.select("lang", "text").dropna()
    lang_counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))
    probabilities = np.full((len(pieces), len(lang_counts)), 1 / len(pieces))

    rates = [
        (lang, lang_id, texts_per_language / count)
        for lang_id, (lang, count) in enumerate(lang_counts.items())
    ]
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    num_partitions = spark.sparkContext.defaultParallelism
    joined_df = labelled_df.join(
        F.broadcast(
            create_local_df(spark, rates, "lang string, language int, rate double")
        ),
        "lang",
    )
    sample_df = (
        joined_df.where(uniform_hash < F.col("rate"))
        .select("language", "text")
        .distinct()
        .repartition(num_partitions)
    )
    word = F.explode(
        F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(ALPHABETIC), 0)
    ).alias("word")
    counts_df = (
        sample_df.select("language", word)
        .groupBy("language", "word")
        .count()
        .repartition(num_partitions)
    )
    with temporary_steps():
        word_counts = materialize(counts_df.select(F.struct("*").alias("entry")))
        for _ in range(iterations if lang_counts else 0):
            probabilities = _run_em_step(word_counts, trie, probabilities, background)
    return LanguageModel(
        list(lang_counts), np.log(list(lang_counts.values())), probabilities, trie
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` column only.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model was
    trained on no rows. Ties go to the language that sorts first. Returns one row per input row,
    including duplicates, without a shuffle.
    """
    prediction = apply_text_udf(
        model.predict,
        "lang_pred string, score double",
        F.make_valid_utf8("text"),
        _BATCH_BYTES,
    )
    return with_struct_fields(ensure_parallelism(docs), prediction)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows in ``languages`` (default: any the model knows) that score at least ``min_score``."""
    predictions_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_target_lang = (
        F.col("lang_pred") != UNDETERMINED
        if languages is None
        else F.col("lang_pred").isin(languages)
    )
    return predictions_df.where(is_target_lang & (F.col("score") >= min_score)).select(
        "row.*"
    )
