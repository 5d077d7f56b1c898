"""License notice detection using conditional compression.

A text block that resembles a template compresses far better when zstandard uses that template as a raw
dictionary. Templates are ranked by bytes saved, which is robust to insertions, deletions and rewrapping.
Because a single word can change the license, each template is then diffed against the block in rank order.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property, lru_cache
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthbook.llm.arrays import merge_spans
from hearthbook.llm.documents import apply_text_udf, with_struct_fields
from hearthbook.llm.license_templates import DISCRIMINATIVE_WORDS, TEMPLATES
from hearthbook.llm.words import ALPHANUMERIC, Words
from hearthbook.operators.scaling import ensure_parallelism

_RESULT_SCHEMA = (
    "licenses array<string>, findings array<struct<license: string, start: long, end: long, saved_bytes: long, "
    "similarity: double, differences: array<string>, confirmed: boolean>>"
)
# A match must start and end with a template bigram (anchor). Prefilter n-grams (cues) are longer if recall is unaffected.
_ANCHOR_WORDS, _CUE_WORDS = 2, 3
_EPSILON = 1e-9
# zstandard stores very short inputs uncompressed, so without padding a dictionary would appear to save nothing.
_PADDING = bytes(64)


class _Match(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[str]
    confirmed: bool


def _min_shared_ngrams(
    template_length: int, ngram_size: int, min_similarity: float
) -> int:
    """Return a lower bound on the n-grams that a match shares with a template of ``template_length`` words.

    The similarity threshold bounds the unmatched words on both sides, and each one breaks at most one matched run.
    """
    matched = np.arange(1, template_length + 1)
    unmatched = np.floor(2 * matched * (1 / min_similarity - 1) + _EPSILON)
    return int(
        (matched - (ngram_size - 1) * (unmatched + 1))[
            unmatched >= template_length - matched
        ].min()
    )


class LicenseScanner:
    """Scans batches of texts for ``templates``, given as (license, text) pairs of at least three words each.

    A finding has a word-level similarity of at least ``min_similarity`` to its template. It is *confirmed*
    unless the differences involve one of the ``DISCRIMINATIVE_WORDS`` or a number in the template. Its
    ``saved_bytes`` is measured on the matched span only, excluding the surrounding text.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_similarity: float = 0.9,
    ):
        words = Words.split([text.encode() for _, text in templates], ALPHANUMERIC)
        if not templates or words.counts.min() < _CUE_WORDS:
            raise ValueError(
                f"there must be templates, each of at least {_CUE_WORDS} words"
            )
        if not 0 < min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        self._names = [name for name, _ in templates]
        self._min_similarity = min_similarity
        self._wordings = [
            words.spelled(start, stop)
            for start, stop in zip(words.first, words.first[1:])
        ]
        self._places = [
            {
                word: sum(
                    1 << position
                    for position, other in enumerate(template)
                    if other == word
                )
                for word in set(template)
            }
            for template in self._wordings
        ]
        self._longest = (words.counts * (2 / min_similarity - 1) + _EPSILON).astype(
            np.int64
        )
        self._reach = int(max(2 * words.counts.max(), self._longest.max()))
        is_lossless = all(
            _min_shared_ngrams(length, _CUE_WORDS, min_similarity) > 0
            for length in words.counts
        )
        self._cue_words = _CUE_WORDS if is_lossless else _ANCHOR_WORDS
        min_cues = np.array(
            [
                max(_min_shared_ngrams(length, self._cue_words, min_similarity), 1)
                for length in words.counts
            ]
        )
        cues, positions = words.shingles(self._cue_words)
        template_ids = words.owner_of(positions)
        self._cues = (
            pd.DataFrame(
                {
                    "share": 1 / min_cues[template_ids],
                    "longest": self._longest[template_ids],
                }
            )
            .groupby(cues)
            .max()
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """A baseline compressor, then one per template. Built lazily on the executor, as they cannot be pickled."""
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        dictionaries = [
            zstandard.ZstdCompressionDict(self._spelled(template), dict_type)
            for template in self._wordings
        ]
        return [
            zstandard.ZstdCompressor(level=9, dict_data=dictionary)
            for dictionary in [None, *dictionaries]
        ]

    @staticmethod
    def _spelled(words: Sequence[str]) -> bytes:
        return f" {' '.join(words)} ".encode() + _PADDING

    def savings(self, block: Sequence[str]) -> np.ndarray:
        """Return the bytes saved by compressing ``block`` with each template as the dictionary."""
        encoded = self._spelled(block)
        sizes = np.array(
            [len(compressor.compress(encoded)) for compressor in self._compressors]
        )
        return sizes[0] - sizes[1:]

    def _possible_spans(
        self, block: tuple[str, ...], template_id: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (LCS length, start, end) for each span between two anchors that may meet the similarity threshold.

        The longest common subsequence (LCS) with the template is an upper bound on the matched words. It is
        computed with a bit-parallel algorithm, using one bit per word (Hyyrö, 2004).
        """
        template = self._wordings[template_id]
        masks = self._places[template_id]
        max_length = int(self._longest[template_id])
        overlap = sum(word in masks for word in block)
        if 2 * overlap / (len(template) + overlap) < self._min_similarity:
            return
        anchors = set(pairwise(template))
        full_mask = (1 << len(template)) - 1
        is_anchor = [bigram in anchors for bigram in pairwise(block)]
        for start in compress(range(len(block)), is_anchor):
            unmatched_bits = full_mask
            for length, word in enumerate(block[start : start + max_length], 1):
                matched_bits = unmatched_bits & masks.get(word, 0)
                unmatched_bits = (
                    (unmatched_bits + matched_bits) | (unmatched_bits - matched_bits)
                ) & full_mask
                lcs_length = len(template) - unmatched_bits.bit_count()
                if length - lcs_length > max_length - len(template):
                    break
                is_anchored = (
                    length >= _ANCHOR_WORDS
                    and is_anchor[start + length - _ANCHOR_WORDS]
                )
                if (
                    is_anchored
                    and 2 * lcs_length / (len(template) + length)
                    >= self._min_similarity
                ):
                    yield lcs_length, start, start + length

    def _best_span(
        self, block: tuple[str, ...], template_id: int
    ) -> tuple[int, int] | None:
        """Return the shortest sufficiently similar span with the most matched words, regardless of surrounding text."""
        best_span, max_matched = None, 0
        spans = sorted(
            self._possible_spans(block, template_id),
            key=lambda span: (-span[0], span[2] - span[1]),
        )
        for lcs_length, start, end in spans:
            if lcs_length <= max_matched:
                break
            matcher = SequenceMatcher(
                None, self._wordings[template_id], block[start:end], autojunk=False
            )
            matched = sum(run.size for run in matcher.get_matching_blocks())
            if matched > max_matched and matcher.ratio() >= self._min_similarity:
                best_span, max_matched = (start, end), matched
        return best_span

    def _compared(self, block: tuple[str, ...], template_id: int) -> _Match | None:
        if not (span := self._best_span(block, template_id)):
            return None
        template, (start, end) = self._wordings[template_id], span
        matcher = SequenceMatcher(
            None, template, span_words := block[start:end], autojunk=False
        )
        edits = [
            (template[i1:i2], span_words[j1:j2])
            for tag, i1, i2, j1, j2 in matcher.get_opcodes()
            if tag != "equal"
        ]
        is_altered = any(
            DISCRIMINATIVE_WORDS & {*old, *new} or any(map(str.isdigit, old))
            for old, new in edits
        )
        differences = [
            f"{' '.join(old)} -> {' '.join(new)}".strip() for old, new in edits
        ]
        saved_bytes = int(self.savings(span_words)[template_id])
        return _Match(
            self._names[template_id],
            start,
            end,
            saved_bytes,
            matcher.ratio(),
            differences,
            not is_altered,
        )

    def _best_match(self, block: tuple[str, ...]) -> _Match | None:
        """Return the match that covers the most words with the fewest differences, breaking ties by bytes saved.

        All templates are checked: a long one that only resembles the block can save more than a short exact match.
        """
        ranking = np.argsort(-self.savings(block), kind="stable")
        matches = filter(
            None, (self._compared(block, template_id) for template_id in ranking)
        )
        return max(
            matches,
            key=lambda match: (match.end - match.start) * match.similarity**2,
            default=None,
        )

    @cached_property
    def _remembered_match(self):
        """Memoised ``_best_match``, since most notices in a corpus are duplicates."""
        return lru_cache(maxsize=4096)(self._best_match)

    def _matches(self, words: Words, start: int, end: int) -> Iterator[_Match]:
        """Yield every match in a block of any length, using a sliding window of ``2 * self._reach`` words."""
        pending = [(start, end)]
        while pending:
            start, end = pending.pop()
            if end - start < _ANCHOR_WORDS:
                continue
            window_end = min(end, start + 2 * self._reach)
            match = self._remembered_match(tuple(words.spelled(start, window_end)))
            if match is None:
                pending += [(start + self._reach, end)] * (window_end < end)
            elif window_end < end and match.start > self._reach:
                pending += [(start + match.start, end), (start, start + match.start)]
            else:
                pending += [(start + match.end, end), (start, start + match.start)]
                yield match._replace(start=start + match.start, end=start + match.end)

    def _candidate_blocks(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return the text index and word span of each cluster of cues (n-grams that also occur in a template).

        Each cue is expanded to all the words in its text that a match containing it could cover. A cluster
        is pruned only if it has fewer cues than any match of the corresponding templates requires.
        """
        ngrams, positions = words.shingles(self._cue_words)
        cue_indices = self._cues.index.get_indexer(ngrams)
        positions = positions[cue_indices >= 0]
        cues = self._cues.iloc[cue_indices[cue_indices >= 0]]
        text_indices = words.owner_of(positions)
        max_lengths = cues["longest"].to_numpy()
        min_starts = np.maximum(
            positions + self._cue_words - max_lengths, words.first[text_indices]
        )
        starts, ends = merge_spans(
            min_starts,
            np.minimum(positions + max_lengths, words.first[text_indices + 1]),
            -1,
        )
        cluster_offsets = np.searchsorted(positions, starts)
        has_enough_cues = (
            np.add.reduceat(cues["share"].to_numpy(), cluster_offsets) >= 1 - _EPSILON
        )
        return zip(
            *(
                column[has_enough_cues].tolist()
                for column in (text_indices[cluster_offsets], starts, ends)
            )
        )

    def scan(self, texts: list[bytes]) -> list[dict]:
        """Return each text's confirmed ``licenses`` and all of its ``findings``, with spans as UTF-8 byte offsets."""
        words = Words.split(texts, ALPHANUMERIC)
        findings = [[] for _ in texts]
        for text_index, start, end in self._candidate_blocks(words):
            for match in sorted(
                self._matches(words, start, end), key=lambda match: match.start
            ):
                byte_start, byte_end = (
                    np.array([words.starts[match.start], words.ends[match.end - 1]])
                    - words.text_starts[text_index]
                )
                findings[text_index].append(
                    match._replace(start=int(byte_start), end=int(byte_end))._asdict()
                )
        return [
            {
                "licenses": sorted(
                    {match["license"] for match in matches if match["confirmed"]}
                ),
                "findings": matches,
            }
            for matches in findings
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Add ``licenses`` and ``findings`` by running ``LicenseScanner`` on the full ``text``, without a shuffle.

    Matching ignores case, punctuation, comment markers and line breaks. The scan reports wording, not its
    legal effect. A null or empty text yields empty lists, every occurrence of a notice is reported, and
    ties go to the earlier template. Returns one row per input row, including duplicates.
    """
    scanner = LicenseScanner(templates, min_similarity)
    arrow_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))
    return with_struct_fields(
        ensure_parallelism(docs),
        apply_text_udf(
            lambda texts: pa.array(scanner.scan(texts), arrow_type), _RESULT_SCHEMA
        ),
    )
