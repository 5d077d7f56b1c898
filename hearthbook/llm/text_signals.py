"""Count-based text quality signals, computed as SQL expressions over the full text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.words import NON_BLANK

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 5
SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


def _count_chars(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of ``REPEAT_WINDOW_WORDS`` words."""
    last_start = F.size(words) - REPEAT_WINDOW_WORDS
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW_WORDS))
        ),
    )


def _sorted_windows(hashes: Column) -> Column:
    """Return (hash, start) structs sorted by hash, or null if no window repeats, so most texts skip the sort."""
    windows = F.arrays_zip(
        hashes.alias("hash"), F.sequence(F.lit(1), F.size(hashes)).alias("start")
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(windows)
    )


def _repeated_window_starts(windows: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        return (window["hash"] == F.get(windows, i - 1)["hash"]) | (
            window["hash"] == F.get(windows, i + 1)["hash"]
        )

    return F.sort_array(F.filter(windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(
            start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
        ),
    )
    return F.coalesce(
        F.aggregate(increments, F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )


def compute_text_signals(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the ``SIGNAL_COLUMNS`` computed from ``text``, treating null text as empty.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``SYMBOLS``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words in any window that occurs more than once, including its first occurrence.
    """
    text = F.col("text")
    intermediate_cols = {
        "words": F.regexp_extract_all(text, F.lit(NON_BLANK), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_BLANK)),
        "hashes": _window_hashes(F.col("words")),
        "windows": _sorted_windows(F.col("hashes")),
        "starts": _repeated_window_starts(F.col("windows")),
    }
    df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    for name, expr in intermediate_cols.items():
        df = df.withColumn(name, expr)
    signals = (
        F.size("words"),
        F.length(F.concat_ws("", "words")),
        _count_chars(text, SYMBOLS),
        F.size("lines") - F.size(F.array_distinct("lines")),
        _count_covered_words(F.col("starts")),
        F.size("lines"),
        _count_chars(text, "A-Z"),
    )
    return df.select(
        "carried.*",
        *(
            signal.cast("long").alias(name)
            for name, signal in zip(SIGNAL_COLUMNS, signals)
        ),
    )
