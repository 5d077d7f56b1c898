"""Helpers for generating small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.sources.literals import create_local_df

SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion ly wh sh ou".split(),
    "de": "sch ei ung keit ch ver ge be pf tz ü ö ä ß lich en".split(),
    "fr": "eau oi ai ou é è ê ç que ment elle aux eux ier on le".split(),
    "ru": "пр ов ст на ко ли ть ся же бы ни во ра ем ую ых".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "rank text_hash row rest part origin records digest tokens hosts node root score label size shard position added "
    "n_words n_bytes n_removed kept_bytes words items weight target block epoch kept licenses lang_pred stratum"
).split()


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."])
        for word in words(rng, num_words, language)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def edge_case_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Return rows covering null IDs, null, empty, blank and very long texts, duplicates, and one ID with two texts."""
    duplicate_text = random_text(rng, 40)
    null_id_text = random_text(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "\x00 \x00\x00 a\x00 a"),
        (9005, random_text(rng, 60_000)),
        (9006, "x" * 200_000),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, random_text(rng, 40)),
        (9008, duplicate_text),
        (-9009, "Ünïcödé 漢字 😀   word"),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names, and one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )
