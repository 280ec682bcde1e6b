"""Helpers for building small test corpora. All words and languages are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from posmart.session import create_small_df

SYLLABLES = {
    "aa": [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"],
    "bb": [
        vowel + consonant
        for consonant in ("ch", "ß", "tz", "ng", "w", "f")
        for vowel in "äöüe"
    ],
    "cc": list("あいうえおかきくけこさしすせそたちつてと"),
}


def generate_words(rng: Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def prose(rng: Random, num_words: int, language: str = "aa") -> str:
    return " ".join(generate_words(rng, num_words, language))


def build_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def build_pages_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "page_id long, url string, html string")


def apply_random_edits(
    rng: Random, symbols: Sequence[str], num_edits: int, vocabulary: Sequence[str]
) -> list[str]:
    """Return a copy of ``symbols`` with random insertions, deletions and substitutions applied."""
    result = list(symbols)
    for _ in range(num_edits):
        pos = rng.randrange(len(result))
        new_symbol = rng.choice(vocabulary)
        result[pos : pos + 1] = rng.choice(
            [[], [new_symbol], [new_symbol, result[pos]], [result[pos], new_symbol]]
        )
    return result


def edit_distance(source: Sequence, target: Sequence, *, anywhere: bool = False) -> int:
    """Compute the unbanded Levenshtein distance. With ``anywhere``, match the closest substring of ``target``."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, source_symbol in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_symbol in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_symbol != target_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
