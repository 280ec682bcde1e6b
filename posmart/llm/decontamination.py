"""Detect and remove documents that contain an exact or approximate match of a benchmark item."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from posmart.llm.cgk import ItemIndex, PackedSequences
from posmart.llm.characters import find_words
from posmart.llm.rows import make_unique_column_name
from posmart.llm.workers import chunked_udf, to_str_list
from posmart.operators.joins import union_all
from posmart.session import ScratchSpace, materialize

_MATCHES_SCHEMA = "array<struct<item_id long, edits int, start int, end int>>"


@dataclass(frozen=True)
class LeakRule:
    """Matching parameters for benchmark leak detection.

    A text leaks an item if a span of its words is within ``max_edit_share`` edits per item word,
    ignoring case, punctuation and whitespace. Exact matches are always found, and there are no false
    positives. A copy with the maximum number of random edits is found with probability ``recall``,
    and closer copies with higher probability. Items shorter than ``min_item_words`` words must match
    exactly, and items with no words never match. The benchmark is indexed and broadcast in blocks
    of ``block_bytes``.
    """

    max_edit_share: float = 0.15
    recall: float = 0.95
    min_item_words: int = 5
    block_bytes: int = 1 << 23
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share <= 0.3
            and 0 < self.recall < 1
            and self.min_item_words >= 1
        ):
            raise ValueError(
                "The edit share must be at most 0.3, the recall below 1, and an item have a word."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of item ID, word edit distance and code point span.

    Every window of every text is searched without a shuffle. If an item matches a text more than
    once, the closest match is reported, with ties going to the earliest. Rows are evaluated
    independently, so null and duplicate IDs have no effect. Null or empty texts are never
    contaminated. Benchmark rows are deduplicated, those with null text are ignored, and a null
    ``item_id`` is reported as null.
    """
    leaks_col = make_unique_column_name(docs, "found")
    df = _with_leaks(docs, benchmark, rule or LeakRule(), leaks_col)
    return df.withColumns(
        {"contaminated": size(leaks_col) > 0, "leaks": sort_array(leaks_col)}
    ).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated."""
    leaks_col = make_unique_column_name(docs, "found")
    return (
        _with_leaks(docs, benchmark, rule or LeakRule(), leaks_col)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )


class LeakFinder:
    """Search index over one block of benchmark items."""

    def __init__(self, items: Sequence[tuple[int | None, str]], rule: LeakRule):
        words = find_words([text for _, text in items])
        lengths = np.diff(words.bounds)
        non_empty = lengths > 0
        self._ids = [
            item_id
            for (item_id, _), has_words in zip(items, non_empty, strict=True)
            if has_words
        ]
        sequences = PackedSequences(words.hashes, lengths[non_empty])
        edit_ratios = np.where(
            sequences.lengths >= rule.min_item_words, rule.max_edit_share, 0
        )
        self._index = ItemIndex(sequences, edit_ratios, rule.recall, rule.seed)

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return a list of ``(item_id, edits, start, end)`` matches for each text."""
        words = find_words(texts)
        leaks = [[] for _ in texts]
        bounds = words.bounds
        for text_idx, item_idx, edits, start, end in self._index.search(
            PackedSequences(words.hashes, np.diff(bounds))
        ):
            span = np.array(
                [
                    words.starts[bounds[text_idx] + start],
                    words.ends[bounds[text_idx] + end - 1] - 1,
                ]
            )
            first, last = _to_original_offsets(
                texts[text_idx], span - words.text_starts[text_idx]
            ).tolist()
            leaks[text_idx].append((self._ids[item_idx], edits, first, last + 1))
        return leaks


def _to_original_offsets(text: str, positions: np.ndarray) -> np.ndarray:
    """Map case-folded offsets back to the original text. Case folding expands some characters, such as ß."""
    if len(text.casefold()) == len(text):
        return positions
    return np.searchsorted(
        np.cumsum([len(char.casefold()) for char in text]), positions, side="right"
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, leaks_col: str
) -> DataFrame:
    """A benchmark of several blocks takes a scan for each, so that a task holds one index only."""
    spark = docs.sparkSession
    items_df = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / rule.block_bytes
    )
    search_exprs = _build_block_searches(spark, items_df, num_blocks, rule)
    if num_blocks == 1:
        return docs.withColumn(leaks_col, next(search_exprs))
    join_key = make_unique_column_name(docs, "digest")
    keyed_df = docs.withColumn(join_key, sha2("text", 256))
    with ScratchSpace(spark, "leaks") as scratch:
        block_dfs = [
            scratch.store(
                keyed_df.select(join_key, expr.alias(leaks_col)).withColumn(
                    leaks_col, explode(leaks_col)
                ),
                "block",
            )
            for expr in search_exprs
        ]
        leaks_df = materialize(
            union_all(block_dfs)
            .groupBy(join_key)
            .agg(collect_set(leaks_col).alias(leaks_col)),
            "leaks",
        )
    return (
        keyed_df.join(leaks_df, join_key, "left")
        .withColumn(leaks_col, coalesce(leaks_col, array()))
        .drop(join_key)
    )


def _build_block_searches(
    spark: SparkSession, items_df: DataFrame, num_blocks: int, rule: LeakRule
) -> Iterator[Column]:
    return_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def build_search_expr(block_df: DataFrame) -> Column:
        rows = sorted(
            map(tuple, block_df.collect()),
            key=lambda row: (row[1], row[0] is None, row[0]),
        )
        finder = spark.sparkContext.broadcast(LeakFinder(rows, rule))
        return chunked_udf(
            lambda texts: pa.array(
                finder.value.search(to_str_list(texts)), return_type
            ),
            _MATCHES_SCHEMA,
        )("text")

    for block_id in range(num_blocks):
        yield build_search_expr(
            items_df.where(pmod(xxhash64("item_id", "text"), num_blocks) == block_id)
        )
