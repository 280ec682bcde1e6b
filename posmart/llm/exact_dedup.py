"""Two-pass exact deduplication that shuffles only candidate duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from posmart.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from posmart.llm.rows import (
    document_key,
    deduplicate_by_key,
    text_or_empty,
    make_unique_column_name,
)
from posmart.operators.joins import lookup
from posmart.session import materialize

# ASCII whitespace characters, which are ignored when comparing texts.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace. Null text is treated
    as empty, and texts are hashed without truncation. Each group keeps the longest original text,
    with ties broken by smallest ID, nulls last. Rows with the same ID and text all count towards
    ``group_size`` and get the same ``kept`` value. Other columns are ignored. Texts are read once;
    both passes run over materialised digests.
    """
    digests_df = materialize(docs.select(_fingerprint().alias("mark")), "digests")
    unique_df, candidates_df = _with_duplicate_groups(
        digests_df, "mark", "copies", max_filter_bytes
    )
    return unique_df.union(candidates_df).select(
        col("mark.rank.document.id").alias("doc_id"),
        col("copies.best.document.id").alias("keep_id"),
        col("copies.size").alias("group_size"),
        (col("mark.rank") == col("copies.best")).alias("kept"),
        lower(F.hex("mark.digest")).alias("text_sha256"),
    )


def drop_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_copies` keeps, with all columns and one row per duplicate group.

    Rows that the Bloom filter identifies as unique go straight to the output without a shuffle.
    """
    fingerprint_col = make_unique_column_name(docs, "mark")
    group_col = make_unique_column_name(docs, "copies")
    unique_df, candidates_df = _with_duplicate_groups(
        docs.withColumn(fingerprint_col, _fingerprint()),
        fingerprint_col,
        group_col,
        max_filter_bytes,
    )
    deduped_df = deduplicate_by_key(
        candidates_df.filter(col(fingerprint_col)["rank"] == col(group_col)["best"]),
        fingerprint_col,
    )
    return unique_df.union(deduped_df).drop(fingerprint_col, group_col)


def _fingerprint() -> Column:
    """Build a struct of the text's ``digest`` and the row's ``rank``. The duplicate with the lowest rank is kept."""
    text = text_or_empty()
    stripped_text = reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)
    rank = struct((-length(text)).alias("shortness"), document_key().alias("document"))
    return struct(unhex(sha2(stripped_text, 256)).alias("digest"), rank.alias("rank"))


def _with_duplicate_groups(
    df: DataFrame, fingerprint_col: str, group_col: str, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split into unique rows and candidate duplicates, adding group ``size`` and ``best`` rank as ``group_col``."""
    digest = col(fingerprint_col)["digest"]
    rank = col(fingerprint_col)["rank"]
    join_key = make_unique_column_name(df, "digest")
    is_candidate = build_duplicate_filter(df, xxhash64(digest), max_filter_bytes)
    candidates_df = df.filter(is_candidate).withColumn(join_key, digest)
    group_stats = struct(count("*").alias("size"), F.min(rank).alias("best"))
    singleton_stats = struct(lit(1).cast("long").alias("size"), rank.alias("best"))
    joined_df = lookup(
        candidates_df,
        candidates_df.groupBy(join_key).agg(group_stats.alias(group_col)),
        join_key,
    ).drop(join_key)
    return df.filter(~is_candidate).withColumn(group_col, singleton_stats), joined_df
