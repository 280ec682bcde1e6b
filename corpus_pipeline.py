"""From raw documents to token IDs: language filter, line dedup, near dedup, decontamination, encoding.

Every stage takes a session, the previous stage's output, and the table directory. All but the last
preserve the input schema, with extra columns unchanged. Every stage accepts an empty DataFrame,
text is never truncated, and null IDs sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from posmart.llm.decontamination import drop_contaminated
from posmart.llm.language_id import fit_language_model, filter_identified_docs
from posmart.llm.line_dedup import strip_repeated_lines
from posmart.llm.near_dedup import drop_near_duplicates
from posmart.llm.pieces import encode_pieces, load_vocabulary
from posmart.llm.queries import read_table
from posmart.session import ScratchSpace, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop documents it cannot identify.

    Null texts, texts without letters and ties between languages are dropped. Rows with a null label
    are classified like any other, and duplicate rows are kept or dropped together.
    """
    return filter_identified_docs(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each line, drop documents left blank, and recompute ``n_chars``.

    Null and empty texts pass through unchanged, and duplicate rows are preserved.
    """
    return strip_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster (5-word shingles, 0.8 similarity).

    Duplicate rows collapse to one. Null and empty texts are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids``: null for null text, empty for empty text, and identical for duplicate rows."""
    return encode_pieces(docs, load_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for name, stage in filters:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
