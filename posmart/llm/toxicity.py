"""Score toxicity as an ordinal severity grade using cumulative-link regression on sparse word features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    sqrt,
    stddev_pop,
    xxhash64,
)

from posmart.llm.characters import find_words, mix64
from posmart.llm.ordinal import (
    SparseMatrix,
    compute_exceedance_probabilities,
    fit_ordinal,
)
from posmart.llm.rows import collect_classes, sample_per_group, with_struct_fields
from posmart.llm.workers import chunked_udf, list_array, struct_array, to_str_list
from posmart.session import ScratchSpace, configure_session

# Word prefixes of these lengths are also features, so that inflected forms share a weight.
STEM_LENGTHS = range(3, 9)
MAX_GRADES = 16

_SCORES_SCHEMA = "severity double, toxic_probability double, toxic boolean, grade int, grade_chances array<double>"
# Minimum trend-test z-score for a feature to be selected.
_MIN_TREND = 3.0
# Relative term frequency at which a feature reaches half saturation.
_HALF_SATURATION = 0.02


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per feature and a threshold between adjacent ``grades`` (sorted ascending)."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def judge(self, texts: Sequence[str]) -> pa.StructArray:
        rows, columns, values, _ = _compute_term_frequencies(texts, self.features)
        exceedance_probs = compute_exceedance_probabilities(
            np.bincount(rows, values * self.weights[columns], len(texts)),
            self.thresholds,
        )
        grade_probs = -np.diff(exceedance_probs, prepend=1.0, append=0.0)
        toxic_probs = grade_probs[:, self.grades > 0].sum(axis=1).clip(0, 1)
        return struct_array(
            severity=grade_probs @ self.grades,
            toxic_probability=toxic_probs,
            toxic=toxic_probs > 0.5,
            grade=self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(np.int32),
            grade_chances=list_array(
                np.arange(len(texts) + 1) * len(self.grades), grade_probs.ravel()
            ),
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_grade: int = 5_000,
    max_features: int = 2_048,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a model to ``labels`` (``doc_id``, ``grade``), where 0 is non-toxic and higher integers are more severe.

    Samples up to ``max_per_grade`` documents per grade by hash and reweights them to the original
    grade distribution. Only the ``max_features`` features most strongly associated with the grade
    are selected, which also bounds the data collected per document. Labels with a null field or no
    text are dropped, and the highest grade is used if an ID has several labels. The model always
    predicts the same grade if only one is present, or grade 0 if there are no labels. Raises an error
    if there are more than ``MAX_GRADES`` grades.
    """
    doc_grades = (
        labels.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    grade_counts = collect_classes(doc_grades.groupBy("grade").count(), MAX_GRADES)
    sample = sample_per_group(doc_grades, "grade", xxhash64("doc_id"), max_per_grade)
    texts = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(broadcast(sample), "doc_id")
    )
    with ScratchSpace(configure_session(docs.sparkSession), "severity") as scratch:
        examples = scratch.store(
            texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text")),
            "examples",
        )
        features = _select_features(examples, max_features)
        encode_udf = chunked_udf(
            lambda column: _encode_features(column, features),
            "array<struct<column int, value double>>",
        )
        table = (
            examples.select("doc_id", "grade", encode_udf("text").alias("entries"))
            .toArrow()
            .sort_by("doc_id")
        )
    grades, ranks, sample_counts = np.unique(
        table["grade"].to_numpy(), return_inverse=True, return_counts=True
    )
    grade_weights = np.array([grade_counts[grade] for grade in grades]) / sample_counts
    row_weights = (
        grade_weights * sample_counts.sum() / max(grade_weights @ sample_counts, 1)
    )[ranks]

    entries = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    matrix = SparseMatrix(
        pc.list_parent_indices(entries).to_numpy(), columns, values, len(features)
    )
    scale = _log_count_ratios(matrix, ranks > 0)
    weights, thresholds = fit_ordinal(
        matrix._replace(values=values * scale[columns]), ranks, row_weights, penalty
    )
    return SeverityModel(
        features,
        weights * scale,
        grades if len(grades) else np.zeros(1, int),
        thresholds,
    )


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity``, ``toxic_probability``, ``toxic``, ``grade`` and ``grade_chances``.

    ``severity`` is the expected grade and ``grade`` is the median, with ties going to the lower grade.
    A text is toxic if P(grade > 0) exceeds 0.5. Rows are scored independently from the term frequencies
    of their full text. Null or empty text has no features and gets the thresholds' baseline probabilities.
    """
    score_udf = chunked_udf(
        lambda texts: model.judge(to_str_list(texts)), _SCORES_SCHEMA
    )
    return with_struct_fields(docs, score_udf("text"))


def _extract_word_features(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and stem, and the word count of each document."""
    words = find_words(texts)
    word_counts = np.diff(words.bounds)
    word_doc_indices = np.repeat(np.arange(len(texts)), word_counts)
    doc_indices = [word_doc_indices]
    hashes = [mix64(words.hashes)]
    for length in STEM_LENGTHS:
        eligible_words = np.flatnonzero(words.ends - words.starts >= length)
        doc_indices.append(word_doc_indices[eligible_words])
        hashes.append(
            words.hash_span(
                words.starts[eligible_words], words.starts[eligible_words] + length
            )
        )
    return (
        np.concatenate(doc_indices),
        (np.concatenate(hashes) >> 24).view(np.int64),
        word_counts,
    )


def _compute_term_frequencies(
    texts: Sequence[str], features: np.ndarray
) -> SparseMatrix:
    """Compute length-normalized term frequencies with saturation.

    The unsaturated frequency is added so that a text made up entirely of insults still scores higher.
    """
    doc_indices, hashes, word_counts = _extract_word_features(texts)
    feature_indices = (
        pc.index_in(hashes, value_set=pa.array(features)).fill_null(-1).to_numpy()
    )
    packed_keys, counts = np.unique(
        doc_indices[feature_indices >= 0] << 32 | feature_indices[feature_indices >= 0],
        return_counts=True,
    )
    frequencies = counts / word_counts[packed_keys >> 32]
    values = frequencies / (frequencies + _HALF_SATURATION) + frequencies
    return SparseMatrix(
        packed_keys >> 32, packed_keys.astype(np.int32), values, len(features)
    )


def _encode_features(column: pa.Array, features: np.ndarray) -> pa.Array:
    rows, columns, values, _ = _compute_term_frequencies(to_str_list(column), features)
    offsets = np.searchsorted(rows, np.arange(len(column) + 1))
    return list_array(offsets, struct_array(column=columns, value=values))


def _extract_distinct_features(column: pa.Array) -> pa.Array:
    doc_indices, hashes, _ = _extract_word_features(to_str_list(column))
    packed_keys = np.sort(doc_indices << 40 | hashes)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return list_array(
        np.searchsorted(packed_keys >> 40, np.arange(len(column) + 1)),
        packed_keys & ((1 << 40) - 1),
    )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose documents' mean grade most significantly exceeds the overall mean (a trend test)."""
    mean, stddev = examples.agg(F.mean("grade"), stddev_pop("grade")).first()
    if not stddev:
        return np.zeros(0, np.int64)
    doc_features = examples.select(
        "grade",
        chunked_udf(_extract_distinct_features, "array<long>")("text").alias(
            "features"
        ),
    )
    z_score = (F.sum("grade") - mean * count("*")) / (stddev * sqrt(count("*")))
    trends = (
        doc_features.select("grade", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(z_score.alias("trend"))
    )
    top_features = (
        trends.filter(col("trend") >= _MIN_TREND)
        .orderBy(desc("trend"), "feature")
        .limit(max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _log_count_ratios(matrix: SparseMatrix, is_toxic: np.ndarray) -> np.ndarray:
    """Compute log-count ratios. Scaling by them penalizes discriminative features less (Wang and Manning, 2012)."""
    toxic_rates, non_toxic_rates = (
        (np.bincount(matrix.columns, class_mask[matrix.rows], matrix.width) + 1)
        / (class_mask.sum() + 1)
        for class_mask in (is_toxic, ~is_toxic)
    )
    return np.log(toxic_rates / non_toxic_rates)
