"""Language identification with error-correcting output codes.

Each language is assigned a codeword. One logistic regression per bit is trained on hashed character
n-grams, and a text is assigned the language with the nearest codeword under loss-weighted decoding
(Escalera, Pujol and Radeva, 2010), which weights each bit by its classifier's accuracy on that language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    xxhash64,
)

from posmart.llm.characters import character_mask, to_code_points
from posmart.llm.rows import (
    collect_classes,
    sample_per_group,
    make_unique_column_name,
    with_struct_fields,
)
from posmart.llm.workers import (
    Batches,
    sizes_to_offsets,
    chunked_udf,
    map_batches,
    struct_array,
    to_str_list,
)
from posmart.session import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Length of the training passages. Margins of longer texts are scaled down to a per-passage mean.
PASSAGE_CHARS = 48

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_MIN_STEPS = 150
_BATCH = 512
_LEARNING_RATE = 0.15
_CHECK_EVERY = 8
_MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` (+1 or -1) and the decoding weights ``trust`` have shape (languages, bits).
    ``weights`` has shape (features, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def verdict(self, text: Column | str, min_lead: float = 0.2) -> Column:
        """Return a struct column with the prediction fields that :func:`identify_languages` adds."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return chunked_udf(
            lambda texts: broadcast_model.value.judge(to_str_list(texts), min_lead),
            _PREDICTION_SCHEMA,
        )(text)

    def judge(self, texts: Sequence[str], min_lead: float) -> pa.StructArray:
        letters, offsets = _encode_letters(texts)
        margins = sum(
            np.add.reduceat(self.weights.take(ngrams, axis=0), offsets[:-1])
            for ngrams in _hash_ngrams(letters)
        )
        probs = self.decode(
            margins * np.minimum(1, PASSAGE_CHARS / np.diff(offsets))[:, None]
        )
        probs[~np.logical_or.reduceat(letters > 0, offsets[:-1])] = 0
        # Prepend two zero columns so that a missing best or runner-up language resolves to UNDETERMINED.
        probs = np.pad(probs, ((0, 0), (2, 0)))
        top_two = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best, second = np.take_along_axis(probs, top_two, axis=1).T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        return struct_array(
            lang_pred=labels.take(top_two[:, 0]),
            score=best,
            runner_up=labels.take(top_two[:, 1]),
            ambiguous=(best > 0) & (best - second < min_lead),
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using the weighted logistic loss against each codeword."""
        pos_weights = self.trust * (self.codewords > 0)
        neg_weights = self.trust * (self.codewords < 0)
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame, max_passages: int = 20_000, seed: int = 0
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Up to ``max_passages`` distinct passages per language are sampled by hash from anywhere in the
    texts, so duplicate rows and partitioning do not affect the training order. Raises an error if
    there are more than ``MAX_LANGUAGES`` labels. Each bit's classifier is trained in its own task.
    """
    spark = labelled_docs.sparkSession
    passages = _sample_passages(labelled_docs, max_passages, seed)
    codewords = make_codewords(len(passages), seed)
    n_bits = codewords.shape[1]
    broadcast_passages = spark.sparkContext.broadcast(list(passages.values()))

    def train_classifiers(batches: Batches) -> Batches:
        for bit in (bit for batch in batches for bit in batch["id"].to_pylist()):
            weights, accuracy = _train_bit_classifier(
                broadcast_passages.value,
                codewords[:, bit],
                np.random.default_rng([seed, bit]),
            )
            yield pa.record_batch(
                {"bit": [bit], "weights": [weights.tobytes()], "accuracy": [accuracy]}
            )

    tasks = spark.range(n_bits, numPartitions=max(n_bits, 1))
    classifiers = map_batches(
        tasks, train_classifiers, "bit long, weights binary, accuracy array<double>"
    )
    weights = np.zeros((1 << _FEATURE_BITS, n_bits), np.float32)
    accuracies = np.zeros(codewords.shape)
    for bit, weight_bytes, accuracy in classifiers.collect():
        weights[:, bit], accuracies[:, bit] = (
            np.frombuffer(weight_bytes, np.float32),
            accuracy,
        )
    broadcast_passages.destroy()
    # Two codewords differ in about half their bits, so this normalisation puts the losses on a log-odds scale.
    return LanguageModel(
        list(passages),
        codewords,
        2 * accuracies / accuracies.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add the columns ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

    Each row is classified independently, using only its full text. A prediction is ambiguous if the
    best language leads by less than ``min_lead``; exact ties are broken by language name. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    return with_struct_fields(docs, model.verdict("text", min_lead))


def filter_identified_docs(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Keep rows whose prediction is neither ``und`` nor ambiguous.

    If the model has no languages, keep every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction_col = make_unique_column_name(docs, "verdict")
    prediction = col(prediction_col)
    scored_docs = docs.withColumn(prediction_col, model.verdict("text", min_lead))
    return scored_docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & ~prediction["ambiguous"]
    ).drop(prediction_col)


def make_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return an exhaustive code for a few languages, or the best-separated random dense code for more."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1,
        int(np.ceil(10 * np.log2(n_languages))),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _sample_passages(
    labelled_docs: DataFrame, max_passages: int, seed: int
) -> dict[str, list[str]]:
    """Return sampled passages keyed by language, in sorted language order.

    Documents are first downsampled to a few times the amount of text needed.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_docs = valid_docs.select(
        "lang", "text", (xxhash64(lit(seed), "text") / 2.0**64 + 0.5).alias("draw")
    )
    fraction = 8.0 * max_passages * PASSAGE_CHARS / F.sum(octet_length("text"))
    # Raise the cutoff where needed so that every language keeps at least one document.
    cutoffs = collect_classes(
        hashed_docs.groupBy("lang").agg(greatest(fraction, F.min("draw"))),
        MAX_LANGUAGES,
    )
    cutoffs_df = create_small_df(
        labelled_docs.sparkSession, cutoffs.items(), "lang string, cutoff double"
    )
    sampled_docs = hashed_docs.join(broadcast(cutoffs_df), "lang").filter(
        "draw <= cutoff"
    )
    passage_array = regexp_extract_all(
        "text", lit(rf"(?s)\p{{L}}.{{0,{PASSAGE_CHARS - 1}}}"), 0
    )
    candidates = sampled_docs.select(
        "lang", explode(passage_array).alias("passage")
    ).distinct()
    sort_key = xxhash64(lit(seed), "passage")
    passages = defaultdict(list)
    sample = sample_per_group(candidates, "lang", sort_key, max_passages).select(
        "lang", sort_key, "passage"
    )
    for language, _, passage in sorted(sample.collect()):
        passages[language].append(passage)
    return passages


def _train_bit_classifier(
    passages: Sequence[list[str]], targets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train with AdaGrad on language-balanced batches and return the weights and per-language accuracy."""
    train_sets = [
        [text for n, text in enumerate(lang_texts, 1) if n % _CHECK_EVERY]
        for lang_texts in passages
    ]
    weights, grad_sq_sum = np.zeros(1 << _FEATURE_BITS), np.ones(1 << _FEATURE_BITS)

    def compute_margins(
        texts: Sequence[str],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        letters, offsets = _encode_letters(texts)
        ngrams = np.stack(list(_hash_ngrams(letters)))
        return (
            np.add.reduceat(weights[ngrams].sum(axis=0), offsets[:-1]),
            ngrams,
            np.diff(offsets),
        )

    for _ in range(max(_MIN_STEPS, sum(map(len, train_sets)) // _BATCH)):
        lang_ids = rng.integers(len(train_sets), size=_BATCH)
        passage_ids = rng.integers([len(train_sets[lang_id]) for lang_id in lang_ids])
        margins, ngrams, sizes = compute_margins(
            [train_sets[i][j] for i, j in zip(lang_ids, passage_ids, strict=True)]
        )
        residuals = (targets[lang_ids] - np.tanh(margins / 2)) / 2
        gradient = np.bincount(
            ngrams.ravel(),
            np.tile(np.repeat(residuals, sizes), len(ngrams)),
            len(weights),
        )
        grad_sq_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    validation_sets = [
        lang_texts[_CHECK_EVERY - 1 :: _CHECK_EVERY] or lang_texts
        for lang_texts in passages
    ]
    is_correct = [
        compute_margins(lang_texts)[0] * target > 0
        for lang_texts, target in zip(validation_sets, targets, strict=True)
    ]
    return weights.astype(np.float32), np.array(
        [(hits.sum() + 1) / (len(hits) + 2) for hits in is_correct]
    )


def _encode_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased texts, and the offsets of each text.

    Each run of non-letters collapses to a single 0. Every text is left-padded with zeros so that no
    n-gram extends into the previous text.
    """
    pad_width = _MAX_NGRAM_LENGTH - 1
    padded = [f"{' ' * pad_width}{text.lower()} " for text in texts]
    code_points = _build_letter_table().take(to_code_points("".join(padded)))
    offsets = sizes_to_offsets(list(map(len, padded)))
    keep_mask = (code_points | np.roll(code_points, 1)) > 0
    keep_mask[offsets[:-1, None] + np.arange(pad_width)] = True
    return code_points[keep_mask], sizes_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the feature index of the n-gram ending at each position."""
    hashes = np.zeros(len(letters), np.uint32)
    for _ in range(_MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + letters + 1) * 0x9E3779B1
        yield hashes >> (32 - _FEATURE_BITS)


@cache
def _build_letter_table() -> np.ndarray:
    is_letter = character_mask(r"\p{L}")
    return np.arange(len(is_letter), dtype=np.uint32) * is_letter
