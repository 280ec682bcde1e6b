"""SentencePiece encoding with sampled segmentations (subword regularisation; Kudo, 2018), and decoding."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from posmart.llm.piece_lattice import Lattice, Vocabulary, sample_long_string
from posmart.llm.workers import (
    sizes_to_offsets,
    chunked_udf,
    split_into_chunks,
    list_array,
    to_bytes_list,
    get_value_sizes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Longer parts, such as runs of padding, are sampled separately so they do not slow down a batched lattice.
_LONG_PART_BYTES = 2048


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a vocabulary from a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return Vocabulary.from_model(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add a ``piece_ids`` column, sampled from all valid segmentations of the full text.

    Each segmentation is weighted by its probability raised to the power ``alpha``. Sampling depends
    only on the text, the row's ``key`` and ``seed``, so it is deterministic across retries,
    repartitioning and duplicate rows. Use a new seed for each epoch. Null keys are treated like any
    other key. Null text returns null and empty text returns an empty array. Text is not normalised.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    sample = chunked_udf(
        lambda texts, seeds: _sample_segmentations(
            broadcast_vocab.value, alpha, texts, seeds
        ),
        "array<int>",
    )
    return docs.withColumn("piece_ids", sample("text", xxhash64(lit(seed), key)))


def decode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, output_col: str = "text"
) -> DataFrame:
    """Decode ``piece_ids`` into ``output_col``, reproducing the original text byte for byte.

    Null input returns null, control pieces decode to empty strings, and unknown IDs raise an error.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.withColumn(
        output_col,
        chunked_udf(lambda ids: _decode_ids(broadcast_vocab.value, ids), "string")(
            "piece_ids"
        ),
    )


def _sample_segmentations(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    """Split texts at boundaries no piece can span, then sample each part. Identical parts share a lattice."""
    prefixed = [
        vocabulary.prefix + text if text else b"" for text in to_bytes_list(texts)
    ]
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    text_bounds = sizes_to_offsets(list(map(len, prefixed)))
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1] = ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_split[text_bounds] = True
    splits = np.flatnonzero(is_split)
    parts = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, [None, *map(pa.py_buffer, (splits, data))]
    )

    # Counter-based RNG: each byte's random number is a hash of the row's seed and the byte's offset.
    counter_bases = seeds.to_numpy() - text_bounds[:-1]
    counters = (
        np.repeat(counter_bases, np.diff(np.searchsorted(splits, text_bounds)))
        + splits[:-1]
    )

    piece_by_offset = np.full(len(data), -1, np.int32)
    lengths = np.diff(splits)
    short_parts = np.flatnonzero(lengths <= _LONG_PART_BYTES)
    for batch in (
        short_parts[chunk] for chunk in split_into_chunks(lengths[short_parts])
    ):
        encoded_parts = parts.take(batch).dictionary_encode()
        part_starts = splits[batch]
        lattice = Lattice(vocabulary, encoded_parts.dictionary, alpha)
        for part, offsets, piece_ids in lattice.sample(
            encoded_parts.indices.to_numpy(), counters[batch]
        ):
            piece_by_offset[part_starts[part] + offsets] = piece_ids
    for part in np.flatnonzero(lengths > _LONG_PART_BYTES):
        offsets, piece_ids = sample_long_string(
            vocabulary, data[splits[part] : splits[part + 1]], alpha, counters[part]
        )
        piece_by_offset[splits[part] + offsets] = piece_ids
    starts = np.flatnonzero(piece_by_offset >= 0)
    return list_array(
        np.searchsorted(starts, text_bounds), piece_by_offset[starts], texts.is_null()
    )


def _decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    parts = list_array(
        sizes_to_offsets(get_value_sizes(ids)),
        vocabulary.pieces.take(ids.flatten()),
        ids.is_null(),
    )
    texts = pc.binary_join(parts, pa.scalar(b"")).to_pylist()
    unprefixed = [text and text.removeprefix(vocabulary.prefix) for text in texts]
    return pa.array(unprefixed, pa.binary()).view(pa.string())
