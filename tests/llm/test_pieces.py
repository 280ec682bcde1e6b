import math
import os
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from posmart.llm.piece_lattice import Lattice, Vocabulary, sample_long_string
from posmart.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from tests.llm.corpus import build_documents_df, prose


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def collect_piece_ids(docs, vocabulary, **options) -> list[tuple]:
    return sorted(
        (row.doc_id, row.piece_ids)
        for row in encode_pieces(docs, vocabulary, **options).collect()
    )


def test_round_trip_is_lossless_with_decode_pieces_and_sentencepiece(spark, vocabulary):
    rng = Random(1)
    texts = [
        "",
        " ",
        "  two  spaces ",
        "▁ the mark for a space▁",
        "<s><0x41></s>",
        "\x00\r\n\t",
    ]
    texts += ["𠮷野家 ｱ ﬁ e\u0301 🙂"]
    texts += [
        prose(rng, 200_000),
        "a" * 3000,
        *(prose(rng, 30, language) for language in ("bb", "cc")),
    ]
    encoded_df = encode_pieces(
        build_documents_df(spark, [*enumerate(texts), (None, "no key"), (99, None)]),
        vocabulary,
    )
    rows = {
        row.text: row
        for row in decode_pieces(encoded_df, vocabulary, "decoded").collect()
    }
    assert (rows[""].piece_ids, rows[None].piece_ids, rows.pop(None).decoded) == (
        [],
        None,
        None,
    )
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert set(rows) == {*texts, "no key"}
    assert all(
        text == row.decoded == model.decode(row.piece_ids) for text, row in rows.items()
    )


def test_sampling_depends_only_on_key_text_and_seed(spark, vocabulary):
    text = prose(Random(2), 50)
    docs = build_documents_df(spark, [(doc_id, text) for doc_id in (*range(30), 0)])
    baseline = collect_piece_ids(docs, vocabulary)
    assert (
        baseline[0] == baseline[1]
        and len({tuple(piece_ids) for _, piece_ids in baseline}) == 30
    )
    assert (
        collect_piece_ids(docs.orderBy(docs.doc_id.desc()).coalesce(1), vocabulary)
        == baseline
    )
    assert not any(
        row in baseline for row in collect_piece_ids(docs, vocabulary, seed=1)
    )


@pytest.mark.parametrize("alpha", [0.2, 1.0])
def test_sampled_segmentations_follow_tempered_distribution(spark, alpha):
    piece_probs = {
        b"a": 0.3,
        b"b": 0.2,
        b"ab": 0.25,
        b"ba": 0.05,
        b"aba": 0.15,
        b"bab": 0.05,
    }
    pieces = [bytes([byte]) for byte in range(256)] + list(piece_probs)
    tiny_vocabulary = Vocabulary(
        pieces,
        dict(enumerate(map(math.log, piece_probs.values()), 256)),
        range(256),
        b"",
    )

    def list_segmentations(text: bytes) -> list[tuple]:
        prefixes = [piece for piece in piece_probs if text.startswith(piece)]
        return (
            [
                (prefix, *rest)
                for prefix in prefixes
                for rest in list_segmentations(text[len(prefix) :])
            ]
            if text
            else [()]
        )

    weights = {
        segmentation: math.prod(map(piece_probs.get, segmentation)) ** alpha
        for segmentation in list_segmentations(b"ababba")
    }
    docs = spark.range(40_000).selectExpr("id doc_id", "'ababba' text")
    sample_counts = Counter(
        tuple(pieces[piece_id] for piece_id in ids)
        for _, ids in collect_piece_ids(docs, tiny_vocabulary, alpha=alpha)
    )
    expected = {
        segmentation: weight / sum(weights.values())
        for segmentation, weight in weights.items()
    }
    assert {
        segmentation: count / 40_000 for segmentation, count in sample_counts.items()
    } == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("window", [1, 7, 100, 10_000])
def test_windowed_sampling_matches_full_lattice_sampling(vocabulary, window):
    rng = Random(3)
    text = f"{prose(rng, 20)}{' ' * 90}𠮷🙂{'=' * 70}{prose(rng, 10, 'cc')}".encode()
    lattice = Lattice(vocabulary, pa.array([text]), 0.5)
    for counter in (0, -12345, (1 << 63) - 100):
        reversed_path = [
            (offset[0], piece[0])
            for _, offset, piece in lattice.sample(np.array([0]), np.array([counter]))
        ]
        offsets, pieces = sample_long_string(
            vocabulary, np.frombuffer(text, np.uint8), 0.5, counter, window
        )
        assert list(zip(offsets, pieces, strict=True)) == reversed_path[::-1]


def test_round_trips_megabyte_text_without_split_points(spark, vocabulary):
    texts = ["a" * 1_000_000, f"before {'ha' * 500_000} after", " " * 100_000]
    decoded_df = decode_pieces(
        encode_pieces(build_documents_df(spark, enumerate(texts)), vocabulary),
        vocabulary,
        "decoded",
    )
    checks_df = decoded_df.selectExpr(
        "decoded = text AND size(piece_ids) < 0.9 * length(text)"
    )
    assert checks_df.collect() == [(True,)] * len(texts)
