"""Segmentation lattice over byte strings, sampled with forward filtering and backward sampling."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import exp, inf, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from posmart.llm.characters import GOLDEN_GAMMA, mix64
from posmart.llm.workers import sizes_to_offsets, get_value_sizes

# Low enough that byte fallback underflows to zero probability whenever a path of regular pieces exists.
_FALLBACK_LOG_WEIGHT = -1e4
_WINDOW_BYTES = 1 << 15


class Vocabulary:
    """A SentencePiece vocabulary as UTF-8 bytes, indexed by a trie that is traversed level by level."""

    def __init__(
        self,
        pieces: Sequence[bytes],
        log_probs: Mapping[int, float],
        byte_ids: Sequence[int],
        prefix: bytes,
    ):
        """Build the trie from the regular pieces in ``log_probs`` and the fallback pieces in ``byte_ids``."""
        self.prefix = prefix
        self.pieces = pa.array(pieces, pa.binary())
        self._log_probs = np.array(
            [log_probs.get(piece_id, np.nan) for piece_id in range(len(pieces))]
        )
        ids = {pieces[piece_id]: piece_id for piece_id in (*byte_ids, *log_probs)}
        self.joinable = np.zeros(1 << 16, bool)
        self.joinable[
            [a << 8 | b for text in ids for a, b in zip(text, text[1:], strict=False)]
        ] = True
        self.levels, parents = [], {b"": 0}
        while texts := sorted(
            {
                text[: len(self.levels) + 1]
                for text in ids
                if len(text) > len(self.levels)
            }
        ):
            edges = pa.array(
                [parents[text[:-1]] << 8 | text[-1] for text in texts], pa.int32()
            )
            self.levels.append(
                (edges, np.array([ids.get(text, -1) for text in texts], np.int32))
            )
            parents = {text: node for node, text in enumerate(texts)}

    @classmethod
    def from_model(cls, model_file: str) -> Vocabulary:
        """Load the vocabulary from a SentencePiece model file.

        Unigram scores are already log-probabilities. BPE scores are only frequency ranks, so they are
        converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("Lossless encoding needs a model with byte fallback.")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in regular_ids])
        if np.all(scores == np.round(scores)):
            zipf = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        texts = {
            i: model.id_to_piece(i).replace("▁", " ").encode() for i in regular_ids
        }
        texts |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        pieces = [texts.get(piece_id, b"") for piece_id in range(len(model))]
        prefix = b"".join(
            pieces[piece_id] for piece_id in model.encode("a")
        ).removesuffix(b"a")
        return cls(
            pieces, dict(zip(regular_ids, scores, strict=True)), byte_ids, prefix
        )

    def log_weights(self, alpha: float) -> np.ndarray:
        """Return log weights indexed by piece ID, with a trailing ``-inf`` for ID -1 (no piece)."""
        weights = np.nan_to_num(
            alpha * self._log_probs, nan=_FALLBACK_LOG_WEIGHT * max(alpha, 1)
        )
        return np.append(weights, -np.inf)

    def match(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Find all pieces that occur in the concatenated strings.

        Entry ``[n - 1, node]`` is the ID of the n-byte piece ending at that node, or -1 if there is none.
        """
        string_ids = np.repeat(np.arange(len(lengths)), lengths)
        stops = sizes_to_offsets(lengths)[1:]
        cursor = np.arange(len(string_ids))
        state = np.zeros(len(string_ids), np.int32)
        matches = []
        for edges, piece_ids in self.levels:
            if not len(cursor):
                break
            state = (
                pc.index_in(state << 8 | data[cursor], value_set=edges)
                .fill_null(-1)
                .to_numpy()
            )
            cursor = cursor[state >= 0]
            state = state[state >= 0]
            matches.append(np.full(len(string_ids) + len(stops), -1, np.int32))
            matches[-1][cursor + string_ids[cursor] + 1] = piece_ids[state]
            has_next = cursor + 1 < stops[string_ids[cursor]]
            cursor = cursor[has_next] + 1
            state = state[has_next]
        return np.stack(matches)


class Lattice:
    """Segmentation lattice for a batch of byte strings, with a node at every byte boundary, including both ends.

    Operations are vectorised across strings, so the longest string determines the number of steps.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.Array, alpha: float):
        self._lengths = get_value_sizes(strings)
        self._origins = sizes_to_offsets(self._lengths + 1)[:-1]
        self._pieces = vocabulary.match(
            np.frombuffer(strings.buffers()[2], np.uint8), self._lengths
        )
        self._cumulative = self._filter_forward(vocabulary.log_weights(alpha))

    def sample(
        self, string_ids: np.ndarray, counters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Sample a path for each entry of ``string_ids``, last piece first.

        Yields arrays of (entry index, byte offset, piece ID). Each piece is chosen by hashing the sum
        of the entry's RNG counter and the piece's end offset.
        """
        entries = np.arange(len(string_ids))
        ends = self._lengths[string_ids]
        start_nodes = self._origins[string_ids]
        while len(entries):
            nodes = start_nodes + ends
            choice = _sample_from_cdf(
                self._cumulative.take(nodes, axis=0), counters[entries] + ends
            )
            ends = ends - choice - 1
            yield entries, ends, self._pieces[choice, nodes]
            active = np.flatnonzero(ends)
            entries = entries[active]
            ends = ends[active]
            start_nodes = start_nodes[active]

    def _filter_forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Run the forward pass and return each node's CDF over piece lengths.

        Entry ``[node, n - 1]`` is the probability that a path to the node ends in a piece of at most n bytes.
        """
        max_piece_size, num_nodes = self._pieces.shape
        log_totals = np.zeros(num_nodes)
        cdf = np.ones((num_nodes, max_piece_size), np.float32)
        start_nodes = self._origins
        lengths = self._lengths
        sizes = np.arange(1, max_piece_size + 1)[:, None]
        for offset in range(1, self._lengths.max() + 1):
            start_nodes = start_nodes[lengths >= offset]
            lengths = lengths[lengths >= offset]
            nodes = start_nodes + offset
            scores = (
                log_totals[nodes - sizes[:offset]]
                + log_weights[self._pieces[:offset].take(nodes, axis=1)]
            )
            log_totals[nodes], cdf[nodes, :offset] = _normalize_log_weights(scores)
        return cdf


def sample_long_string(
    vocabulary: Vocabulary,
    data: np.ndarray,
    alpha: float,
    counter: int,
    window: int = _WINDOW_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and piece IDs of the path that :class:`Lattice` would sample for one string.

    A node's backpointer depends only on the preceding bytes, so it is sampled for every node during
    the forward pass. Only ``window`` bytes of the lattice are held in memory at a time.
    """
    log_weights = vocabulary.log_weights(alpha)
    prev_totals = np.zeros(1)
    last_size, last_piece = np.zeros((2, len(data) + 1), np.int32)
    for start in range(0, len(data), window):
        overlap = len(prev_totals)
        text = data[start + 1 - overlap : start + window]
        pieces = vocabulary.match(text, np.array([len(text)]))[:, overlap:]
        weights = log_weights[pieces]
        nodes = np.arange(pieces.shape[1])
        log_totals = _extend_forward_scores(prev_totals, weights)
        _, cdf = _normalize_log_weights(
            log_totals[overlap + nodes - np.arange(1, len(pieces) + 1)[:, None]]
            + weights
        )
        ends = start + 1 + nodes
        choice = _sample_from_cdf(cdf, counter + ends)
        last_size[ends], last_piece[ends] = choice + 1, pieces[choice, nodes]
        prev_totals = log_totals[-len(vocabulary.levels) :] - log_totals[-1]

    on_path = bytearray(len(data) + 1)
    steps = memoryview(last_size)
    end = len(data)
    while end:
        on_path[end] = True
        end -= steps[end]
    ends = np.flatnonzero(on_path)
    return ends - last_size[ends], last_piece[ends]


def _extend_forward_scores(prev_totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Extend the forward log scores ``prev_totals`` to the next nodes, given their pieces' log ``weights``."""
    nodes, rows = np.nonzero(np.isfinite(weights.T))
    ends = len(prev_totals) + nodes
    totals = prev_totals.tolist() + [-inf] * weights.shape[1]
    edges = (
        column.tolist() for column in (ends - rows - 1, ends, weights[rows, nodes])
    )
    for start, end, weight in zip(*edges, strict=True):
        old, new = totals[end], totals[start] + weight
        totals[end] = (
            old + log1p(exp(new - old)) if old > new else new + log1p(exp(old - new))
        )
    return np.array(totals)


def _normalize_log_weights(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's log-sum-exp and CDF, given log weights indexed by last piece and node."""
    max_scores = scores.max(axis=0)
    sums = np.cumsum(np.exp(scores - max_scores, dtype=np.float32), axis=0)
    return max_scores + np.log(sums[-1]), (sums / sums[-1]).T


def _sample_from_cdf(cdf: np.ndarray, counters: np.ndarray) -> np.ndarray:
    uniform = (mix64(counters.view(np.uint64) * GOLDEN_GAMMA) >> 40).astype(
        np.float32
    ) / (1 << 24)
    return (cdf > uniform[:, None]).argmax(axis=1)
