"""SentencePiece encoding as a best-path (Viterbi) search over a max-plus lattice.

Arcs are the vocabulary pieces that occur in the text. In a unigram model, an arc's weight is its log probability. In
a BPE model, the weight is 0 if applying the merges to the piece and its predecessor would leave both unchanged, and
minus infinity otherwise. Exactly one path consists entirely of such compatible pairs, and it is the BPE encoding
(Berglund and van der Merwe, 2023).

Every path passes through each character boundary that no piece spans. The text is split at these points into
independent segments, which are deduplicated and solved in one vectorized pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelrank.llm.batches import build_list_array, offsets

_NUM_CODE_POINTS = 0x110000
_UNKNOWN_CHAR_CODE = 0xFFFF
_BIGRAM_HASH_BITS = 20
_CACHE_BITS = 20
_UNKNOWN_PENALTY = 10.0


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _IntHashTable:
    """A map from non-negative integers to numbers that looks up many keys at once."""

    def __init__(self, entries: Mapping[int, float], default: float) -> None:
        keys = sorted(entries)
        self._keys = np.array([*keys, np.iinfo(np.int64).max])
        self._values = np.array([*(entries[key] for key in keys), default])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


class _MergeRule:
    """Checks whether two pieces can be adjacent in a BPE encoding.

    Stores the merge sequence that builds each piece from its characters: the first part, last part and next merge
    score after every step. Two pieces are compatible if no merge across their boundary ever takes priority.
    """

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, max_piece_length: int
    ) -> None:
        self._size = len(scores)
        self._first, self._last = np.full(
            (2, self._size, max_piece_length), self._size - 1, np.int32
        )
        self._next = np.full((self._size, max_piece_length), -np.inf, np.float32)
        self.reachable = {}
        merges = {}
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self._size + ids[piece[split:]]] = (
                        piece_scores[piece]
                    )
            parts = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step] = ids.get(parts[0], self._size - 1)
                self._last[piece_id, step] = ids.get(parts[-1], self._size - 1)
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._next[piece_id, step], merge_idx = best_score, merge_scores.index(
                    best_score
                )
                parts[merge_idx : merge_idx + 2] = [
                    parts[merge_idx] + parts[merge_idx + 1]
                ]
            if len(parts) == 1:
                self.reachable[piece] = piece_id
        self._merges = _IntHashTable(merges, -np.inf)

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(1 << _CACHE_BITS, -1), np.zeros(1 << _CACHE_BITS, bool)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys, (cache_keys, cache_values) = (
            left.astype(np.int64) * self._size + right,
            self._memo,
        )
        slots = pair_keys * 0x9E3779B1 >> 12 & (1 << _CACHE_BITS) - 1
        allowed = cache_values[slots]
        misses = np.flatnonzero(cache_keys[slots] != pair_keys)
        if len(misses):
            allowed[misses] = self._stay_apart(left[misses], right[misses])
            cache_keys[slots[misses]], cache_values[slots[misses]] = (
                pair_keys[misses],
                allowed[misses],
            )
        return allowed

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that never merge across their boundary.

        Replays the merges of both pieces in score order, breaking ties by the leftmost merge.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        i, j = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_ids = left[pending]
            right_ids = right[pending]
            left_score = self._next[left_ids, i]
            right_score = self._next[right_ids, j]
            cross_score = self._merges[
                self._last[left_ids, i].astype(np.int64) * self._size
                + self._first[right_ids, j]
            ]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            compatible[pending[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            pending = pending[active]
            i = (i + left_first)[active]
            j = (j + ~left_first)[active]
        return compatible


class Lattice:
    """Best-path tokenizer. `ids` maps each piece that can match text to its id, and `scores` has an entry per id."""

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], is_bpe: bool
    ) -> None:
        self.longest = max(map(len, ids))
        self._unknown = len(scores)
        self._weights = np.append(
            np.float32(scores), min(scores[i] for i in ids.values()) - _UNKNOWN_PENALTY
        )
        self._rule = _MergeRule(ids, self._weights, self.longest) if is_bpe else None
        if self._rule:
            ids, self._weights = self._rule.reachable, np.zeros(len(self._weights))

        nodes, edges = {"": 0}, {}
        for piece in ids:
            for end in range(1, len(piece) + 1):
                node = nodes.setdefault(piece[:end], len(nodes))
                edges[
                    nodes[piece[: end - 1]] * _NUM_CODE_POINTS + ord(piece[end - 1])
                ] = node
        self._trie = _IntHashTable(edges, -1)
        self._piece_at = np.array([ids.get(prefix, -1) for prefix in nodes], np.int32)
        bigrams = to_code_points(
            "".join(prefix[-2:] for prefix in nodes if len(prefix) > 1)
        )
        self._spanned = np.zeros(1 << _BIGRAM_HASH_BITS, bool)
        self._spanned[_hash_bigrams(bigrams)[::2]] = True

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all texts and their offsets.

        A character that no piece covers is encoded as the bitwise complement of its code point.
        """
        text, bounds = to_code_points("".join(texts)), offsets(
            [len(text) for text in texts]
        )
        is_split_point = self._free_gaps(text)
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        buffers = [None, pa.py_buffer(split_points * text.itemsize), pa.py_buffer(text)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        ).dictionary_encode()
        _, segment_offsets, data = segments.dictionary.buffers()
        segment_offsets = (
            np.frombuffer(segment_offsets, np.int64, len(segments.dictionary) + 1)
            // text.itemsize
        )
        paths = self._best_paths(
            np.frombuffer(data or b"", np.uint32, segment_offsets[-1]), segment_offsets
        ).take(segments.indices)
        return (
            paths.values.to_numpy(),
            paths.offsets.to_numpy()[np.searchsorted(split_points, bounds)],
        )

    def transfer(
        self, left_context: str, chunk: str, right_context: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's transfer matrix and how far each exit state's piece extends into `right_context`.

        The state at a boundary is the piece covering the preceding character. Each matrix element is the weight of
        the best path from an entry state to an exit state, up to an additive constant. The chunk must be at least
        twice as long as the longest piece, and each context as long as that piece unless the text ends there.
        """
        text, margin = to_code_points(chunk), self.longest
        split_points = margin + np.flatnonzero(self._free_gaps(text)[margin:-margin])
        if len(split_points):
            # The text between two split points adds the same constant to every element, so it can be skipped.
            text = np.concatenate(
                [
                    text[: split_points[0]],
                    np.uint32([_UNKNOWN_CHAR_CODE]),
                    text[split_points[-1] :],
                ]
            )
        start = len(left_context)
        end = len(left_context) + len(text)
        arcs = self._arcs(
            np.concatenate(
                [to_code_points(left_context), text, to_code_points(right_context)]
            )
        )
        initial_state = np.array([self._unknown]), np.array([0]), np.array([0])
        entry_pieces, _, entry_ends = (
            self._states(arcs, start) if left_context else initial_state
        )
        exit_pieces, exit_starts, exit_ends = self._states(arcs, end)
        best_weights, last_pieces, base_offsets = self._forward(
            arcs, entry_ends, end - entry_ends, entry_pieces
        )
        cells = ((base_offsets - entry_ends)[:, None] + exit_starts).ravel()
        weights = self._extended(
            best_weights[cells],
            last_pieces[cells],
            np.tile(exit_pieces, len(entry_pieces)),
        )
        return weights.reshape(len(entry_pieces), -1), exit_ends - end

    def _free_gaps(self, text: np.ndarray) -> np.ndarray:
        """Return a mask over all character boundaries, including both ends, that is true only if no piece spans one."""
        is_split_point = np.ones(len(text) + 1, bool)
        is_split_point[1:-1] = ~self._spanned[_hash_bigrams(text)]
        return is_split_point

    def _arcs(self, text: np.ndarray) -> np.ndarray:
        """Return a matrix where [end, length - 1] is the id of the piece with that end and length, or -1 if none."""
        arcs = np.full((len(text) + 1, self.longest), -1, np.int32)
        ends = np.arange(1, len(text) + 1)
        nodes = np.zeros(len(text), np.int64)
        for length_idx in range(self.longest):
            nodes = self._trie[nodes * _NUM_CODE_POINTS + text[ends - 1]]
            ends, nodes = ends[nodes >= 0], nodes[nodes >= 0]
            arcs[ends, length_idx] = self._piece_at[nodes]
            ends, nodes = ends[ends < len(text)] + 1, nodes[ends < len(text)]
        arcs[1:, 0][arcs[1:, 0] < 0] = self._unknown
        return arcs

    def _states(
        self, arcs: np.ndarray, boundary: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, starts and ends of the pieces that cover the character before `boundary`."""
        end_offsets, length_idx = np.nonzero(
            np.triu(arcs[boundary : boundary + self.longest] >= 0)
        )
        return (
            arcs[boundary + end_offsets, length_idx],
            boundary + end_offsets - length_idx - 1,
            boundary + end_offsets,
        )

    def _extended(
        self, weights: np.ndarray, last_pieces: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return the path weights after appending `pieces` to paths that end in `last_pieces`."""
        weights = weights + self._weights[pieces]
        return (
            np.where(self._rule.allows(last_pieces, pieces), weights, -np.inf)
            if self._rule
            else weights
        )

    def _forward(
        self,
        arcs: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        entry_pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass over all segments.

        Returns the best weight and last piece for every segment prefix, and each segment's offset into those arrays.
        """
        base_offsets = offsets(lengths + 1)
        best_weights = np.full(base_offsets[-1], -np.inf)
        last_pieces = np.full(base_offsets[-1], self._unknown, np.int32)
        base_offsets = base_offsets[:-1]
        active = np.arange(len(starts))
        best_weights[base_offsets], last_pieces[base_offsets] = 0, entry_pieces
        for prefix_length in range(1, lengths.max(initial=0) + 1):
            active = active[lengths[active] >= prefix_length]
            incoming_arcs = arcs[starts[active] + prefix_length, :prefix_length]
            rows, length_idx = np.nonzero(incoming_arcs >= 0)
            pieces = incoming_arcs[rows, length_idx]
            cells = base_offsets[active][rows] + prefix_length
            weights = self._extended(
                best_weights[cells - length_idx - 1],
                last_pieces[cells - length_idx - 1],
                pieces,
            )
            np.maximum.at(best_weights, cells, weights)
            is_best = weights == best_weights[cells]
            last_pieces[cells[is_best]] = pieces[is_best]
        return best_weights, last_pieces, base_offsets

    def _best_paths(self, text: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Return the best path for each segment between `bounds`, by backtracking from the segment's end."""
        arcs = self._arcs(text)
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        _, last_pieces, base_offsets = self._forward(
            arcs, starts, lengths, np.full(len(starts), self._unknown)
        )
        piece_by_end = np.full(len(text) + 1, -1, np.int32)
        active = np.arange(len(starts))
        remaining = lengths
        while len(active):
            ends = starts[active] + remaining
            piece_by_end[ends] = last_pieces[base_offsets[active] + remaining]
            remaining = (
                remaining - 1 - (arcs[ends] == piece_by_end[ends, None]).argmax(axis=1)
            )
            active = active[remaining > 0]
            remaining = remaining[remaining > 0]
        ends = np.flatnonzero(piece_by_end >= 0)
        pieces = np.where(
            piece_by_end[ends] == self._unknown,
            ~text[ends - 1].astype(np.int32),
            piece_by_end[ends],
        )
        return build_list_array(
            pieces, np.diff(np.searchsorted(ends, bounds, side="right"))
        )


def _hash_bigrams(text: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters."""
    return (text[:-1] * np.uint32(0x01000193) + text[1:]) * np.uint32(0x9E3779B1) >> (
        32 - _BIGRAM_HASH_BITS
    )


def find_best_path_states(transfer_matrices: list[np.ndarray]) -> list[int]:
    """Return each chunk's exit state on the best path through all chunks.

    Max-plus matrix multiplication is associative, so adjacent matrices are multiplied pairwise, the half-size problem
    is solved recursively, and the intermediate state of each pair is recovered from its two factors.
    """
    if len(transfer_matrices) == 1:
        return [int(transfer_matrices[0][0].argmax())]
    pairs = list(zip(transfer_matrices[::2], transfer_matrices[1::2]))
    products = [(first[:, :, None] + second).max(axis=1) for first, second in pairs]
    outer_states = find_best_path_states(products + transfer_matrices[2 * len(pairs) :])
    states = []
    for (first, second), start, end in zip(pairs, [0, *outer_states], outer_states):
        states += [int((first[start] + second[:, end]).argmax()), end]
    return states + outer_states[len(pairs) :]
