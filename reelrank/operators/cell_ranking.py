"""Task-level ranking for `retrieval`, run on one cell: a block of users and a shard of movies.

Users and movies are sorted by id, and users are ranked in small batches. `cell_scoring` selects the candidate
pairs to sort and defines the flat indices that identify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.scores import SCORE_SCALE
from reelrank.operators.arrays import divided, to_matrix, to_nullable_array
from reelrank.operators.cell_scoring import (
    ClusteredScorer,
    DenseScorer,
    SparseEntries,
    InvertedIndexScorer,
    ScoredPairs,
    SharedVectorScorer,
)

_PAIRS_PER_BATCH = 500_000
# Unpacked vectors use far more memory than their Arrow rows, so large user blocks are unpacked in batches.
_USERS_PER_BATCH = 3_000


class CandidateSource(NamedTuple):
    """A candidate generator that scores by the dot product in `space`, optionally times the movie feature `boost`.

    Movies missing that feature are excluded. If `reach` is set, only each user's top `reach` movies, seen or not,
    are considered. Scores are compared to nine decimals if `rounded`, and at full precision otherwise.
    """

    name: str
    space: str
    boost: str | None = None
    reach: int | None = None
    rounded: bool = True

    @property
    def score(self) -> str:
        return f"{self.name}_candidate_score"

    @property
    def rank(self) -> str:
        return f"{self.name}_candidate_rank"


class RankingRequest(NamedTuple):
    """Ranking parameters common to all cells. `spaces` maps each `VectorSpace` name to its `shared` and `probe`."""

    spaces: Mapping[str, tuple[bool, float | None]]
    sources: Sequence[CandidateSource]
    k: int
    schema: pa.Schema
    is_whole_catalog: bool


class _CellSide:
    """The user or movie side of a cell. Each row populates only a subset of the columns."""

    def __init__(self, rows: pa.Table, key: str) -> None:
        self.rows = rows.sort_by(key)
        # Exclude users whose only data is their seen movies.
        self.ids = np.unique(np.delete(self.rows[key].to_numpy(), self._filled("seen")))
        self._positions = _find_indices(self.rows[key], pa.array(self.ids))

    def _filled(self, name: str) -> np.ndarray:
        if name not in self.rows.column_names or not len(self.rows):
            return np.zeros(0, np.intp)
        values = self.rows[name].combine_chunks()
        return np.flatnonzero(
            np.diff(values.offsets)
            if pa.types.is_nested(values.type)
            else values.is_valid()
        )

    def column(self, name: str) -> tuple[np.ndarray, pa.Array]:
        """Return the positions of the ids that have a value in the column, and those values."""
        populated_rows = self._filled(name)
        return self._positions[populated_rows], self.rows[name].combine_chunks().take(
            populated_rows
        )

    def entries(self, name: str) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Explode a map column into positions, keys and values with `_explode_maps`."""
        return _explode_maps(*self.column(name))

    def dense(self, name: str) -> np.ndarray:
        """Return a numeric or array column as a dense array with one entry or row per id, NaN where missing."""
        positions, values = self.column(name)
        values = (
            to_matrix(values) if pa.types.is_list(values.type) else values.to_numpy()
        )
        result = np.full((len(self.ids), *values.shape[1:]), np.nan)
        result[positions] = values
        return result


def rank_cell(
    user_rows: pa.Table, movie_rows: pa.Table, request: RankingRequest
) -> pa.Table:
    """Return the cell's candidate pairs and labelled pairs, with the requested columns."""
    movies = _CellSide(movie_rows, "movie_id")
    batches = []
    batch_ids = (
        np.unique(user_rows["user_id"].to_numpy(), return_inverse=True)[1]
        // _USERS_PER_BATCH
    )
    for batch_id in np.unique(batch_ids):
        batches += _rank_users(
            _CellSide(user_rows.filter(batch_ids == batch_id), "user_id"),
            movies,
            request,
        )
    return pa.Table.from_batches(batches) if batches else request.schema.empty_table()


def _rank_users(
    users: _CellSide, movies: _CellSide, request: RankingRequest
) -> Iterator[pa.RecordBatch]:
    num_movies = len(movies.ids)
    if not len(users.ids) or not num_movies:
        return
    scorers = {
        space: _build_scorer(users, movies, space, *options)
        for space, options in request.spaces.items()
    }
    boosts = {
        source.boost: (
            movies.dense(source.boost) if source.boost else np.ones(num_movies)
        )
        for source in request.sources
    }
    feature_names = set(request.schema.names) - {
        *request.spaces,
        "user_id",
        "movie_id",
        "label",
    }
    user_features = {
        name: users.dense(name) for name in feature_names & {*users.rows.column_names}
    } | {"user_id": users.ids}
    movie_features = {
        name: movies.dense(name) for name in feature_names & {*movies.rows.column_names}
    } | {"movie_id": movies.ids}
    lookup_seen = _make_pair_lookup(users, movies, "seen")
    lookup_labels = _make_pair_lookup(users, movies, "label")

    def rank_rows(rows: slice) -> dict[str, np.ndarray]:
        for scorer in scorers.values():
            scorer.turn_to(rows)
        (seen, _), (labelled, labels), top_k_lists = (
            lookup_seen(rows),
            lookup_labels(rows),
            [],
        )
        for source in request.sources:
            candidates = scorers[source.space].contenders(
                source.boost, boosts[source.boost], seen, request.k
            )
            top_k_lists.append(
                _select_top_k(candidates, num_movies, seen, source, request)
            )
        flat_indices, output_positions = _union_with_indices(
            [labelled, *(indices for indices, _, _ in top_k_lists)]
        )
        user_idx, movie_idx = divided(flat_indices, num_movies)
        columns = {"label": _scatter(labels, output_positions[0], len(flat_indices), 0)}
        for source, positions, (_, scores, ranks) in zip(
            request.sources, output_positions[1:], top_k_lists
        ):
            columns[source.score] = _scatter(
                scores, positions, len(flat_indices), np.nan
            )
            columns[source.rank] = _scatter(ranks, positions, len(flat_indices), np.nan)
        columns |= {
            space: scorers[space].products(flat_indices)
            for space in scorers.keys() & request.schema.names
        }
        columns |= {
            name: values[rows][user_idx] for name, values in user_features.items()
        }
        return columns | {
            name: values[movie_idx] for name, values in movie_features.items()
        }

    batch_size = max(1, _PAIRS_PER_BATCH // num_movies)
    for start in range(0, len(users.ids), batch_size):
        columns = rank_rows(slice(start, min(start + batch_size, len(users.ids))))
        arrays = [
            to_nullable_array(columns[field.name], field.type)
            for field in request.schema
        ]
        yield pa.record_batch(arrays, schema=request.schema)


def _select_top_k(
    candidates: ScoredPairs,
    num_movies: int,
    seen: np.ndarray,
    source: CandidateSource,
    request: RankingRequest,
) -> tuple[np.ndarray, ...]:
    """Return the flat indices, scores and ranks of each row's top-k unseen movies.

    If the catalog is sharded and `reach` is set, seen movies are also returned, with rank 0, so that they count
    toward `reach` across shards.
    """
    flat_indices, scores = candidates
    order = _argsort_candidates(
        flat_indices,
        np.rint(scores * SCORE_SCALE) if source.rounded else scores,
        num_movies,
        source.rounded,
    )
    flat_indices = flat_indices[order]
    scores = scores[order]
    row = flat_indices // num_movies
    is_unseen = np.isin(flat_indices, seen, invert=True, kind="table")
    row_start = np.searchsorted(row, np.arange(row.max(initial=0) + 1))[row]
    unseen_before = np.cumsum(is_unseen) - is_unseen
    ranks = unseen_before - unseen_before[row_start] + 1
    keep_mask = ranks <= request.k
    if source.reach:
        keep_mask &= np.arange(len(flat_indices)) - row_start < source.reach
    if request.is_whole_catalog or not source.reach:
        keep_mask &= is_unseen
    return flat_indices[keep_mask], scores[keep_mask], (ranks * is_unseen)[keep_mask]


def _argsort_candidates(
    flat_indices: np.ndarray, scores: np.ndarray, num_movies: int, are_whole: bool
) -> np.ndarray:
    """Argsort by row, descending score and movie, packing the three into one integer key when they fit."""
    row = flat_indices // num_movies
    if (
        are_whole
        and len(flat_indices)
        and np.abs(scores).max()
        < min(2**52, 2**61 // (int(flat_indices.max()) + num_movies))
    ):
        score_gaps = (scores.max() - scores).astype(np.int64)
        return np.argsort(
            (row * score_gaps.max() + score_gaps) * num_movies + flat_indices
        )
    return np.lexsort((flat_indices, -scores, row))


def _union_with_indices(
    arrays: list[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted union of the arrays and, for each array, the indices of its values in that union."""
    distinct, inverse = np.unique(np.concatenate(arrays), return_inverse=True)
    return distinct, np.split(inverse, np.cumsum([len(values) for values in arrays]))


def _scatter(
    values: np.ndarray, indices: np.ndarray, length: int, fill_value: float
) -> np.ndarray:
    result = np.full(length, fill_value)
    result[indices] = values
    return result


def _find_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    """Return the index of each value in the distinct `value_set`, or -1 if it is absent."""
    return np.asarray(pc.index_in(values, value_set).fill_null(-1), dtype=np.int64)


def _explode_maps(
    positions: np.ndarray, values: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Explode maps into parallel arrays of positions, keys and values. List elements become keys with value 1."""
    entry_positions = np.repeat(positions, np.diff(values.offsets))
    if pa.types.is_map(values.type):
        return entry_positions, values.keys, values.items.to_numpy()
    return entry_positions, values.flatten(), np.ones(len(entry_positions))


def _make_pair_lookup(
    users: _CellSide, movies: _CellSide, name: str
) -> Callable[[slice], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns the flat indices and values of the column's pairs for a slice of user rows.

    Exploded pairs use far more memory than their lists, so only the requested rows are exploded.
    """
    if name not in users.rows.column_names:
        return lambda rows: (np.zeros(0, np.int64), np.zeros(0))
    (positions, movie_lists), movie_ids = users.column(name), pa.array(movies.ids)
    included_rows = np.flatnonzero(positions >= 0)
    positions = positions[included_rows]

    def lookup_pairs(rows: slice) -> tuple[np.ndarray, np.ndarray]:
        list_slice = slice(*np.searchsorted(positions, [rows.start, rows.stop]))
        user_idx, pair_movie_ids, values = _explode_maps(
            positions[list_slice] - rows.start,
            movie_lists.take(included_rows[list_slice]),
        )
        return (
            user_idx * len(movie_ids) + _find_indices(pair_movie_ids, movie_ids),
            values,
        )

    return lookup_pairs


def _build_scorer(
    users: _CellSide, movies: _CellSide, space: str, shared: bool, probe: float | None
) -> DenseScorer | ClusteredScorer | InvertedIndexScorer | SharedVectorScorer:
    if pa.types.is_map(users.rows[space].type):
        sides = users.entries(space), movies.entries(space)
        vocabulary = pc.unique(sides[1][1])
        encoded = (
            SparseEntries(positions, _find_indices(keys, vocabulary), weights)
            for positions, keys, weights in sides
        )
        in_vocabulary = (
            SparseEntries(*(values[entries.term >= 0] for values in entries))
            for entries in encoded
        )
        return (SharedVectorScorer if shared else InvertedIndexScorer)(
            *in_vocabulary, len(movies.ids)
        )
    if not all(len(side.column(space)[0]) for side in (users, movies)):
        return DenseScorer(
            np.full((len(users.ids), 1), np.nan), np.ones((len(movies.ids), 1))
        )
    vectors = users.dense(space), movies.dense(space)
    return DenseScorer(*vectors) if probe is None else ClusteredScorer(*vectors, probe)
