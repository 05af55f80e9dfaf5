"""Scorers that match a batch of a cell's users against its movies, evaluating as few pairs as possible.

A pair's flat index is `row * width + column`: the user's row in the batch, the number of movies and the movie's
column. Call `turn_to` to select the batch. `contenders` then returns the flat indices and scores of a candidate set
that includes each row's top-k unseen movies and all seen movies ranked above them. `products` returns the dot
products at any flat indices, with NaN for pairs that have no score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from reelrank.functions.scores import SCORE_SCALE
from reelrank.operators.arrays import divided, spans

_TIE_TOLERANCE = 2 / SCORE_SCALE
_KMEANS_ITERATIONS = 4
_MOVIES_PER_BATCH = 4096
_MISSING_SCORE = -1e300

ScoredPairs = tuple[np.ndarray, np.ndarray]


class SparseEntries(NamedTuple):
    """Sparse vectors in COO format, sorted by row index (`owner`), with a `term` index and a positive `weight`."""

    owner: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class DenseScorer:
    """Scores dense factors exactly by matrix multiplication. A missing vector is all NaN."""

    def __init__(self, users: np.ndarray, movies: np.ndarray) -> None:
        self._users, self._movies = users, movies

    def turn_to(self, rows: slice) -> None:
        self._products = self._users[rows] @ self._movies.T

    def contenders(
        self, boost: str | None, boosts: np.ndarray, seen: np.ndarray, k: int
    ) -> ScoredPairs:
        scores = self._products * boosts if boost else self._products
        neg_scores = np.negative(scores)
        kth = min(k, scores.shape[1]) - 1
        neg_scores.put(seen, np.nan)
        neg_scores.partition(kth)
        flat_indices = np.flatnonzero(
            scores >= -(np.fmin(neg_scores[:, kth, None], np.inf) + _TIE_TOLERANCE)
        )
        return flat_indices, 0 + scores.take(flat_indices)

    def products(self, flat_indices: np.ndarray) -> np.ndarray:
        return self._products.take(flat_indices)


class ClusteredScorer:
    """Scores dense factors approximately by clustering movies with k-means and probing only promising clusters.

    The clusters with the highest centroid scores give an initial k-th best score. Any other cluster is probed if
    its centroid score is within `num_stddevs` standard deviations of that threshold. The standard deviation is
    estimated from the cluster's spread and the within-cluster variance along the user's vector.
    """

    def __init__(
        self, users: np.ndarray, movies: np.ndarray, num_stddevs: float
    ) -> None:
        self._users = users
        self._movies = movies
        self._spreads = num_stddevs
        valid_indices = np.flatnonzero(~np.isnan(movies[:, 0]))
        points = movies[valid_indices]
        centroids = points[:: math.isqrt(len(points)) // 4 + 1]
        for _ in range(_KMEANS_ITERATIONS):
            batches = np.array_split(
                points, range(_MOVIES_PER_BATCH, len(points), _MOVIES_PER_BATCH)
            )
            assignments = np.concatenate(
                [
                    (batch @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(
                        axis=1
                    )
                    for batch in batches
                ]
            )
            order = np.argsort(assignments, kind="stable")
            self._groups = _MovieGroups(valid_indices[order], assignments[order])
            centroids = self._groups.means(movies)
        residuals = movies[self._groups.members] - np.repeat(
            centroids, np.diff(self._groups.bounds), axis=0
        )
        self._centroids = centroids
        self._shape = residuals.T @ residuals / ((residuals**2).sum() or 1)
        self._variances = np.maximum(
            self._groups.means(movies**2) - centroids**2, 0
        ).sum(axis=1)

    def turn_to(self, rows: slice) -> None:
        self._rows = self._users[rows]

    def contenders(
        self, boost: str | None, boosts: np.ndarray, seen: np.ndarray, k: int
    ) -> ScoredPairs:
        width = len(self._movies)
        centroid_scores = self._rows @ self._centroids.T
        min_counts = k + np.bincount(seen // width, minlength=len(centroid_scores))
        is_initial_probe = centroid_scores >= self._groups.level_holding(
            centroid_scores, min_counts
        )
        initial_indices = self._groups.places(is_initial_probe, width)
        scores = self.products(initial_indices)
        bounds = np.searchsorted(
            initial_indices // width, np.arange(len(centroid_scores) + 1)
        )
        sorted_scores = np.append(
            scores[np.lexsort((-scores, initial_indices // width))], np.nan
        )
        threshold = sorted_scores[
            np.minimum(bounds[:-1] + min_counts, bounds[1:]) - 1, None
        ]
        projected_variance = np.abs(
            (self._rows @ self._shape * self._rows).sum(axis=1, keepdims=True)
        )
        optimistic_scores = centroid_scores + self._spreads * np.sqrt(
            projected_variance * self._variances
        )
        extra_indices = self._groups.places(
            (optimistic_scores > threshold) & ~is_initial_probe, width
        )
        flat_indices = np.append(initial_indices, extra_indices)
        scores = np.append(scores, self.products(extra_indices))
        keep_mask = scores >= threshold[flat_indices // width, 0]
        return (
            flat_indices[keep_mask],
            scores[keep_mask] * boosts[flat_indices[keep_mask] % width],
        )

    def products(self, flat_indices: np.ndarray) -> np.ndarray:
        row, movie_idx = np.divmod(flat_indices, len(self._movies))
        return np.einsum("ij,ij->i", self._rows[row], self._movies[movie_idx])


class InvertedIndexScorer:
    """Scores sparse vectors with an inverted index from term to movies, visiting only pairs that share a term."""

    def __init__(self, users: SparseEntries, movies: SparseEntries, width: int) -> None:
        order = np.argsort(movies.term * width + movies.owner)
        self._users, self._width = users, width
        self._movie = movies.owner[order]
        self._weight = np.append(movies.weight[order], 0)
        self._keys = np.append(
            movies.term[order] * width + self._movie, np.iinfo(np.int64).max
        )

    def turn_to(self, rows: slice) -> None:
        entry_slice = slice(
            *np.searchsorted(self._users.owner, [rows.start, rows.stop])
        )
        self._rows = SparseEntries(
            self._users.owner[entry_slice] - rows.start,
            self._users.term[entry_slice],
            self._users.weight[entry_slice],
        )

    def summands(self) -> ScoredPairs:
        """Return the flat index and weight product for every term that a pair shares."""
        row, term, weight = self._rows
        entry_idx, posting_idx = spans(
            *np.searchsorted(self._keys, [term * self._width, (term + 1) * self._width])
        )
        return (row * self._width)[entry_idx] + self._movie[posting_idx], weight[
            entry_idx
        ] * self._weight[posting_idx]

    def contenders(
        self, boost: str | None, boosts: np.ndarray, seen: np.ndarray, k: int
    ) -> ScoredPairs:
        flat_indices, products = self.summands()
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        scores = np.bincount(inverse, products) * boosts[flat_indices % self._width]
        return flat_indices[~np.isnan(scores)], scores[~np.isnan(scores)]

    def products(self, flat_indices: np.ndarray) -> np.ndarray:
        row, movie_idx = np.divmod(flat_indices, self._width)
        pair_idx, entry_idx = spans(*np.searchsorted(self._rows.owner, [row, row + 1]))
        keys = self._rows.term[entry_idx] * self._width + movie_idx[pair_idx]
        posting_idx = np.searchsorted(self._keys, keys)
        sums = np.bincount(
            pair_idx,
            self._rows.weight[entry_idx]
            * self._weight[posting_idx]
            * (self._keys[posting_idx] == keys),
            len(row),
        )
        return np.where(sums > 0, sums, np.nan)


class SharedVectorScorer:
    """Scores sparse vectors shared by many movies, such as genre sets, evaluating each distinct vector once.

    Movies with the same vector are sorted by boost and split into runs of increasing length. A run's scores are
    bounded by those of its first and last movie, so runs that cannot reach a row's top k are pruned without being
    scanned. Boosts must be non-negative.
    """

    def __init__(self, users: SparseEntries, movies: SparseEntries, width: int) -> None:
        entries = list(zip(movies.term.tolist(), movies.weight.tolist()))
        vector_ids = {}
        bounds = np.searchsorted(movies.owner, np.arange(width + 1)).tolist()
        vectors = (tuple(entries[start:end]) for start, end in zip(bounds, bounds[1:]))
        self._vector = np.array(
            [vector_ids.setdefault(vector, len(vector_ids)) for vector in vectors]
        )
        is_first = np.isin(movies.owner, np.unique(self._vector, return_index=True)[1])
        distinct = SparseEntries(
            self._vector[movies.owner[is_first]],
            movies.term[is_first],
            movies.weight[is_first],
        )
        self._postings = InvertedIndexScorer(users, distinct, len(vector_ids))
        self._count = len(vector_ids)
        self._runs = {}

    def turn_to(self, rows: slice) -> None:
        self._postings.turn_to(rows)
        sums = np.bincount(
            *self._postings.summands(), (rows.stop - rows.start) * self._count
        ).reshape(-1, self._count)
        self._products = np.where(sums > 0, sums, np.nan)

    def contenders(
        self, boost: str | None, boosts: np.ndarray, seen: np.ndarray, k: int
    ) -> ScoredPairs:
        if boost not in self._runs:
            self._runs[boost] = self._runs_by(boosts)
        runs, width = self._runs[boost], len(self._vector)
        first_movies = runs.members[runs.bounds[:-1]]
        last_movies = runs.members[runs.bounds[1:] - 1]
        products = self._products.take(self._vector[first_movies], axis=1)
        min_counts = k + np.bincount(seen // width, minlength=len(products))
        threshold = runs.level_holding(products * boosts[last_movies], min_counts)
        flat_indices = runs.places(
            products * boosts[first_movies] >= threshold - _TIE_TOLERANCE, width
        )
        return flat_indices, self.products(flat_indices) * boosts[flat_indices % width]

    def products(self, flat_indices: np.ndarray) -> np.ndarray:
        row, movie_idx = divided(flat_indices, len(self._vector))
        return self._products.take(row * self._count + self._vector[movie_idx])

    def _runs_by(self, boosts: np.ndarray) -> _MovieGroups:
        movies = np.flatnonzero(~np.isnan(boosts))
        movies = movies[np.lexsort((-boosts[movies], self._vector[movies]))]
        boost_rank = np.arange(len(movies)) - np.searchsorted(
            self._vector[movies], self._vector[movies]
        )
        return _MovieGroups(
            movies, self._vector[movies] * 64 + np.log2(boost_rank + 2).astype(int)
        )


class _MovieGroups:
    """Movies grouped by label. `members` is sorted by `labels`, and `bounds` holds the group offsets."""

    def __init__(self, members: np.ndarray, labels: np.ndarray) -> None:
        self.members = members
        self.bounds = np.append(
            np.flatnonzero(np.diff(labels, prepend=-1)), len(members)
        )
        self._sizes = np.diff(self.bounds)

    def means(self, values: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(values[self.members], self.bounds[:-1])
            / self._sizes[:, None]
        )

    def level_holding(self, values: np.ndarray, min_counts: np.ndarray) -> np.ndarray:
        """Return a per-row threshold such that the groups whose `values` meet it hold at least `min_counts` movies.

        The result is -inf if there are too few movies, and otherwise the highest such threshold apart from its
        low-order bits. The group size is packed into those bits, as sorting is several times faster than argsort.
        """
        size_mask = (1 << int(self._sizes.max(initial=0)).bit_length()) - 1
        keys = np.fmax(values, _MISSING_SCORE, dtype=float).view(np.int64)
        keys &= ~size_mask
        keys |= self._sizes
        keys.view(float).sort()
        top_keys = keys[:, ::-1][:, : min_counts.max()]
        is_below_min = (top_keys & size_mask).cumsum(axis=1) < min_counts[:, None]
        top_keys = np.pad(
            top_keys.view(float), ((0, 0), (0, 1)), constant_values=_MISSING_SCORE
        )
        threshold = top_keys[np.arange(len(top_keys)), is_below_min.sum(axis=1), None]
        return np.where(
            threshold > _MISSING_SCORE / 2,
            threshold - np.spacing(np.abs(threshold)) * size_mask,
            -np.inf,
        )

    def places(self, group_mask: np.ndarray, width: int) -> np.ndarray:
        """Return the flat indices of all movies in the groups that `group_mask` selects per row, ordered by row."""
        row, group_idx = divided(np.flatnonzero(group_mask), group_mask.shape[1])
        selection_idx, member_idx = spans(
            self.bounds[group_idx], self.bounds[group_idx + 1]
        )
        return (row * width)[selection_idx] + self.members[member_idx]
