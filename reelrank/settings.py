"""Training configuration, with three presets that trade runtime against search space size."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

# The star rating scale and the threshold at or above which a rating is positive.
MIN_RATING = 0.5
NEUTRAL_RATING = 2.5
POSITIVE_RATING_THRESHOLD = 4.0
MAX_RATING = 5.0
RATING_STEP = 0.5


def require_at_least(name: str, value: float, min_value: float) -> None:
    if value < min_value:
        raise ValueError(f"{name} must be at least {min_value}, not {value}")


def require_between(
    name: str, value: float, min_value: float, max_value: float
) -> None:
    if not min_value <= value <= max_value:
        raise ValueError(f"{name} must be from {min_value} to {max_value}, not {value}")


@dataclass(frozen=True)
class ActivityMinimums:
    """Minimum rating counts for a user or movie to be included in the model."""

    per_user: int = 20
    per_movie: int = 5


@dataclass(frozen=True)
class SplitRatios:
    """Train, validation and test fractions of each user's history, in chronological order."""

    train: float = 0.8
    val: float = 0.1
    test: float = 0.1

    def __post_init__(self) -> None:
        ratios = (self.train, self.val, self.test)
        if min(ratios) < 0 or not math.isclose(sum(ratios), 1.0, abs_tol=1e-9):
            raise ValueError(
                f"split ratios must be non-negative and sum to 1, not {ratios}"
            )


@dataclass(frozen=True)
class FactorParams:
    """Matrix factorization hyperparameters. Uses implicit feedback if `alpha` is set, otherwise explicit ratings."""

    rank: int
    reg_param: float
    alpha: float | None = None
    sweeps: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        require_at_least("rank", self.rank, 1)
        require_at_least("sweeps", self.sweeps, 1)


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree ranker hyperparameters. `row_share` and `feature_share` are per-tree subsampling ratios."""

    trees: int = 120
    max_depth: int = 4
    learning_rate: float = 0.08
    min_child_weight: float = 1.0
    row_share: float = 0.85
    feature_share: float = 0.85
    l2: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        require_at_least("trees", self.trees, 1)
        require_between("max_depth", self.max_depth, 1, 8)
        require_between("learning_rate", self.learning_rate, 1e-6, 1)


@dataclass(frozen=True)
class RankerSampling:
    """Settings for sampling the ranker's training rows and selecting its holdout users.

    All of a user's rows are ranked in a single task. If a user has more than `most_positives` distinct positive
    movies, these are therefore downsampled to about that many and reweighted to account for the rest.
    """

    most_positives: int = 250_000
    hard_negatives: int = 200
    random_negatives: int = 25
    holdout_every: int = 5
    min_train_users: int = 25
    min_holdout_users: int = 5
    seed: int = 42


def build_param_grid(params_cls: type, **search_space: list) -> tuple:
    """Build a `params_cls` instance for every combination of values. The last keyword varies fastest."""
    return tuple(
        params_cls(**dict(zip(search_space, values)))
        for values in product(*search_space.values())
    )


# Default factor model hyperparameters, used when there is no grid search.
RATING_MODEL_PARAMS = FactorParams(rank=48, reg_param=0.08)
RETRIEVAL_MODEL_PARAMS = FactorParams(rank=64, reg_param=0.05, alpha=10.0)


@dataclass(frozen=True)
class Settings:
    """Configuration for a training run. The defaults are the `fast` preset."""

    top_k: int = 10
    candidate_multiplier: int = 15
    overfetch: int = 3
    liked_from: float = POSITIVE_RATING_THRESHOLD
    use_tags: bool = True
    tag_weight: float = 0.3
    minimums: ActivityMinimums = ActivityMinimums()
    ratios: SplitRatios = SplitRatios()
    sampling: RankerSampling = RankerSampling()
    rating_grid: tuple[FactorParams, ...] = (RATING_MODEL_PARAMS,)
    retrieval_grid: tuple[FactorParams, ...] = (RETRIEVAL_MODEL_PARAMS,)
    ranker_grid: tuple[TreeParams, ...] = (TreeParams(),)

    def __post_init__(self) -> None:
        require_at_least("top_k", self.top_k, 1)
        require_at_least("candidate_multiplier", self.candidate_multiplier, 1)
        require_at_least("overfetch", self.overfetch, 1)
        require_between("tag_weight", self.tag_weight, 0, 1)

    @property
    def pool_size(self) -> int:
        """Number of candidates each source generates per user."""
        return self.top_k * self.candidate_multiplier


# Candidate pool size and hyperparameter grids for each preset.
PRESETS = {
    "fast": Settings(),
    "balanced": Settings(
        candidate_multiplier=20,
        rating_grid=build_param_grid(
            FactorParams, rank=[48, 64], reg_param=[0.05, 0.1]
        ),
        retrieval_grid=build_param_grid(
            FactorParams, rank=[64], reg_param=[0.03, 0.05], alpha=[10.0, 20.0]
        ),
        ranker_grid=build_param_grid(
            TreeParams, trees=[150], max_depth=[4, 6], learning_rate=[0.05]
        ),
    ),
    "full": Settings(
        candidate_multiplier=40,
        rating_grid=build_param_grid(
            FactorParams,
            rank=[32, 48, 64, 96],
            reg_param=[0.03, 0.05, 0.08, 0.1, 0.12],
            sweeps=[10, 15],
        ),
        retrieval_grid=build_param_grid(
            FactorParams,
            rank=[64, 96],
            reg_param=[0.01, 0.05, 0.1],
            alpha=[5.0, 10.0, 20.0],
            sweeps=[10, 15],
        ),
        ranker_grid=build_param_grid(
            TreeParams,
            trees=[150, 250],
            max_depth=[4, 6],
            learning_rate=[0.05, 0.1],
            min_child_weight=[1.0, 5.0],
        ),
    ),
}
