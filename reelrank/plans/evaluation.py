"""Jobs that evaluate the saved model, stored candidates and published recommendations against later ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import USER_MOVIE_KEY, evaluation
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.profiles import liked_pairs
from reelrank.operators.training_rows import with_labels
from reelrank.plans.inputs import load_valid_ratings
from reelrank.sources.tables import read_table


def _load_relevant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return liked_pairs(load_valid_ratings(spark, data_dir, "later_ratings"))


def rating_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE and MAE on later ratings, and count the rows it could not score."""
    holdout_df = load_valid_ratings(spark, data_dir, "later_ratings")
    return evaluation.rating_errors(
        FactorModel.load(spark, data_dir).with_predictions(holdout_df)
    )


def ranking_quality_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute mean precision, recall and NDCG at `k` for the published recommendations."""
    recs_df = read_table(spark, data_dir, "published_recs")
    return evaluation.named_for(
        evaluation.ranking_quality(recs_df, _load_relevant_pairs(spark, data_dir), k), k
    )


def ranking_quality_per_user(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute per-user precision, recall and NDCG at `k`, ranking pairs by the stored final score."""
    scores_df = read_table(spark, data_dir, "pair_scores")
    return evaluation.named_for(
        evaluation.quality_per_user(
            scores_df, _load_relevant_pairs(spark, data_dir), k
        ),
        k,
    )


def graded_ranking_metrics(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Evaluate the candidate pool's ranking by stored final score, using ratings as graded relevance."""
    holdout_df = load_valid_ratings(spark, data_dir, "later_ratings")
    labelled_df = with_labels(
        read_table(spark, data_dir, "pair_scores").select(
            *USER_MOVIE_KEY, "final_score"
        ),
        holdout_df,
    )
    return evaluation.named_for(evaluation.graded_quality(labelled_df, k), k)


def candidate_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall of the pairs liked in later ratings, per candidate source and for the whole pool."""
    return evaluation.recall_by_source(
        read_table(spark, data_dir, "candidate_lists"),
        _load_relevant_pairs(spark, data_dir),
    )
