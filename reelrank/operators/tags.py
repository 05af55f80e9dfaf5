"""Tag-based user and movie features, from whole tags or individual words. All functions expect cleaned tags.

Tag vectors are stored in long format (one row per id and `term`) because a heavy user's vocabulary is unbounded.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, explode_outer, expr

from reelrank.functions.text import words
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.pair_scoring import PairScorer, score_pairs
from reelrank.operators.retrieval import VectorSpace
from reelrank.operators.sizing import (
    MeasuredTable,
    measure,
    estimate_or_measure_size,
    repartition_for_parallelism,
)
from reelrank.operators.skew import HotKeys, lookup_join, with_group_totals
from reelrank.session import limit, run_concurrently

# Minimum occurrences of a tag for it to be included in a movie's or user's profile.
MIN_MOVIE_TAG_COUNT = 5
MIN_USER_TAG_COUNT = 2
# Minimum document frequency. Rarer words cannot relate movies to each other, so their IDF is 0.
MIN_MOVIES_PER_WORD = 2
HASH_BUCKETS = 65_536


def count_frequent_tags(tags: DataFrame, key: str, min_count: int) -> DataFrame:
    """Return `tag_count` per id and tag, keeping counts of at least `min_count`. Supports streaming input."""
    return (
        tags.groupBy(key, "tag")
        .agg(expr("count(1) AS tag_count"))
        .filter(f"tag_count >= {min_count}")
    )


def add_log_normalized_weights(
    counts: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add `output_col` as `log1p(tag_count)`, normalized to sum to 1 for each id."""
    totals_df = with_group_totals(measure(counts), key, total="sum(log1p(tag_count))")
    return totals_df.selectExpr(
        *counts.columns, f"log1p(tag_count) / total AS {output_col}"
    )


def movie_tag_weights(
    tags: DataFrame, min_count: int = MIN_MOVIE_TAG_COUNT
) -> DataFrame:
    """Return each movie's frequent tags with `tag_count` and `movie_tag_weight`."""
    return add_log_normalized_weights(
        count_frequent_tags(tags, "movie_id", min_count), "movie_id", "movie_tag_weight"
    )


def user_tag_weights(tags: DataFrame, min_count: int = MIN_USER_TAG_COUNT) -> DataFrame:
    """Return each user's frequent tags with `tag_count` and `user_tag_weight`."""
    return add_log_normalized_weights(
        count_frequent_tags(tags, "user_id", min_count), "user_id", "user_tag_weight"
    )


def term_counts(tags: DataFrame, key: str, term: str = "word") -> MeasuredTable:
    """Return `term_count` per id and term, where `term` is a SQL expression over the tokenized `word` column.

    A tag with no words produces a row with a null term, so that its id still counts as tagged.
    """
    tokens_df = tags.select(key, explode_outer(words("tag")).alias("word"))
    return measure(
        tokens_df.groupBy(key, expr(f"{term} AS term")).agg(
            expr("count(word) AS term_count")
        )
    )


def compute_idf(movie_counts: MeasuredTable) -> DataFrame:
    """Compute each term's `idf` from movies only, so that user and movie vectors share the same scale."""
    num_movies = movie_counts.frame.agg(count_distinct("movie_id")).scalar()
    idf_expr = (
        f"if(count >= {MIN_MOVIES_PER_WORD}, ln((movies + 1) / (count + 1)), 0d) AS idf"
    )
    return (
        movie_counts.frame.groupBy("term")
        .count()
        .withColumn("movies", num_movies)
        .selectExpr("term", idf_expr)
    )


def tfidf(tags: DataFrame, *keys: str, term: str = "word") -> list[DataFrame]:
    """Return one DataFrame per id column in `keys`, containing its `term_counts` plus `idf` and `tfidf`."""
    count_keys = sorted({"movie_id", *keys})
    count_tasks = (partial(term_counts, tags, key, term) for key in count_keys)
    counts = dict(zip(count_keys, run_concurrently(tags.sparkSession, *count_tasks)))
    idf_table = estimate_or_measure_size(compute_idf(counts["movie_id"]))
    output_cols = ["term", "term_count", "idf", "term_count * idf AS tfidf"]
    return [
        lookup_join(counts[key].frame, idf_table, "term", "left").selectExpr(
            key, *output_cols
        )
        for key in keys
    ]


def build_hashed_vectors(tags: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Build a sparse TF-IDF vector of at most `buckets` entries for each movie and user that has tags."""
    users_df, movies_df = tfidf(
        tags,
        *USER_MOVIE_KEY,
        term=f"if(word IS NULL, NULL, int(pmod(xxhash64(word), {buckets})))",
    )
    term_cols = ["term", "term_count", "tfidf"]
    return (
        movies_df.selectExpr("'movie' AS side", "movie_id AS entity_id", *term_cols)
        .union(users_df.selectExpr("'user'", "user_id", *term_cols))
        .groupBy("side", "entity_id")
        .agg(
            expr("sum(term_count) AS token_count"),
            expr(
                "sort_array(collect_list(if(term IS NULL, NULL, struct(term, tfidf)))) AS entries"
            ),
        )
        .selectExpr(
            "side",
            "entity_id",
            "token_count",
            "entries.term AS buckets",
            "entries.tfidf AS weights",
        )
    )


@dataclass(frozen=True)
class TagModel:
    """Sparse user and movie tag vectors, stored as rows of id, `term` and a positive `weight`."""

    users: MeasuredTable
    movies: MeasuredTable

    @classmethod
    def of_whole_tags(cls, tags: DataFrame) -> TagModel:
        """Build a model whose terms are frequent whole tags, with each id's weights summing to 1."""

        def build_vectors(key: str, min_count: int) -> MeasuredTable:
            weights_df = add_log_normalized_weights(
                count_frequent_tags(tags, key, min_count), key, "weight"
            )
            return measure(weights_df.selectExpr(key, "tag AS term", "weight"))

        tasks = partial(build_vectors, "user_id", MIN_USER_TAG_COUNT), partial(
            build_vectors, "movie_id", MIN_MOVIE_TAG_COUNT
        )
        return cls(*run_concurrently(tags.sparkSession, *tasks))

    @classmethod
    def of_words(cls, tags: DataFrame) -> TagModel:
        """Build a word-level TF-IDF model. Vectors are L2-normalized, so dot products are cosine similarities."""

        def normalize(key: str, tfidf_df: DataFrame) -> MeasuredTable:
            positive_df = tfidf_df.filter("tfidf > 0").select(key, "term", "tfidf")
            totals_df = with_group_totals(
                positive_df, key, skew_from=tfidf_df, squares="sum(tfidf * tfidf)"
            )
            return measure(
                totals_df.selectExpr(key, "term", "tfidf / sqrt(squares) AS weight")
            )

        tasks = (
            partial(normalize, key, tfidf_df)
            for key, tfidf_df in zip(USER_MOVIE_KEY, tfidf(tags, *USER_MOVIE_KEY))
        )
        return cls(*run_concurrently(tags.sparkSession, *tasks))

    def scores(self, pairs: DataFrame) -> DataFrame:
        """Return the dot product of each distinct input pair as `content_tag_score`, or 0 if no terms overlap.

        Each pair is expanded by the terms of its shorter vector, which are then looked up in the longer one.
        This avoids multiplying a hot user's or movie's vocabulary by its number of pairs. Users and movies are
        never joined on term alone, so very common words cost no more than any other.
        """
        pairs, vectors = pairs.select(USER_MOVIE_KEY), {
            "user_id": self.users,
            "movie_id": self.movies,
        }
        lengths = (
            table.frame.groupBy(key).agg(expr(f"count(1) AS {key}_terms"))
            for key, table in vectors.items()
        )
        length_scorer = PairScorer(
            *lengths, {"by_user": expr("user_id_terms <= movie_id_terms")}
        )
        flagged_df = score_pairs(
            repartition_for_parallelism(pairs, *USER_MOVIE_KEY),
            length_scorer,
            "inner",
            skew_from=pairs,
        )

        # Popular movies are candidates for most users, so both joins spread hot keys across tasks to avoid skew.
        hot_keys = (
            {}
            if all(table.is_small for table in vectors.values())
            else {key: HotKeys.find(pairs, key) for key in USER_MOVIE_KEY}
        )

        def multiply_weights(
            condition: str, short_key: str, long_key: str
        ) -> DataFrame:
            expanded_df = lookup_join(
                flagged_df.filter(condition),
                vectors[short_key],
                short_key,
                skew_from=hot_keys.get(short_key),
            )
            expanded_df = expanded_df.withColumnRenamed("weight", "factor")
            matched_df = lookup_join(
                expanded_df,
                vectors[long_key],
                long_key,
                skew_from=hot_keys.get(long_key),
                also_on=["term"],
            )
            return matched_df.selectExpr(*USER_MOVIE_KEY, "factor * weight")

        products_df = pairs.selectExpr("*", "0d AS product")
        products_df = products_df.union(
            multiply_weights("by_user", *USER_MOVIE_KEY)
        ).union(multiply_weights("NOT by_user", *reversed(USER_MOVIE_KEY)))
        return products_df.groupBy(*USER_MOVIE_KEY).agg(
            expr("least(sum(product), 1d) AS content_tag_score")
        )

    def space(self, name: str) -> VectorSpace:
        """Return the vectors as map columns for retrieval. Large vocabularies are split across several rows."""
        terms_per_row = limit(self.users.frame.sparkSession, "vectorTerms")

        def build_feature_maps(vectors: MeasuredTable, key: str) -> DataFrame:
            bucket = expr(f"pmod(xxhash64(term), ceil(terms / {terms_per_row}))")
            features = expr(
                "map_from_entries(sort_array(collect_list(struct(term, weight)))) AS features"
            )
            totals_df = with_group_totals(vectors, key, terms="count(1)")
            return totals_df.groupBy(key, bucket).agg(features).select(key, "features")

        return VectorSpace(
            name,
            build_feature_maps(self.users, "user_id"),
            build_feature_maps(self.movies, "movie_id"),
        )
