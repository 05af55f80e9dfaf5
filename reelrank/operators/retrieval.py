"""Retrieve each user's top-k movies by dot product without materializing the user-movie cross join.

Users are hashed into blocks and movies into shards, both of bounded size. Each block, along with its users'
seen pairs, is cogrouped with each shard to form a cell. A cell is scored in one task, which emits only each
user's top rows. All candidate sources run in the same cell, so the output is already merged and has the scores
needed for ranking: the candidate pool, which is far larger than the vectors, is never shuffled or joined. Only
a multi-shard catalog needs an extra step to re-rank the per-shard results. Both paths are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.functions.scores import score_sort_key
from reelrank.operators import USER_MOVIE_KEY
from reelrank.operators.cell_ranking import RankingRequest, CandidateSource, rank_cell
from reelrank.operators.sizing import (
    MeasuredTable,
    SizedTable,
    fits_one_task_per_core,
    measure,
    estimate_or_measure_size,
)
from reelrank.operators.skew import lookup_join
from reelrank.session import (
    limit,
    get_shuffle_partitions,
    run_concurrently,
    compute_task_count,
)
from reelrank.settings import require_at_least

_MIN_USERS_PER_BLOCK = 50
_MAX_USERS_PER_BLOCK = 20_000
_MAX_RESULTS_PER_CELL = 1_000_000
_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class VectorSpace:
    """User and movie vectors whose dot product gives the score called `name`.

    Both tables have an id and `features`: a dense array for latent factors, or a sparse map from term to positive
    weight for genres and tags. A large map may be split across rows. With maps, movies that share no terms with
    the user are skipped. Set `shared` when many movies have the same map, so each distinct map is scored once.

    Setting `probe` enables approximate search over factors. Only movie clusters within `probe` standard
    deviations of the user's top-k cutoff are scored.
    """

    name: str
    users: DataFrame
    movies: DataFrame
    shared: bool = False
    probe: float | None = None


def retrieve_top_movies(
    spaces: Sequence[VectorSpace],
    sources: Sequence[CandidateSource],
    k: int,
    seen: DataFrame | None = None,
    *,
    only: DataFrame | None = None,
    labelled: DataFrame | None = None,
    user_facts: DataFrame | None = None,
    movie_facts: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pair in any source's top `k`, with a nullable score and rank for each source.

    Ties are broken by ascending `movie_id`, and pairs in `seen` are excluded from the candidates. `only`
    restricts retrieval to the users it contains. The distinct pairs in `labelled` are returned with their
    positive `label` even if no source retrieves them; all other rows then get label 0. `user_facts` and
    `movie_facts` are numeric feature tables with one row per id. `keep` names the vector space scores and
    features to add to every row; they are null when the user or movie has no such data.
    """
    require_at_least("the list length", k, 1)
    space_names = [space.name for space in spaces]
    target_users = (
        None
        if only is None
        else estimate_or_measure_size(only.select("user_id").distinct())
    )

    def filter_to_target_users(df: DataFrame) -> DataFrame:
        return (
            df
            if target_users is None
            else df.join(target_users.for_join, "user_id", "left_semi")
        )

    def prepare_users() -> MeasuredTable:
        max_vector_count_sql = (
            f"greatest(0, {', '.join(f'count({name})' for name in space_names)})"
        )
        return measure(
            filter_to_target_users(_build_user_rows(spaces, user_facts)),
            users=max_vector_count_sql,
        )

    def prepare_movies_and_pairs() -> tuple[MeasuredTable, MeasuredTable | None]:
        movies = measure(_build_movie_rows(spaces, movie_facts, labelled))
        pair_dfs = _collect_pairs_by_shard(movies, seen, labelled)
        return movies, (
            measure(filter_to_target_users(_union_by_name(pair_dfs)))
            if pair_dfs
            else None
        )

    users, (movies, pairs) = run_concurrently(
        spaces[0].users.sparkSession, prepare_users, prepare_movies_and_pairs
    )
    column_types = (
        dict(users.frame.dtypes + movies.frame.dtypes)
        | dict.fromkeys(space_names, "double")
        | {"label": "int"}
    )
    extra_columns = keep if labelled is None else [*keep, "label"]
    schema = _pool_schema(sources, {name: column_types[name] for name in extra_columns})
    search_options = {space.name: (space.shared, space.probe) for space in spaces}
    request = RankingRequest(
        search_options,
        sources,
        k,
        to_arrow_schema(schema),
        is_whole_catalog=_shard_count(movies) == 1,
    )

    def rank_cogroup(user_rows: pa.Table, movie_rows: pa.Table) -> pa.Table:
        return rank_cell(user_rows, movie_rows, request)

    candidates = _cogroup_cells(users, pairs, movies, k * len(sources)).applyInArrow(
        rank_cogroup, schema
    )
    return (
        candidates
        if request.is_whole_catalog
        else _merge_shard_results(candidates, sources, k)
    )


def _build_user_rows(
    spaces: Sequence[VectorSpace], features: DataFrame | None
) -> DataFrame:
    vectors = [
        space.users.selectExpr("user_id", f"features AS {space.name}")
        for space in spaces
    ]
    return _union_by_name(vectors if features is None else [*vectors, features])


def _build_movie_rows(
    spaces: Sequence[VectorSpace],
    features: DataFrame | None,
    labelled: DataFrame | None,
) -> DataFrame:
    """Union the vectors and features of every movie that can appear in the result."""
    dfs = [
        space.movies.selectExpr("movie_id", f"features AS {space.name}")
        for space in spaces
    ]
    if labelled is not None:
        dfs.append(labelled.select("movie_id").distinct())
    if features is not None:
        dfs.append(
            features.join(
                _union_by_name([df.select("movie_id") for df in dfs]),
                "movie_id",
                "left_semi",
            )
        )
    return _union_by_name(dfs)


def _shard_count(movies: MeasuredTable) -> int:
    return max(
        1,
        math.ceil(movies.size / limit(movies.frame.sparkSession, "catalogShardBytes")),
    )


def _shard_id_sql(movies: MeasuredTable) -> str:
    """Return a SQL expression that hashes `movie_id` to its shard id."""
    return f"int(pmod(xxhash64(bigint(movie_id)), {_shard_count(movies)}))"


def _collect_pairs_by_shard(
    movies: MeasuredTable, seen: DataFrame | None, labelled: DataFrame | None
) -> list[DataFrame]:
    """Aggregate the labelled and seen pairs, each into one row per user and `shard`.

    Seen movies that cannot be candidates are dropped, so even a hot user's row is bounded by the shard size.
    """

    def aggregate_by_user_and_shard(pairs: DataFrame, agg_sql: str) -> DataFrame:
        return pairs.groupBy("user_id", expr(f"{_shard_id_sql(movies)} AS shard")).agg(
            expr(agg_sql)
        )

    dfs = []
    if labelled is not None:
        dfs.append(
            aggregate_by_user_and_shard(
                labelled,
                "map_from_entries(collect_list(struct(movie_id, label))) AS label",
            )
        )
    if seen is not None:
        candidate_ids = SizedTable.of_ids(movies.frame.select("movie_id"), movies.rows)
        seen_candidates = lookup_join(
            seen.select(USER_MOVIE_KEY).dropna(), candidate_ids, "movie_id", "left_semi"
        )
        # Each scan task could shuffle a hot user's entire set, so deduplicate pairs first when there are many tasks.
        dfs.append(
            aggregate_by_user_and_shard(
                (
                    seen_candidates
                    if fits_one_task_per_core(seen)
                    else seen_candidates.distinct()
                ),
                "collect_set(movie_id) AS seen",
            )
        )
    return dfs


def _cogroup_cells(
    users: MeasuredTable,
    pairs: MeasuredTable | None,
    movies: MeasuredTable,
    results_per_user: int,
) -> PandasCogroupedOps:
    """Cogroup every block of users and their pairs with every movie shard."""
    spark = users.frame.sparkSession
    num_shards = _shard_count(movies)
    max_users_per_block = max(
        1, min(_MAX_USERS_PER_BLOCK, _MAX_RESULTS_PER_CELL // results_per_user)
    )
    num_blocks = max(
        compute_task_count(
            spark, users.totals["users"], _MIN_USERS_PER_BLOCK, max_users_per_block
        ),
        math.ceil(
            (users.size + (pairs.size / num_shards if pairs else 0)) / _BYTES_PER_TASK
        ),
    )
    first_cell_sql = (
        f"int(pmod(xxhash64(bigint(user_id)), {num_blocks})) * {num_shards}"
    )
    user_dfs = [
        users.frame.selectExpr(
            "*",
            f"explode(sequence({first_cell_sql}, {first_cell_sql} + {num_shards - 1})) AS cell",
        )
    ]
    if pairs:
        user_dfs.append(
            pairs.frame.selectExpr("*", f"{first_cell_sql} + shard AS cell").drop(
                "shard"
            )
        )
    movie_df = movies.frame
    if movies.size * num_blocks > _BYTES_PER_TASK:
        movie_df = movie_df.repartition(get_shuffle_partitions(spark), "movie_id")
    movie_df = movie_df.selectExpr(
        "*",
        f"explode(sequence({_shard_id_sql(movies)}, {num_blocks * num_shards - 1}, {num_shards})) AS cell",
    )

    def group_by_cell(df: DataFrame) -> GroupedData:
        # Assigning cells to partitions round-robin is more balanced than hash partitioning.
        partitioned = df.repartitionById(
            min(num_blocks * num_shards, 4 * get_shuffle_partitions(spark)), col("cell")
        )
        return _fill_null_arrays(partitioned).groupBy("cell")

    return group_by_cell(_union_by_name(user_dfs)).cogroup(group_by_cell(movie_df))


def _fill_null_arrays(df: DataFrame) -> DataFrame:
    """Replace null arrays and maps with empty ones, as converting consecutive null lists to Arrow takes quadratic time."""
    select_exprs = []
    for name, dtype in df.dtypes:
        container_type, type_bracket, _ = dtype.partition("<")
        select_exprs.append(
            f"coalesce({name}, {container_type}()) AS {name}" if type_bracket else name
        )
    return df.selectExpr(*select_exprs)


def _merge_shard_results(
    shard_results: DataFrame, sources: Sequence[CandidateSource], k: int
) -> DataFrame:
    """Merge per-shard results into each user's top `k`. Rank 0 marks a seen movie, which only counts toward `reach`."""
    is_candidate = coalesce(*(source.rank for source in sources)).isNotNull()
    # Labelled pairs that no source retrieved get their own window partitions, keeping each user's window bounded.
    user_window = Window.partitionBy("user_id", "apart")
    rank_columns = {}
    for source in sources:
        score = score_sort_key(source.score) if source.rounded else col(source.score)
        running_window = user_window.orderBy(score.desc(), "movie_id").rowsBetween(
            Window.unboundedPreceding, 0
        )
        is_unseen = col(source.rank) > 0
        rank = count_if(is_unseen).over(running_window)
        is_selected = is_unseen & (rank <= k)
        if source.reach:
            is_selected &= count(source.rank).over(running_window) <= source.reach
        rank_columns[source.rank] = when(is_selected, rank.cast("int"))
    ranked = (
        shard_results.withColumn("apart", when(~is_candidate, col("movie_id")))
        .withColumns(rank_columns)
        .drop("apart")
    )
    score_columns = {
        source.score: when(col(source.rank).isNotNull(), col(source.score))
        for source in sources
    }
    is_labelled = expr("label > 0" if "label" in shard_results.columns else "false")
    return ranked.withColumns(score_columns).where(is_candidate | is_labelled)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls. Rows are aligned by id later, within each cell."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _pool_schema(
    sources: Sequence[CandidateSource], extra_types: dict[str, str]
) -> StructType:
    column_types = dict.fromkeys(USER_MOVIE_KEY, "bigint")
    column_types |= {source.score: "double" for source in sources} | {
        source.rank: "int" for source in sources
    }
    return StructType.fromDDL(
        ", ".join(
            f"{name} {dtype}" for name, dtype in (column_types | extra_types).items()
        )
    )
