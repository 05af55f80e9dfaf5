"""DuckDB reference queries for the ingestion jobs."""

from reelrank.plans.shared_sql import (
    CSV_FIELDS_CTE,
    LATER_RATINGS_CTE,
    VALID_RATINGS_CTE,
    parse_integer_sql,
)

INGEST_RATINGS_CSV = rf"""WITH {CSV_FIELDS_CTE}
SELECT {parse_integer_sql("field[1]")} AS user_id, {parse_integer_sql("field[2]")} AS movie_id,
       CASE WHEN regexp_full_match(field[3], '[\s\d.eE+-]+') THEN try_cast(field[3] AS DOUBLE) END AS rating,
       {parse_integer_sql("field[4]")} AS ts
FROM csv_fields WHERE dataset = 'ratings'"""

INGEST_MOVIES_CSV = f"""WITH {CSV_FIELDS_CTE}
SELECT {parse_integer_sql("field[1]")} AS movie_id, field[2] AS title, field[3] AS genres
FROM csv_fields WHERE dataset = 'movies'"""

INGEST_TAGS_CSV = f"""WITH {CSV_FIELDS_CTE}
SELECT {parse_integer_sql("field[1]")} AS user_id, {parse_integer_sql("field[2]")} AS movie_id, field[3] AS tag,
       {parse_integer_sql("field[4]")} AS ts
FROM csv_fields WHERE dataset = 'tags'"""

LOAD_INPUTS_READ_THROUGH = """
SELECT unnest([1, 2]) AS load_no, dataset, unnest(['csv', 'parquet']) AS read_from, row_count,
       if(dataset = 'movies', 3, 4) AS column_count
FROM (SELECT dataset, count(*) FILTER (line_no > 1 AND line_text <> '') AS row_count FROM csv_lines GROUP BY ALL)"""

WRITE_RATINGS_BY_YEAR = f"""WITH {VALID_RATINGS_CTE}, {LATER_RATINGS_CTE},
dated AS (SELECT make_timestamp(ts * 1000000) AS moment, rating FROM (FROM valid UNION ALL BY NAME FROM later))
SELECT year(moment)::INT AS event_year, month(moment)::INT AS event_month, count(*) AS row_count,
       avg(rating) AS avg_rating
FROM dated GROUP BY ALL"""
