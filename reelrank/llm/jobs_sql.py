"""DuckDB reference queries for the corpus job outputs expressible in SQL. Compares all pairs, so use on small data."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE words AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
    starts AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n FROM words),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_five AS shingle FROM starts
        WINDOW next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n - 4, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle)
               GROUP BY ALL),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
    reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

WORD_COUNT_SIZES = f"""
    SELECT doc_id, len({_WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM documents"""
