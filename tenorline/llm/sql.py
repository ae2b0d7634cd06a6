"""Brute-force DuckDB reference SQL over ``documents`` for the corpus queries that have a single correct result."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, n_words,
               string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
        FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM worded))
    WHERE place >= least(5, n_words)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)),
reachable(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = target)
SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles"""

EXACT_REPEATS_SQL = """
WITH bytes AS (
    SELECT doc_id, unnest(codes) AS code, generate_subscripts(codes, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS codes FROM documents)),
strings AS (
    SELECT *, string_agg(code, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes),
repeats AS (
    SELECT doc_id, place, code, length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeated
    FROM strings),
covered AS (
    SELECT *, bool_or(repeated) OVER (along ROWS 49 PRECEDING) AS removed,
           bool_or(repeated) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM repeats WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(code) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(code, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
