"""DuckDB reference implementations of the similarity queries, using exhaustive pairwise comparison."""

_REACHABILITY_SQL = """
reach(id, other) AS (
    SELECT id, id FROM items
    UNION SELECT links.id, reach.other FROM reach JOIN links ON links.other = reach.id WHERE reach.other < links.id),
classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
    FROM reach GROUP BY id)
"""

EMBEDDING_CLASSES = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x != 0)) > 0),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.id != b.id AND list_cosine_similarity(a.v, b.v) >= 0.93),
{_REACHABILITY_SQL}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

SHINGLE_CLASSES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
    FROM words WINDOW along AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
items AS MATERIALIZED (SELECT id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.id != b.id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.id, other FROM shared JOIN items a ON a.id = shared.id JOIN items b ON b.id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)),
{_REACHABILITY_SQL}
SELECT id AS doc_id, n AS n_shingles, component_id, n_links FROM items JOIN classes USING (id)
"""
