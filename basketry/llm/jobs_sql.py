"""DuckDB reference queries for SQL-expressible jobs, written independently of the Spark plans."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
),
hosts AS (SELECT source, count(*) AS host_pages FROM documents GROUP BY source),
frequencies AS (SELECT source, bare, count(DISTINCT doc_id) AS n_pages FROM lines GROUP BY ALL),
judged AS (
    SELECT doc_id, line, place,
           l.bare <> '' AND n_pages >= 3 AND n_pages / host_pages > 0.01 AS dropped
    FROM lines l
    JOIN frequencies f ON f.source IS NOT DISTINCT FROM l.source AND f.bare = l.bare
    JOIN hosts h ON h.source IS NOT DISTINCT FROM l.source
),
rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped, r.text
FROM documents LEFT JOIN rebuilt r USING (doc_id)
"""
