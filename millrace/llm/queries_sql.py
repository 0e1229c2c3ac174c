"""DuckDB SQL equivalents of selected corpus queries."""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM documents)
WINDOW same_text AS (PARTITION BY folded)"""

BOILERPLATE_REMOVAL = """
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM numbered))),
judged AS (SELECT trimmed, trimmed <> '' AND count(DISTINCT source) >= 10 AS goes FROM lines GROUP BY trimmed),
rebuilt AS (
    SELECT row_no, string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes) AS rest,
           count(*) FILTER (goes) AS n_removed_lines
    FROM lines JOIN judged USING (trimmed) GROUP BY row_no)
SELECT doc_id, source, if(text IS NULL, NULL, coalesce(rest, '')) AS text, n_removed_lines
FROM numbered JOIN rebuilt USING (row_no)"""
