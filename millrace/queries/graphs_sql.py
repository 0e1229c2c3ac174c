"""DuckDB reference SQL for the graph queries. Iterations are unrolled into chained CTEs."""

from millrace.queries.common_sql import mentions_quake, title_keys_equal
from millrace.queries.films_sql import COSTAR_COUNTS

_EDGES = "SELECT src, dst FROM wiki_links WHERE src <> '' AND dst <> ''"

LINK_DEGREES = f"""
SELECT url, sum(leaving)::BIGINT AS out_degree, sum(1 - leaving)::BIGINT AS in_degree, sum(leaving) = 0 AS dangling
FROM (SELECT src AS url, 1 AS leaving FROM ({_EDGES}) UNION ALL SELECT dst, 0 FROM ({_EDGES})) GROUP BY url"""

LINK_GRAPH_SUMMARY = f"""
WITH e AS ({_EDGES}), v AS ({LINK_DEGREES})
SELECT (SELECT count(*) FROM wiki_links) AS input_rows,
       (SELECT count(*) FROM wiki_links) - (SELECT count(*) FROM e) AS bad_rows,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM e)) AS distinct_edges,
       (SELECT count(*) FROM e WHERE src = dst) AS self_links,
       (SELECT count(*) FROM v) AS vertices,
       (SELECT count(*) FROM v WHERE v.dangling) AS dangling"""

MISSING_LINK_TARGETS = f"""
SELECT dst AS url, count(*) AS links, count(DISTINCT src) AS linking_pages
FROM ({_EDGES}) ANTI JOIN wiki_articles a ON a.url = dst AND a.title IS NOT NULL GROUP BY dst"""

ORPHAN_ARTICLES = f"""
SELECT article_id, url, title FROM wiki_articles ANTI JOIN ({_EDGES}) ON dst = url AND src <> dst
WHERE url IS NOT NULL AND title IS NOT NULL"""

CO_CITED_PAGES = f"""
WITH e AS (SELECT DISTINCT * FROM ({_EDGES}))
SELECT a.dst AS url1, b.dst AS url2, count(*) AS cnt
FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst GROUP BY a.dst, b.dst HAVING cnt >= 3"""

LINK_COMPONENTS = f"""
WITH RECURSIVE e AS (SELECT src, dst FROM ({_EDGES}) UNION SELECT dst, src FROM ({_EDGES})),
labels(url, component) USING KEY (url) AS (
    SELECT DISTINCT src, src FROM e
    UNION ALL
    SELECT e.dst, min(changed.component)
    FROM labels changed JOIN e ON e.src = changed.url JOIN recurring.labels known ON known.url = e.dst
    WHERE changed.component < known.component GROUP BY e.dst)
SELECT url, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels"""


def _pagerank_sql(edges_sql: str, teleport_condition: str) -> str:
    """Build weighted PageRank SQL (``id``, rank ``r``) that teleports to vertices matching ``teleport_condition``."""
    iteration_ctes = ",".join(f"""
        r{step + 1} AS MATERIALIZED (
            SELECT v.id, v.out, 0.85 * coalesce(inflow, 0)
                   + v.p * (SELECT sum(if(out > 0, 0.15 * r, r)) FROM r{step}) AS r
            FROM v LEFT JOIN (SELECT dst, sum(r * w / out) AS inflow FROM e JOIN r{step} ON src = id GROUP BY dst)
                 ON dst = v.id)""" for step in range(10))
    return f"""
    WITH e(src, dst, w) AS MATERIALIZED ({edges_sql}),
         ends AS (SELECT id, sum(w) AS out, coalesce({teleport_condition}, false)::INT AS lands
                  FROM (SELECT src AS id, w FROM e UNION ALL SELECT dst, 0 FROM e) GROUP BY id),
         v AS MATERIALIZED (SELECT id, out, lands / sum(lands) OVER () AS p FROM ends QUALIFY sum(lands) OVER () > 0),
         r0 AS (SELECT id, out, p AS r FROM v), {iteration_ctes}
    SELECT id, r FROM r10"""


_LINKS = f"SELECT src, dst, 1 FROM ({_EDGES})"
_ON_TOPIC = f"id IN (SELECT url FROM wiki_articles WHERE {mentions_quake('abstract')})"
_COSTAR_WEIGHTS = f"SELECT star1, star2, cnt FROM ({COSTAR_COUNTS})"

PAGERANK = f"SELECT id AS url, r AS page_rank FROM ({_pagerank_sql(_LINKS, 'true')})"

TOPIC_PAGERANK = (
    f"SELECT id AS url, r AS page_rank FROM ({_pagerank_sql(_LINKS, _ON_TOPIC)})"
)

COSTAR_PAGERANK = (
    f"SELECT id AS star, r AS star_rank FROM ({_pagerank_sql(_COSTAR_WEIGHTS, 'true')})"
)

_PARTNERS = f"""
roles AS (SELECT DISTINCT star, title, title_year, title_num FROM star_roles WHERE title_type = 'THEATRICAL_MOVIE'),
stars AS (SELECT star, count(*) AS movies FROM roles GROUP BY star),
partners AS MATERIALIZED (
    SELECT a.star, b.star AS partner, count(*) AS movies
    FROM roles a JOIN roles b ON {title_keys_equal("a", "b")} AND a.star <> b.star GROUP BY a.star, b.star)"""

COSTAR_DISTANCE = f"""
WITH RECURSIVE {_PARTNERS},
first_star AS (SELECT star FROM stars ORDER BY movies DESC, star LIMIT 1),
reached(star, hops) USING KEY (star) AS (
    SELECT star, 0 FROM first_star
    UNION ALL
    SELECT DISTINCT partner, frontier.hops + 1 FROM reached frontier JOIN partners USING (star)
    WHERE partner NOT IN (SELECT star FROM recurring.reached))
SELECT star, (SELECT star FROM first_star) AS origin, hops FROM stars LEFT JOIN reached USING (star)"""

_LABEL_PROPAGATION_STEPS = ",".join(f"""
    l{step + 1} AS MATERIALIZED (
        SELECT star, coalesce(winner, community) AS community FROM l{step}
        LEFT JOIN (SELECT p.star, l.community AS winner FROM partners p JOIN l{step} l ON l.star = p.partner
                   GROUP BY p.star, l.community
                   QUALIFY row_number() OVER (PARTITION BY p.star ORDER BY sum(movies) DESC, l.community) = 1)
        USING (star))""" for step in range(10))

COSTAR_COMMUNITIES = f"""
WITH {_PARTNERS}, l0 AS (SELECT star, star AS community FROM stars), {_LABEL_PROPAGATION_STEPS}
SELECT star, community, count(*) OVER (PARTITION BY community) AS community_size FROM l10"""
