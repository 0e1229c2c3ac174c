"""DuckDB reference SQL for the search queries."""

from millrace.queries.graphs_sql import PAGERANK


def _terms(text_expr: str) -> str:
    return rf"lower(unnest(regexp_extract_all({text_expr}, '[\p{{L}}\p{{Nd}}]+')))"


def _term_list(text_expr: str) -> str:
    return rf"[lower(t) FOR t IN regexp_extract_all({text_expr}, '[\p{{L}}\p{{Nd}}]+')]"


def _place(score_expr: str) -> str:
    return f"(row_number() OVER (PARTITION BY query_id ORDER BY round({score_expr}, 6) DESC, url, article_id))::INT"


_IDF = "ln(1 + (n_docs - df + 0.5) / (df + 0.5))"

UNSTAMPED_DOCUMENTS = r"""
SELECT article_id, url, title, nullif(regexp_replace(abstract, '[\x00-\x20]+$', ''), '') AS abstract
FROM wiki_articles WHERE url IS NOT NULL AND title IS NOT NULL"""

BUILD_SEARCH_INDEX = f"""
WITH occurrences AS (
    SELECT 'title' AS field_name, article_id, {_terms("title")} AS term FROM ({UNSTAMPED_DOCUMENTS})
    UNION ALL SELECT 'abstract', article_id, {_terms("abstract")} FROM ({UNSTAMPED_DOCUMENTS})),
lengths AS (SELECT field_name, article_id, count(*) AS dl FROM occurrences GROUP BY ALL),
fields AS (SELECT field_name, count(*) AS n_docs, avg(dl) AS avg_dl FROM lengths GROUP BY ALL),
postings AS (SELECT field_name, term, article_id, count(*) AS tf FROM occurrences GROUP BY ALL)
SELECT field_name, term, article_id, tf, dl, count(*) OVER (PARTITION BY field_name, term) AS df, n_docs, avg_dl
FROM postings JOIN lengths USING (field_name, article_id) JOIN fields USING (field_name)"""

INDEX_UPDATE_STREAM = f"""
SELECT field_name, term, count(*) AS df, sum(tf)::BIGINT AS total_tf FROM ({BUILD_SEARCH_INDEX})
GROUP BY field_name, term"""

_CONTRIBUTIONS = f"""
SELECT query_id, article_id, field_name, term, query_tf, tf, dl, df, {_IDF} AS idf,
       if(field_name = 'title', 5, 1) * query_tf * idf * 2.2 * tf
       / (tf + 1.2 * (0.25 + 0.75 * dl / avg_dl)) AS contribution
FROM (SELECT query_id, term, count(*) AS query_tf
      FROM (SELECT query_id, {_terms("query_text")} AS term FROM search_queries) GROUP BY ALL)
JOIN ({BUILD_SEARCH_INDEX}) USING (term)"""

_TEXT_SCORES = f"""
SELECT * FROM (
    SELECT query_id, article_id, max(field_score) AS text_score
    FROM (SELECT query_id, article_id, field_name, sum(contribution) AS field_score
          FROM ({_CONTRIBUTIONS}) GROUP BY ALL)
    GROUP BY ALL)
JOIN ({UNSTAMPED_DOCUMENTS}) USING (article_id)"""

SEARCH_ARTICLES = f"""
SELECT query_id, {_place("text_score")} AS pos, article_id, title, url, abstract, text_score AS score
FROM ({_TEXT_SCORES}) QUALIFY pos <= 10"""

SEARCH_PHRASES = f"""
WITH phrases AS (SELECT query_id, {_term_list("query_text")} AS phrase FROM phrase_queries),
texts AS (
    SELECT article_id, unnest(['title', 'abstract']) AS field_name,
           unnest([{_term_list("title")}, {_term_list("abstract")}]) AS terms FROM ({UNSTAMPED_DOCUMENTS})),
asked AS (SELECT query_id, len(phrase) AS n, unnest(phrase) AS term, unnest(range(len(phrase))) AS step FROM phrases),
held AS (
    SELECT article_id, field_name, len(terms) AS dl, unnest(terms) AS term, unnest(range(len(terms))) AS place
    FROM texts),
starts AS (
    SELECT query_id, article_id, field_name, dl FROM asked JOIN held USING (term)
    GROUP BY query_id, article_id, field_name, dl, n, place - step HAVING count(*) = n),
rarity AS (
    SELECT query_id, field_name, avg_dl, sum({_IDF}) AS idf
    FROM asked JOIN (SELECT DISTINCT field_name, term, df, n_docs, avg_dl FROM ({BUILD_SEARCH_INDEX})) USING (term)
    GROUP BY ALL),
scores AS (
    SELECT query_id, article_id, sum(if(field_name = 'title', tf, 0))::BIGINT AS title_tf,
           sum(if(field_name = 'abstract', tf, 0))::BIGINT AS abstract_tf,
           max(if(field_name = 'title', 5, 1) * idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avg_dl))) AS score
    FROM (SELECT *, count(*) AS tf FROM starts GROUP BY ALL) JOIN rarity USING (query_id, field_name) GROUP BY ALL)
SELECT query_id, {_place("score")} AS pos, article_id, url, title, title_tf, abstract_tf, score
FROM scores JOIN ({UNSTAMPED_DOCUMENTS}) USING (article_id) QUALIFY pos <= 10"""

EXPLAIN_SEARCH_SCORES = f"""
SELECT query_id, pos, article_id, field_name, term, query_tf, tf, dl, df, idf, contribution
FROM ({SEARCH_ARTICLES}) JOIN ({_CONTRIBUTIONS}) USING (query_id, article_id)"""

SEARCH_MATCH_COUNTS = f"""
SELECT query_id, count(DISTINCT article_id) AS matches,
       count(DISTINCT article_id) FILTER (field_name = 'title') AS title_matches
FROM search_queries LEFT JOIN ({_CONTRIBUTIONS}) USING (query_id) GROUP BY query_id"""

ARTICLE_KEYWORDS = f"""
SELECT article_id, (row_number() OVER (PARTITION BY article_id ORDER BY round(weight, 6) DESC, term))::INT AS pos,
       term, weight
FROM (SELECT *, tf * {_IDF} AS weight FROM ({BUILD_SEARCH_INDEX}) WHERE field_name = 'abstract')
QUALIFY pos <= 5"""

UPSERT_ARTICLE_RANKS = f"""
SELECT article_id, url, title, coalesce(r.page_rank, 0) AS page_rank, r.page_rank IS NOT NULL AS ranked
FROM ({UNSTAMPED_DOCUMENTS}) LEFT JOIN ({PAGERANK}) r USING (url)"""

SEARCH_WITH_PAGERANK = f"""
WITH ranks AS MATERIALIZED ({PAGERANK})
SELECT query_id, {_place("score")} AS pos, article_id, url, title, text_score, r AS page_rank, score
FROM (SELECT *, coalesce(page_rank, 0) AS r, text_score * (1 + ln(1 + (SELECT count(*) FROM ranks) * r)) AS score
      FROM ({_TEXT_SCORES}) LEFT JOIN ranks USING (url))
QUALIFY pos <= 10"""

SEARCH_RANK_COMPARISON = f"""
WITH by_text AS ({SEARCH_ARTICLES}), by_rank AS ({SEARCH_WITH_PAGERANK})
SELECT query_id, article_id, url, by_text.pos AS pos_text, by_rank.pos AS pos_ranked
FROM by_text FULL JOIN by_rank USING (query_id, article_id, url)"""
