"""DuckDB reference SQL for the text queries."""

from millrace.queries.common_sql import word_list


def _word_counts(texts_sql: str) -> str:
    return f"""
    SELECT word, count(*) AS cnt
    FROM (SELECT unnest({word_list("text")}) AS word FROM ({texts_sql}) t(text)) GROUP BY word"""


def _ngrams(source: str, order_columns: str, n: int, across: bool) -> str:
    """Build SQL for the ``pos`` and ``ngram`` of each occurrence. If ``across`` is true, n-grams may span texts."""
    window = (
        f"(ORDER BY {order_columns}, place)"
        if across
        else f"(PARTITION BY {order_columns} ORDER BY place)"
    )
    ngram_expr = " || ' ' || ".join(
        f"lead(word, {offset}) OVER reading" for offset in range(n)
    )
    return f"""
    SELECT row_number() OVER reading AS pos, {ngram_expr} AS ngram
    FROM (SELECT {order_columns}, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT {order_columns}, {word_list("abstract")} AS words FROM {source}))
    WINDOW reading AS {window}
    QUALIFY ngram IS NOT NULL"""


def _article_ngrams(n: int, across: bool) -> str:
    return _ngrams("wiki_articles", "article_id", n, across)


EXTRACT_ABSTRACTS = r"""
SELECT file_name, line_no, replace(line_text[opening + 2 : closing - 1], '\"', '"') AS abstract
FROM (SELECT *, strpos(line_text, ' "') AS opening, strpos(line_text, '"@es .') AS closing FROM abstract_triples)
WHERE opening > 1 AND closing > opening + 1"""

HEAD_LINES = """
SELECT file_name, line_no, line_text FROM abstract_triples
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 100"""

SORT_LINES = "SELECT row_number() OVER (ORDER BY line_text) AS pos, line_text FROM abstract_triples"

COUNT_CONSECUTIVE_DUPLICATES = """
SELECT file_name, min(line_no) AS start_line_no, line_text, count(*) AS cnt, printf('%010d', count(*)) AS padded_cnt
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no)
              - row_number() OVER (PARTITION BY file_name, line_text ORDER BY line_no) AS island
      FROM abstract_triples)
GROUP BY file_name, line_text, island"""

WORD_COUNT = _word_counts("SELECT abstract FROM wiki_articles")

WORD_COUNT_RANKING = f"SELECT row_number() OVER (ORDER BY cnt DESC, word) AS pos, word, cnt FROM ({WORD_COUNT})"

TOP_WORDS = f"""
SELECT pos::INT AS pos, word, cnt, (sum(cnt) OVER ())::BIGINT AS total_words, count(*) OVER () AS distinct_words
FROM ({WORD_COUNT_RANKING}) QUALIFY pos <= 10"""

SPACE_TOKEN_COUNT = """
SELECT token, count(*) AS cnt FROM (SELECT unnest(string_split(abstract, ' ')) AS token FROM wiki_articles)
GROUP BY token"""

_ALL_TEXTS = """
SELECT abstract FROM wiki_articles UNION ALL SELECT title FROM wiki_articles
UNION ALL SELECT msg_value FROM tweet_topic"""

MERGE_WORD_COUNTS = f"SELECT row_number() OVER (ORDER BY word) AS pos, word, cnt FROM ({_word_counts(_ALL_TEXTS)})"

EXTRACT_NGRAMS = _article_ngrams(2, across=True)

NGRAM_COUNT = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, ngram) AS pos, ngram, count(*) AS cnt
FROM ({EXTRACT_NGRAMS}) GROUP BY ngram"""

_DOCUMENT_TEXTS = "(SELECT doc_id, text AS abstract FROM documents)"

NGRAM_COUNT_PER_DOCUMENT = " UNION ALL ".join(
    f"""SELECT {n} AS n, ngram, count(*) AS cnt
        FROM ({_ngrams(_DOCUMENT_TEXTS, "doc_id", n, across=False)}) GROUP BY ngram"""
    for n in (2, 3)
)

CORPUS_STATS = " UNION ALL ".join(
    f"SELECT {n} AS n, count(*) AS total, count(DISTINCT ngram) AS n_distinct FROM ({_article_ngrams(n, across=True)})"
    for n in (1, 2, 3, 4)
)

TRIGRAM_REPORT = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, ngram DESC) AS pos, ngram, count(*) AS cnt,
       printf('%010d', count(*)) || chr(9) || ngram AS report_line
FROM ({_ngrams(f"({EXTRACT_ABSTRACTS})", "file_name, line_no", 3, across=True)}) GROUP BY ngram"""

_BIGRAM_COUNTS = f"""
SELECT split_part(ngram, ' ', 1) AS word1, split_part(ngram, ' ', 2) AS word2, count(*) AS cnt
FROM ({_article_ngrams(2, across=False)}) GROUP BY ngram"""

BIGRAM_COLLOCATIONS = f"""
WITH words AS (SELECT word, cnt / sum(cnt) OVER () AS share FROM ({WORD_COUNT})),
     bigrams AS (SELECT *, cnt / sum(cnt) OVER () AS share FROM ({_BIGRAM_COUNTS}))
SELECT word1, word2, cnt, ln(bigrams.share / (one.share * two.share)) AS pmi
FROM bigrams JOIN words one ON one.word = word1 JOIN words two ON two.word = word2
WHERE cnt >= 5"""

NEXT_WORD_MODEL = f"""
SELECT word1 AS word, (row_number() OVER (PARTITION BY word1 ORDER BY cnt DESC, word2))::INT AS pos,
       word2 AS next_word, cnt, cnt / sum(cnt) OVER (PARTITION BY word1) AS probability
FROM ({_BIGRAM_COUNTS}) QUALIFY pos <= 3"""
