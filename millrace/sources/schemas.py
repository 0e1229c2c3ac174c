"""Explicit schemas for all datasets. Schema inference is never used."""

NUMBERED_LINES = "file_name string, line_no bigint, line_text string"
FILM_LISTS = "file_name string, line_no bigint, list_kind string, line_text string"
DOCUMENTS = "doc_id bigint, text string"
WORD_COUNTS = "word string, cnt bigint"

CREDITS = (
    "star string, title string, title_year int, title_num string, title_type string, "
    "episode string, billing int, char_name string, gender string"
)
RATINGS = (
    "dist string, votes int, score double, "
    "title string, title_year int, title_num string, title_type string, episode string"
)

ACCIDENTS = "accident_id string, severity string, start_time string, state_code string"

ARTICLES = "article_id bigint, url string, title string, abstract string"
SEARCH_QUERIES = "query_id bigint, query_text string"
SEARCH_LOG = "search_id bigint, query_text string"
LINKS = "src string, dst string"
PAGE_RANKS = "url string, page_rank double"

TOPIC_RECORDS = (
    "topic string, partition_no bigint, msg_offset bigint, "
    "msg_key string, msg_value string, event_ts timestamp"
)
DIRECTORY_CALLS = "seq bigint, op string, username string, realname string, host_name string, port int"

# Schemas of the Parquet tables read by the named queries.
TABLES = {
    "abstract_triples": NUMBERED_LINES,
    "directory_changes": DIRECTORY_CALLS,
    "documents": DOCUMENTS,
    "film_lists": FILM_LISTS,
    "phrase_queries": SEARCH_QUERIES,
    "road_accidents": ACCIDENTS,
    "search_log": SEARCH_LOG,
    "search_queries": SEARCH_QUERIES,
    "star_roles": CREDITS,
    "title_ratings": RATINGS,
    "tweet_dump": NUMBERED_LINES,
    "tweet_topic": TOPIC_RECORDS,
    "user_dump": NUMBERED_LINES,
    "wiki_articles": ARTICLES,
    "wiki_links": LINKS,
}
