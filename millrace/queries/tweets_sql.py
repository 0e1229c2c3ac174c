"""DuckDB reference SQL for the tweet queries."""

from millrace.queries.common_sql import (
    mentions_quake,
    trim_text,
    parse_timestamp,
    word_list,
)


def _with_field_counts_sql(dump: str) -> str:
    return f"""
    SELECT *, first_value(found_fields) OVER (PARTITION BY file_name ORDER BY line_no) AS expected_fields
    FROM (SELECT *, string_split(rtrim(line_text, chr(9)), chr(9)) AS fields,
                 if(line_text <> '' AND fields = [''], 0, len(fields))::INT AS found_fields FROM {dump})"""


def _clean_dump_sql(dump: str, min_fields: int, **field_indexes: int) -> str:
    columns = ", ".join(
        f"{trim_text(f'fields[{index + 1}]')} AS {name}"
        for name, index in field_indexes.items()
    )
    return f"""
    SELECT file_name, line_no, {columns} FROM ({_with_field_counts_sql(dump)})
    WHERE found_fields = expected_fields AND expected_fields >= {min_fields}"""


def _window_start_sql(minutes: int, steps_back: str = "0") -> str:
    interval_us = minutes * 60_000_000
    return f"make_timestamp((epoch_us(event_ts) // {interval_us} - {steps_back}) * {interval_us})"


_EVENT_TS = "make_timestamp(epoch_us(event_ts)) AS event_ts"
_AUTHOR = "nullif(nullif(string_split(msg_value, chr(9))[4], ''), 'NULL')"

CLEAN_TWEETS = _clean_dump_sql(
    "tweet_dump",
    14,
    seen_at=1,
    written_at=2,
    tweet_id=3,
    user_id=5,
    kind=9,
    lang=10,
    tweet_text=11,
    retweets=13,
)

CLEAN_USERS = _clean_dump_sql(
    "user_dump",
    20,
    user_id=1,
    screen_name=4,
    display_name=5,
    description=6,
    lang=8,
    followers=9,
    friends=10,
    tweets=11,
    favourites=12,
    created_at=16,
    home_place=17,
    utc_offset=18,
    verified=19,
)

_GEO_FIELDS = _clean_dump_sql(
    "tweet_dump",
    34,
    seen_at=1,
    written_at=2,
    tweet_id=3,
    latitude=28,
    longitude=29,
    place=31,
    place_kind=32,
    country=33,
)

CLEAN_GEO = f"""
SELECT * FROM ({_GEO_FIELDS})
WHERE len([v FOR v IN [seen_at, written_at, tweet_id, latitude, longitude, place, place_kind, country]
           IF v = 'NULL']) <> 5"""

FIELD_COUNT_MISMATCH_REPORT = " UNION ALL ".join(
    f"""SELECT '{dump}' AS dump_name, file_name, line_no, expected_fields, found_fields, line_text
        FROM ({_with_field_counts_sql(dump)}) WHERE found_fields <> expected_fields"""
    for dump in ("tweet_dump", "user_dump")
)

QUAKE_TWEETS_BY_PLACE = f"""
SELECT country, place, count(DISTINCT tweet_id) AS tweets,
       count(DISTINCT user_id) FILTER (user_id NOT IN ('', 'NULL')) AS authors,
       count(DISTINCT user_id) FILTER (user_id NOT IN ('', 'NULL') AND verified = '1') AS verified_authors
FROM ({CLEAN_TWEETS}) JOIN ({CLEAN_GEO}) USING (tweet_id) LEFT JOIN ({CLEAN_USERS}) USING (user_id)
WHERE {mentions_quake("tweet_text")} AND tweet_id NOT IN ('', 'NULL') AND place NOT IN ('', 'NULL')
GROUP BY country, place"""

PUBLISH_TWEETS_STREAM = f"""
SELECT msg_key, msg_value, event_ts, epoch_ms(event_ts) AS epoch_ms
FROM (SELECT tweet_id AS msg_key, {parse_timestamp("seen_at")} AS event_ts,
             concat_ws(chr(9), seen_at, written_at, tweet_id, user_id, kind, lang, tweet_text, retweets) AS msg_value
      FROM ({CLEAN_TWEETS}))
WHERE event_ts IS NOT NULL AND len(string_split(rtrim(msg_value, chr(9)), chr(9))) >= 3"""

UNPUBLISHED_TWEETS_STREAM = f"""
SELECT if(is_short, 'short_line', 'bad_date') AS reason, if(is_short, NULL, seen_at) AS date_text, line_text
FROM (SELECT seen_at,
             concat_ws(chr(9), seen_at, written_at, tweet_id, user_id, kind, lang, tweet_text, retweets) AS line_text,
             len(string_split(rtrim(line_text, chr(9)), chr(9))) < 3 AS is_short
      FROM ({CLEAN_TWEETS}))
WHERE is_short OR ({parse_timestamp("seen_at")}) IS NULL"""

QUAKE_TWEETS_STREAM = f"""
SELECT topic, partition_no, msg_offset, msg_key, msg_value, {_EVENT_TS}
FROM tweet_topic WHERE {mentions_quake("msg_value")}"""

DESCRIBE_RECORDS_STREAM = """
SELECT topic, partition_no, msg_offset,
       concat(topic, ' [', partition_no, '] offset=', msg_offset, ', key=', coalesce(msg_key, 'null'),
              ', value="', coalesce(msg_value, 'null'), '"') AS description
FROM tweet_topic"""

DEDUPE_TWEETS_STREAM = (
    f"SELECT DISTINCT msg_key, msg_value, {_EVENT_TS} FROM tweet_topic"
)

WORD_COUNT_STREAM = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({word_list("string_split(msg_value, chr(9))[7]")}) AS word FROM tweet_topic) GROUP BY word"""

QUAKE_KEYWORD_COUNTS_STREAM = f"""
SELECT {_window_start_sql(10)} AS window_start, keyword, count(*) AS cnt
FROM (SELECT *, unnest(['terremoto', 'temblor', 'sismo', 'quake']) AS keyword FROM tweet_topic)
WHERE contains(lower(msg_value), keyword) GROUP BY ALL"""

QUAKE_BURSTS_STREAM = f"""
SELECT *, n_matches / n_records AS match_share
FROM (SELECT {_window_start_sql(5, "back")} AS window_start, count(*) AS n_records,
             count(*) FILTER ({mentions_quake("msg_value")}) AS n_matches
      FROM (SELECT *, unnest([0, 1]) AS back FROM tweet_topic) GROUP BY ALL)
WHERE n_matches >= 3 AND match_share >= 0.25"""

QUAKE_AUTHORS_STREAM = f"""
SELECT topic, partition_no, msg_offset, event_ts, user_id, screen_name, followers, home_place
FROM (SELECT *, {_AUTHOR} AS user_id FROM ({QUAKE_TWEETS_STREAM}))
LEFT JOIN (SELECT * FROM ({CLEAN_USERS})
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) = 1)
USING (user_id)"""

QUAKE_PERIODS = f"""
SELECT min(window_start) AS period_start, max(window_start) + INTERVAL 10 MINUTES AS period_end, count(*) AS windows,
       max(n_matches) AS peak_matches, max(match_share) AS peak_share
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES) OVER (ORDER BY window_start) AS period
      FROM (SELECT *, window_start - lag(window_start) OVER (ORDER BY window_start) AS pause
            FROM ({QUAKE_BURSTS_STREAM})))
GROUP BY period"""

RECORD_LATENESS = """
SELECT topic, partition_no, count(*) AS records, count(*) FILTER (delay > 0) AS late_records,
       max(delay) AS longest_delay_ms
FROM (SELECT *, max(epoch_ms(event_ts)) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)
                - epoch_ms(event_ts) AS delay
      FROM tweet_topic)
GROUP BY topic, partition_no"""
