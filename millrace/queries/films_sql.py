"""DuckDB reference SQL for the film queries."""

from millrace.queries.common_sql import title_keys_equal, trim_text

_YEAR = r"\([12][890][0-9]{2}/?[IVX]*\)"
_CREDIT_FIELDS = "title, title_year, title_num, title_type, episode, billing, char_name"
_AFTER_TAB = "CASE WHEN contains(line_text, chr(9)) THEN line_text[strpos(line_text, chr(9)) + 1 :] END"


def _extract_between(open_char: str, close_char: str) -> str:
    pattern = rf"'\{open_char}([^\{close_char}]*)\{close_char}'"
    return f"CASE WHEN regexp_matches(p.details, {pattern}) THEN regexp_extract(p.details, {pattern}, 1) END"


def _with_credit_fields(subquery: str) -> str:
    """Return SQL that adds the parsed ``credit`` fields to ``subquery``. Malformed credits get a null ``title``."""
    return rf"""
    SELECT * EXCLUDE (c, p, tv),
        nullif(CASE WHEN tv THEN p.name[2 : -3] ELSE p.name[1 : -2] END, '') AS title,
        try_cast(p.marker[2 : 5] AS INT) AS title_year,
        CASE WHEN contains(p.marker, '/') THEN regexp_extract(p.marker, '(?s)/(.*)\)', 1) END AS title_num,
        CASE WHEN tv THEN if(contains(c, '(mini'), 'TV_MINI_SERIES', 'TV_SERIES')
             WHEN contains(p.details, '(TV)') THEN 'TV_MOVIE'
             WHEN contains(p.details, '(V)') THEN 'VIDEO_MOVIE'
             WHEN contains(p.details, '(VG)') THEN 'VIDEO_GAME'
             ELSE 'THEATRICAL_MOVIE' END AS title_type,
        CASE WHEN tv THEN {_extract_between("{", "}")} END AS episode,
        try_cast(regexp_extract({_extract_between("<", ">")}, '^[+-]?[0-9]+$') AS INT) AS billing,
        {_extract_between("[", "]")} AS char_name
    FROM (SELECT *, starts_with(c, '"') AS tv,
                 CASE WHEN regexp_matches(c, '{_YEAR}')
                      THEN regexp_extract(c, '(?s)^(.*)({_YEAR})(.*)$', ['name', 'marker', 'details'])
                      ELSE regexp_extract(c, '(?s)^(.*?)(\(\?\?\?\?.*?\))(.*)$', ['name', 'marker', 'details'])
                 END AS p
          FROM (SELECT *, {trim_text("credit")} AS c FROM ({subquery})))"""


_CAST_BODY = "SELECT * FROM film_lists WHERE list_kind IN ('actors', 'actresses') AND line_no > 239"

_CAST_LINES = _with_credit_fields(f"""
    SELECT *, {trim_text("split_part(first_value(line_text) OVER in_block, chr(9), 1)")} AS star,
           CASE WHEN row_number() OVER in_block = 1 THEN {_AFTER_TAB} ELSE line_text END AS credit
    FROM (SELECT *, count(*) FILTER (blank) OVER (PARTITION BY file_name ORDER BY line_no) AS block
          FROM (SELECT *, {trim_text("line_text")} = '' AS blank FROM ({_CAST_BODY})))
    WHERE NOT blank
    WINDOW in_block AS (PARTITION BY file_name, block ORDER BY line_no)""")

_RATING_FIELDS = _with_credit_fields(
    rf"""
    SELECT *, line_text[7 : 16] AS dist, line_text[33 :] AS credit,
           try_cast(regexp_extract({trim_text("line_text[18 : 25]")}, '^[0-9]+$') AS INT) AS votes,
           try_cast(regexp_extract({trim_text("line_text[27 : 31]")}, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS score
    FROM film_lists WHERE list_kind = 'ratings' AND line_no > 296 AND {trim_text("line_text")} <> ''"""
)

_RATING_LINES = f"""
SELECT *, CASE WHEN length(line_text) < 33 THEN 'short_line' WHEN votes IS NULL OR score IS NULL THEN 'bad_number'
               WHEN title IS NULL THEN 'bad_credit' END AS reason
FROM ({_RATING_FIELDS})"""

PARSE_CREDIT_STRINGS = f"""
SELECT file_name, line_no, {_CREDIT_FIELDS}
FROM ({_with_credit_fields(f"SELECT *, {_AFTER_TAB} AS credit FROM ({_CAST_BODY})")}) WHERE title IS NOT NULL"""

INGEST_ACTOR_LISTS = f"""
SELECT file_name, line_no, star, {_CREDIT_FIELDS}, if(list_kind = 'actors', 'MALE', 'FEMALE') AS gender
FROM ({_CAST_LINES}) WHERE star <> '' AND title IS NOT NULL
QUALIFY line_no = min(line_no)
        OVER (PARTITION BY file_name, block, title, title_year, title_type, char_name, billing)"""

INGEST_RATING_LIST = f"""
SELECT file_name, line_no, dist, votes, score, title, title_year, title_num, title_type, episode
FROM ({_RATING_LINES}) WHERE reason IS NULL"""

FILM_LIST_REJECTS = f"""
SELECT file_name, line_no, if(star = '', 'no_star', 'bad_credit') AS reason, line_text
FROM ({_CAST_LINES}) WHERE star = '' OR title IS NULL
UNION ALL
SELECT file_name, line_no, reason, line_text FROM ({_RATING_LINES}) WHERE reason IS NOT NULL"""


def _flag_good_movies(credits: str, ratings: str, columns: str) -> str:
    """Return SQL that selects distinct theatrical credits with a ``good`` flag for each movie."""
    return f"""
    SELECT c.*, g.title IS NOT NULL AS good
    FROM (SELECT DISTINCT {columns}, title, title_year, title_num FROM {credits}
          WHERE title_type = 'THEATRICAL_MOVIE') c
    LEFT JOIN (SELECT DISTINCT title, title_year, title_num FROM {ratings}
               WHERE title_type = 'THEATRICAL_MOVIE' AND votes >= 10001 AND score >= 7.8) g ON {title_keys_equal("c", "g")}"""


LISTS_TO_TOP_STARS = f"""
SELECT gender, star, count(*) AS movies, count(*) FILTER (good) AS cnt
FROM ({_flag_good_movies(f"({INGEST_ACTOR_LISTS})", f"({INGEST_RATING_LIST})", "gender, star")}) GROUP BY gender, star"""

TOP_STARS = f"""
SELECT gender, row_number() OVER (PARTITION BY gender ORDER BY count(*) FILTER (good) DESC, star) AS pos,
       star, count(*) FILTER (good) AS cnt
FROM ({_flag_good_movies("star_roles", "title_ratings", "gender, star")})
WHERE gender IN ('MALE', 'FEMALE') GROUP BY gender, star"""

GOOD_MOVIE_COSTARS = f"""
WITH roles AS ({_flag_good_movies("star_roles", "title_ratings", "star")})
SELECT a.star AS star1, b.star AS star2, count(*) FILTER (a.good) AS good_movies, count(*) AS movies
FROM roles a JOIN roles b ON {title_keys_equal("a", "b")} AND a.star < b.star
GROUP BY a.star, b.star HAVING good_movies > 0"""

FORMAT_CREDITS = """
SELECT star,
       concat_ws(chr(9), star, title, coalesce(title_year, -1), coalesce(title_num, 'null'), title_type,
                 coalesce(episode, 'null'), coalesce(billing, -1), coalesce(char_name, 'null'),
                 coalesce(gender, 'null')) AS tsv_line,
       concat(title, chr(9), '(', coalesce(title_year, -1), ')', chr(9), ':', title_type, ':', '#' || title_num || '#',
              chr(9) || '{' || episode || '}', chr(9) || '<' || nullif(billing, -1) || '>',
              chr(9) || '[' || char_name || ']') AS display_text
FROM star_roles"""

RATINGS_TSV_ROUND_TRIP = r"""
SELECT concat_ws(chr(9), dist, coalesce(votes, -1), coalesce(score::VARCHAR, '-1'), title, coalesce(title_year, -1),
                 coalesce(title_num, 'null'), title_type, coalesce(episode, 'null')) AS tsv_line,
       nullif(dist, 'null') AS dist, nullif(votes, -1) AS votes, nullif(score, -1) AS score,
       nullif(title, 'null') AS title, nullif(title_year, -1) AS title_year, nullif(title_num, 'null') AS title_num,
       nullif(title_type, 'null') AS title_type, nullif(episode, 'null') AS episode
FROM title_ratings r
WHERE NOT regexp_matches(concat(r.dist, r.title, r.title_num, r.title_type, r.episode), '[\t\n\r]')"""

STAR_FILMOGRAPHIES = """
SELECT star, count(*) AS n_credits,
       list(struct_pack(title, title_year, title_type, char_name, billing)
            ORDER BY title, title_year NULLS FIRST,
                     list_position(['THEATRICAL_MOVIE', 'TV_SERIES', 'TV_MINI_SERIES', 'TV_MOVIE', 'VIDEO_MOVIE',
                                    'VIDEO_GAME'], title_type) NULLS LAST,
                     title_type, char_name NULLS FIRST, billing NULLS FIRST) AS credits
FROM (SELECT DISTINCT star, title, title_year, title_type, char_name, billing FROM star_roles) GROUP BY star"""

COSTAR_PAIRS = f"""
SELECT concat_ws('##', a.title, coalesce(a.title_year, -1), coalesce(a.title_num, 'null')) AS movie,
       a.star AS star1, b.star AS star2
FROM star_roles a JOIN star_roles b ON {title_keys_equal("a", "b")} AND a.star <> b.star
WHERE a.title_type = 'THEATRICAL_MOVIE' AND b.title_type = 'THEATRICAL_MOVIE'"""

COSTAR_COUNTS = f"""
SELECT star1, star2, star1 || '#' || star2 AS pair_label, count(*) AS cnt FROM ({COSTAR_PAIRS}) GROUP BY star1, star2"""

COSTAR_RANKING = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, star1, star2) AS pos, star1, star2, cnt FROM ({COSTAR_COUNTS})"""

COSTAR_UNIQUE_PAIR_COUNTS = f"""
SELECT cnt, star1, star2, star1 || '##' || star2 AS pair_label FROM ({COSTAR_COUNTS}) WHERE star1 < star2"""

COSTAR_COUNTS_STREAM = (
    f"SELECT star1, star2, cnt FROM ({COSTAR_COUNTS}) WHERE star1 < star2"
)

TOP_COSTARS_PER_STAR = f"""
SELECT star1 AS star, (row_number() OVER (PARTITION BY star1 ORDER BY cnt DESC, star2))::INT AS pos,
       star2 AS partner, cnt
FROM ({COSTAR_COUNTS}) QUALIFY pos <= 3"""

CREDITS_WITH_RATINGS = f"""
SELECT c.title, c.title_year, c.title_num, star, gender, r.episode AS rated_episode, votes, score,
       CASE WHEN votes >= 10001 AND score >= 7.8 THEN true WHEN votes < 10001 OR score < 7.8 THEN false END AS good
FROM star_roles c JOIN title_ratings r ON {title_keys_equal("c", "r")}"""

STAR_GOOD_BAD_UNION = f"""
WITH matches AS (SELECT * FROM ({CREDITS_WITH_RATINGS}) WHERE gender IN ('MALE', 'FEMALE'))
SELECT count(*) AS cnt, star, gender FROM matches WHERE good GROUP BY star, gender
UNION ALL
SELECT DISTINCT 0, star, gender FROM matches WHERE NOT good"""

UNMATCHED_TITLES = f"""
SELECT c.title, c.title_year, c.title_num, 'ratings' AS lacks, count(*) AS n_rows
FROM star_roles c ANTI JOIN title_ratings r ON {title_keys_equal("c", "r")} GROUP BY ALL
UNION ALL
SELECT r.title, r.title_year, r.title_num, 'credits', count(*)
FROM title_ratings r ANTI JOIN star_roles c ON {title_keys_equal("c", "r")} GROUP BY ALL"""

SERIES_EPISODES = """
SELECT concat_ws('#', title, coalesce(title_year, -1), coalesce(title_num, 'null')) AS series, episode, score
FROM title_ratings WHERE title_type = 'TV_SERIES' AND episode IS NOT NULL AND score IS NOT NULL"""

SERIES_AVERAGE_RATING = (
    f"SELECT series, avg(score) AS avg_rating FROM ({SERIES_EPISODES}) GROUP BY series"
)

SERIES_AVERAGE_BY_TITLE_YEAR = """
SELECT title || '#' || coalesce(title_year, -1) AS series, avg(score) AS avg_rating
FROM title_ratings WHERE title_type = 'TV_SERIES' AND episode IS NOT NULL AND score IS NOT NULL GROUP BY series"""

SERIES_BEST_EPISODE = f"""
SELECT series, first(episode ORDER BY score DESC, episode) AS best_episode, max(score) AS best_rating,
       avg(score) AS avg_rating
FROM ({SERIES_EPISODES}) GROUP BY series"""

SERIES_SEASON_RATINGS = rf"""
SELECT series, try_cast(regexp_extract(episode, '\(#([0-9]+)\.[0-9]+\)', 1) AS INT) AS season,
       count(*) AS n_ratings, avg(score) AS avg_rating
FROM ({SERIES_EPISODES}) GROUP BY series, season"""

SERIES_RATING_STREAM = f"""
SELECT series, count(*) AS n_ratings, avg(score) AS avg_rating, max(score) AS best_rating
FROM ({SERIES_EPISODES}) GROUP BY series"""
