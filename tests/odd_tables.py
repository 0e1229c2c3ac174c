"""Small tables of edge-case rows. All names, tweets, accounts and malformed lines are synthetic test data."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

MOVIE, SERIES = "THEATRICAL_MOVIE", "TV_SERIES"


def make_numbered_lines(
    file_name: str, lines: Iterable[str], *kind: str, start: int = 1, step: int = 1
) -> list[tuple]:
    """Build one numbered row per line. A ``step`` greater than 1 leaves gaps between line numbers."""
    return [
        (file_name, start + step * index, *kind, line)
        for index, line in enumerate(lines)
    ]


def triple_line(text: str, language: str = "es") -> str:
    return f'<page> <abstract> "{text}"@{language} .'


def rating_line(votes: str, score: str, credit: str) -> str:
    return f"      00.0001*22 {votes:>8} {score:>5} {credit}"


def export_line(num_fields: int, values: dict[int, str]) -> str:
    return "\t".join(values.get(index, "NULL") for index in range(num_fields))


def tweet_line(
    tweet_id: str,
    user_id: str,
    text: str,
    place: str | None = None,
    seen: str = "2021-03-08 10:00:00",
):
    geo = (
        {28: "-33.4", 29: "-70.6", 31: place, 32: "city", 33: "CL"}
        if place is not None
        else {}
    )
    return export_line(
        34,
        {
            1: seen,
            2: seen,
            3: tweet_id,
            5: user_id,
            9: "tweet",
            10: "es",
            11: text,
            13: "0",
            **geo,
        },
    )


def user_line(
    user_id: str, screen_name: str, followers: str, verified: str = "0"
) -> str:
    return export_line(
        20, {1: user_id, 4: screen_name, 9: followers, 17: " Talca ", 19: verified}
    )


def record(
    offset: int, minutes: float, user_id: str, text: str, partition: int = 0
) -> tuple:
    value = "\t".join(
        ["seen", "written", str(offset), user_id, "tweet", "es", text, "0"]
    )
    return ("tweets", partition, offset, str(offset), value, event_time(minutes))


def event_time(minutes: float) -> datetime:
    return datetime(2021, 3, 8, 10, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def credit(
    star: str,
    title: str,
    year=2000,
    num=None,
    kind=MOVIE,
    episode=None,
    role=None,
    gender="FEMALE",
) -> tuple:
    return (
        star,
        title,
        year,
        num,
        kind,
        episode,
        None if role is None else len(role),
        role,
        gender,
    )


def make_rating(
    title: str, votes, score, year=2000, num=None, kind=MOVIE, episode=None
) -> tuple:
    return ("0000000125", votes, score, title, year, num, kind, episode)


ARTICLES = [
    (-5, "u/río", "Río", "¡El Río, 2x el-río!  Un  río largo \t"),
    (1, "u/río", "Río Azul", " el río y el río y el río y el río y el río"),
    (2, "u/monte", "Monte", None),
    (3, "u/valle", "Valle 9", ""),
    (4, "u/copia", "Copia", "uno"),
    (4095, "u/copia", "Copia", "uno"),
    (4096, "u/número", "¿?", "123 456"),
    (9000, None, "Sin dirección", "Un SISMO sin dirección"),
    (9001, "u/sin-título", None, "temblor fuerte"),
    (9002, None, None, None),
    (2**40, "u/mar", "Mar", "café 漢字 Привет 😀 𝒜lfa ｚeta earthquakes 9"),
]

LINKS = [
    *[
        (source, target)
        for source in ("u/río", "u/mar", "u/monte", "u/a")
        for target in ("u/río", "u/copia", "u/x")
    ],
    ("u/río", "u/copia"),
    ("u/copia", "u/sin-título"),
    ("u/solo", "u/solo"),
    ("u/isla", "U/ISLA"),
    ("U/ISLA", "u/isla"),
    (None, "u/nadie"),
    ("u/nadie", ""),
    (None, None),
]

SEARCHES = [
    "río",
    "RÍO, río azul",
    "uno",
    "9",
    "el y un",
    "desconocida",
    "",
    " ¿? ",
    None,
    "río",
]

PHRASES = [
    '"río y el río"',
    "«RÍO, azul",
    '"azul río"',
    '"uno"',
    '"azul el"',
    '"el desconocida"',
    '""',
    None,
]

TRIPLES = [
    *make_numbered_lines(
        "a",
        [
            "# comment",
            triple_line("uno de los"),
            triple_line("uno de los"),
            "",
            "",
            triple_line('di \\"hola\\"\\n'),
        ],
    ),
    *make_numbered_lines(
        "a",
        [
            triple_line("one", "en"),
            triple_line(""),
            ' "al inicio"@es .',
            '<a> "@es .',
            '<a> <b> "corta',
        ],
        start=7,
    ),
    *make_numbered_lines(
        "b",
        [triple_line("uno")] * 120
        + [triple_line("de"), triple_line("uno"), triple_line("Uno")],
        step=100,
    ),
    *make_numbered_lines("c", [triple_line("Uno")]),
]

CAST_LINES = [
    "Alba, Ana\t\tBlue River (1999/II) (TV)  [Ana]  <3>",
    '\t\t"Harbor" (2004) {Pilot (#1.1)}  [Mate]',
    '\t\t"Harbor" (2004) {Storm (#1.2)}  [Mate]',
    "\t\tLost Reel (????/III) (V)  <x>",
    "\t\tNo Year",
    "Untabbed (2001)  [open  <99999999999>",
    " \t ",
    "",
    "\tOrphan (2000)",
    "\tOrphan Too (2000)",
    "",
    "No Tab",
    "\tTwice (1990)  [Extra (1985)]  <-2>",
    '\t"Tides" (2010) (mini)',
    "\t(2000)",
    "",
    "Alba, Ana\tGood (2000)",
    "\tGame (2002) (VG)",
    "\tSlash (1999/)",
]

RATING_LINES = [
    rating_line("10001", "7.8", "Good (2000)"),
    rating_line("10001", "7.8", "Good (2000)"),
    rating_line("5", "10", '"Harbor" (2004) {Pilot (#1.1)}'),
    "",
    "too short",
    rating_line("1,200", "7.0", "Comma (2000)"),
    rating_line("12", "7.", "Point (2000)"),
    rating_line("12", "7.0", "No Year"),
]

FILM_LISTS = [
    *make_numbered_lines(
        "actors", ["Header, Hal\tHeader (1999)", *CAST_LINES], "actors", start=239
    ),
    *make_numbered_lines("actresses", CAST_LINES, "actresses", start=240, step=1500),
    *make_numbered_lines(
        "ratings",
        [rating_line("1", "1.0", "Header (1999)"), *RATING_LINES],
        "ratings",
        start=296,
    ),
    *make_numbered_lines("other", CAST_LINES, "directors", start=300),
]

CREDITS = [
    *[credit(star, "Good") for star in ("Ana", "Ana", "Bea", "ana", "Ñata")],
    *[
        credit(star, "Good", num="II", gender="MALE", role="Lead")
        for star in ("Ana", "Carl")
    ],
    *[credit(star, "Undated", year=None) for star in ("Ana", "Bea", "")],
    *[
        credit(star, "Bad #1, or null", year=1999, gender=None)
        for star in ("Carl", "Dora")
    ],
    *[credit(star, "Island", year=2001, gender="other") for star in ("Eva", "Flor")],
    *[
        credit("Bea", "Harbor", kind=SERIES, episode=episode, role="Mate")
        for episode in ("a", "b")
    ],
    credit("Gil", "Good", kind="VIDEO_GAME", gender="MALE"),
    credit("Gil", "Good", kind="RADIO", gender="MALE"),
    credit("Hugo", "Alone", gender="MALE"),
]

RATINGS = [
    make_rating("Good", 10001, 7.8),
    make_rating("Good", 10001, 7.8),
    make_rating("Good", 10000, 9.0),
    make_rating("Good", None, 9.0, num="II"),
    make_rating("Undated", 20000, 8.0, year=None),
    make_rating("Bad #1, or null", None, 7.7, year=1999),
    make_rating("Alone", 5, None),
    make_rating('Uncast "quoted" \\', 20000, 10.0, year=1995),
    make_rating("Tab\tinside", -1, 1.0, num="null"),
    make_rating("null", 1, 1.0, num=""),
    *[
        make_rating("Harbor", 20000, score, kind=SERIES, episode=name)
        for name, score in zip("bacc", (9.0, 9.0, 6.0, None))
    ],
    make_rating("Harbor", 20000, 1.0, kind=SERIES),
    make_rating("Harbor", 3, 2.5, num="II", kind=SERIES, episode=""),
    make_rating("Harbor", 3, 4.0, year=None, kind=SERIES, episode="a"),
    *[
        make_rating("Docks", 3, 4.5, kind=SERIES, episode=name)
        for name in ("A (#1.1)", "(#01.2)", "(#99999999999.1)")
    ],
    make_rating("Tides", 3, 4.0, kind="TV_MINI_SERIES", episode="a"),
]

ACCIDENTS = [
    ("ID", "Severity", "Start_Time", "State"),
    ("A-1", "2", "2017-09-19 00:07:03", "OH"),
    ("A-1", "2", "2017-09-19 00:07:03", "OH"),
    ("A-2", "3", "2020-02-29 23:59:59.000000000", "CA"),
    ("A-3", "4", "2021-03-15 02:30:00", None),
    ("A-4", "1", "2021-03-10 02:30:00", "??"),
    ("A-5", " 2", "2021-02-29 10:00:00", "CA"),
    ("A-6", "3", "2021-3-5 10:00:00", "ca"),
    ("A-7", "3", "2021-03-05T10:00:00", ""),
    ("A-8", "3", "2021-03-05 25:00:00", "CA"),
    (None, None, None, None),
]

TWEET_LINES = [
    tweet_line("1", "7", " ¡SISMO fuerte! ", "Talca"),
    tweet_line("1", "7", " ¡SISMO fuerte! ", "Talca"),
    tweet_line("1", "8", "otro texto", "Curicó"),
    tweet_line("2", "NULL", "earthquakes ", "Talca"),
    tweet_line("NULL", "8", "temblor", "Talca"),
    tweet_line("NULL", "8", "temblor"),
    tweet_line("3", "8", "terremoto", ""),
    tweet_line("4", "9", "lluvia", seen="2021-02-30 10:00:00"),
    tweet_line("5", "9", "con\ttabulador"),
    tweet_line("6", "8", "sismo", "Talca") + "\t\t",
    "",
    "\t\t",
]

USER_LINES = [
    user_line("7", "siete", "1", "1"),
    user_line("7", "siete_nuevo", "2"),
    user_line("8", "ocho", "NULL"),
    user_line("NULL", "nadie", "0", "1"),
    "roto",
]

RECORDS = [
    record(0, 0, "7", "SISMO y temblor"),
    record(1, 1, "7", "Earthquakes"),
    record(2, 4.99, "8", "otro sismo"),
    record(3, 5.02, "NULL", "terremoto"),
    record(4, 10, "9", "lluvia y más lluvia"),
    record(5, 70.05, "", "sismo"),
    record(6, 71.05, "9", "sol"),
    record(0, -3000, "404", "sismo tardío", partition=1),
    ("tweets", 1, 7, *record(0, 0, "7", "SISMO y temblor")[3:]),
    ("tweets", 1, 8, None, None, event_time(1)),
    ("tweets", 1, 9, None, None, event_time(1)),
    ("tweets", 1, 10, "null", 'quake %s "cut"', event_time(1)),
]

CALLS = [
    (1, "upsert", "ana", "Ana", "host-a", 1),
    (1, "upsert", "ana", "Ana", "host-a", 1),
    (2, "upsert", "Ana", "Other", "host-b", -1),
    (3, "remove", "bob", None, None, None),
    (4, "upsert", None, "Nobody", "host-c", 3),
    (5, "ping", "ana", None, None, None),
    (5000, "upsert", "ana", None, "host-d", None),
    (5001, "upsert", "", "Empty", "host-e", 5),
    (2**33, "remove", "Ana", "Stale", "host-f", 6),
    (2**33 + 1, "remove", "", None, None, None),
    (2**34, "upsert", "", "Again", "host-g", 7),
]

EDGE_CASE_TABLES = {
    "abstract_triples": TRIPLES[::-1],
    "directory_changes": CALLS[::-1],
    "documents": list(enumerate(["a a a\na", "a a a\na", "Uno", "", None, "b. A, a"])),
    "film_lists": FILM_LISTS[::-1],
    "phrase_queries": list(enumerate(PHRASES)),
    "road_accidents": ACCIDENTS,
    "search_log": list(
        enumerate(["rio", "RIO rio azul", "río", "montte", "zzzz", None, ""])
    ),
    "search_queries": list(enumerate(SEARCHES)),
    "star_roles": CREDITS,
    "title_ratings": RATINGS,
    "tweet_dump": [
        *make_numbered_lines("wide", TWEET_LINES, start=3)[::-1],
        *make_numbered_lines("narrow", ["a\tb", TWEET_LINES[0]]),
    ],
    "tweet_topic": RECORDS,
    "user_dump": [
        *make_numbered_lines("a", USER_LINES, step=9),
        *make_numbered_lines("b", [user_line("8", "ocho_nuevo", "5") + "\tx"]),
    ],
    "wiki_articles": ARTICLES[::-1],
    "wiki_links": LINKS,
}
