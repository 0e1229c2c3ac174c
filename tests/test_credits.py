"""The grammar of credit strings. All credits here are made up, and many are damaged on purpose."""

import random
import re

from pyspark.sql import functions as F

from millrace.functions.fields import TRIM_CHARS
from millrace.operators.credits import CREDIT_FIELDS, YEAR_MARKER, parse_credits
from tests.support import make_df, collect_tuples

FRAGMENTS = [
    *("Río", "😀", " ", " ", "\t", "\u2028", '"', "7", "-", "/"),
    *(
        "(1999)",
        "(2004/IV)",
        "(1899/)",
        "(2010X)",
        "(1700)",
        "(????",
        "(????)",
        "(????/II)",
    ),
    *("(TV)", "(V)", "(VG)", "(mini", "<3>", "[Ana]", "{Pilot}", *"()[]{}<>"),
]


def parse_with_spark(spark, credits: list[str | None]) -> dict[str, tuple]:
    parsed_df = parse_credits(
        make_df(spark, zip(credits), "credit string"), F.col("credit")
    )
    return dict(collect_tuples(parsed_df.select("credit", F.struct(*CREDIT_FIELDS))))


def reference_parse(credit: str) -> tuple | None:
    credit = credit.strip(TRIM_CHARS)
    year_match = [
        re.search(r"\(\?{4}[^)]*\)", credit),
        *re.finditer(YEAR_MARKER, credit),
    ][-1]
    if not year_match:
        return None
    raw_title = credit[: year_match.start()]
    details = credit[year_match.end() :]
    is_quoted = credit.startswith('"')
    title = raw_title[1:-2] if is_quoted else raw_title[:-1]

    def extract_between(brackets: str) -> str | None:
        text, closing_bracket, _ = details.partition(brackets[0])[2].partition(
            brackets[1]
        )
        return text if closing_bracket else None

    kind_by_tag = {
        "(TV)": "TV_MOVIE",
        "(V)": "VIDEO_MOVIE",
        "(VG)": "VIDEO_GAME",
        "": "THEATRICAL_MOVIE",
    }
    kind = next(kind for tag, kind in kind_by_tag.items() if tag in details)
    if is_quoted:
        kind = "TV_MINI_SERIES" if "(mini" in credit else "TV_SERIES"
    year = None if "?" in year_match[0] else int(year_match[0][1:5])
    numeral = year_match[0][:-1].partition("/")[2] if "/" in year_match[0] else None
    billing = (
        int(extract_between("<>"))
        if re.fullmatch("-?[0-9]+", extract_between("<>") or "")
        else None
    )
    return (
        (
            title,
            year,
            numeral,
            kind,
            extract_between("{}") if is_quoted else None,
            billing,
            extract_between("[]"),
        )
        if title
        else None
    )


def test_parses_valid_credits_and_drops_malformed_ones(spark):
    expected = {
        "Blue River (1999/II) (TV) [Ana] <3>": (
            "Blue River",
            1999,
            "II",
            "TV_MOVIE",
            None,
            3,
            "Ana",
        ),
        ' "Harbor" (2004) {Pilot (#1.1)}': (
            "Harbor",
            2004,
            None,
            "TV_SERIES",
            "Pilot (#1.1)",
            None,
            None,
        ),
        '"Tides" (2010) (mini)': (
            "Tides",
            2010,
            None,
            "TV_MINI_SERIES",
            None,
            None,
            None,
        ),
        "Lost Reel (????) (V) {x} <1st>": (
            "Lost Reel",
            None,
            None,
            "VIDEO_MOVIE",
            None,
            None,
            None,
        ),
        "Game (????) (1999II) (VG) [": (
            "Game (????)",
            1999,
            None,
            "VIDEO_GAME",
            None,
            None,
            None,
        ),
        "Twice (1990) [Old (1985)]": (
            "Twice (1990) [Old",
            1985,
            None,
            "THEATRICAL_MOVIE",
            None,
            None,
            None,
        ),
    }
    malformed = [
        "No Year",
        "Too Early (1700)",
        "(1999)",
        '"" (1999)',
        "Open (????",
        "",
        None,
    ]
    assert parse_with_spark(spark, [*expected, *malformed]) == expected


def test_random_credits_match_reference_parser(spark):
    rng = random.Random(7)
    credits = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(20_000)
    ]
    expected = {
        credit: fields for credit in credits if (fields := reference_parse(credit))
    }
    assert (
        set(parse_with_spark(spark, credits).items()) ^ set(expected.items()) == set()
    )
