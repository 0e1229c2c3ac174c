"""Spans that may be personal data, and the features by which they are judged. All of it is built-in functions.

Generators aim at recall, and their spans may overlap. Their patterns are possessive and start only where a run of
characters does, so they take linear time and no stack on any text.
"""

import json
import operator
from collections.abc import Sequence
from string import digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.arrays import let, prefix_scan, total

# The kinds, in the order in which spans with one start are listed, and the words that announce each.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|courriel|correo",
    "ip": "ip|ipv[46]|address|host|server|client|login",
    "card": "card|visa|mastercard|amex|cc|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "token|secret|password|passwd|pwd|key|apikey|bearer",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)
# Words that announce a number or code which identifies no person.
NON_PII_KEYWORDS = "order|invoice|ref|reference|isbn|serial|sku|part|tracking|version|build|commit|checksum|sha|md5|total"
_SECRET_PREFIX = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk-|[sr]k_live_|xox[abp]-"
_CONTEXT_CHARACTERS = 32
_GENERATORS_SCHEMA = "array<struct<kind: string, clues: array<string>, pattern: string, is_base: boolean>>"


class CandidateGenerator(NamedTuple):
    """A pattern for one kind. It is only tried on texts that hold one of the ``clues``.

    A match of a base generator that passes the check of its kind is personal data whatever the trees say.
    """

    kind: str
    clues: Sequence[str]
    pattern: str
    is_base: bool = False


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_HEX = "[0-9A-Fa-f]"
_OBFUSCATED_SEPARATOR = r" ?[\[({{](?i:{})[\])}}] ?"
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateGenerator(
        "ip", digits, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True
    ),
    CandidateGenerator("card", digits, r"[0-9](?:[ -]?[0-9]){11,}+", True),
    CandidateGenerator("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email",
        "[({",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_OBFUSCATED_SEPARATOR.format('at')}[\w-]++(?:(?:\.|{_OBFUSCATED_SEPARATOR.format('dot')})[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", rf"(?<![\w:])(?:{_HEX}{{1,4}}+::?+){{1,7}}+{_HEX}{{1,4}}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        digits,
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        digits,
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)(?:[0-9]{2,4}[ .-]?){1,3}[0-9]{2,4}+",
    ),
    CandidateGenerator(
        "phone",
        "+",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{3,4}){2}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", digits, r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        digits,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", digits, r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"
    ),
    CandidateGenerator("secret", ("AKIA", "ASIA"), r"(?<!\w)A[KS]IA[A-Z]{16}(?!\w)"),
    CandidateGenerator("secret", "=:", r"""(?<=[=:] ?["'])[^\s"']{6,200}+(?=["'])"""),
    CandidateGenerator(
        "birth_date",
        digits,
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})",
    ),
)


def _find_matches(text: Column, generator: Column) -> Column:
    """The matches with their places, which follow from the lengths of the matches and of the gaps between them."""

    def place(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]

        def describe(end: Column, at: Column) -> Column:
            return F.struct(
                generator["kind"].alias("kind"),
                generator["is_base"].alias("is_base"),
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.right(gaps[at], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[at + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            )

        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(prefix_scan(steps, operator.add), describe)

    def with_gaps(values: Column) -> Column:
        # Most patterns match nowhere, and then the text is searched only once.
        gaps = F.when(F.size(values) > 0, F.split(text, generator["pattern"]))
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    return let(
        let(F.regexp_extract_all(text, generator["pattern"], 0), with_gaps), place
    )


def candidates(text: Column) -> Column:
    """An array of ``kind``, ``is_base``, ``start``, ``end``, the ``value``, and the text ``before`` and ``after``."""
    rows = json.dumps(
        [
            generator._replace(clues=list(generator.clues))._asdict()
            for generator in GENERATORS
        ]
    )
    table = F.from_json(F.lit(rows), _GENERATORS_SCHEMA)
    clues = F.lit(
        sorted({clue for generator in GENERATORS for clue in generator.clues})
    )

    def generate(present: Column) -> Column:
        promising = F.filter(
            table, lambda generator: F.arrays_overlap(present, generator["clues"])
        )
        return F.flatten(
            F.transform(promising, lambda generator: _find_matches(text, generator))
        )

    return let(F.filter(clues, lambda clue: text.contains(clue)), generate)


def _count_chars(value: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{characters}]+", ""))


def _passes_luhn(value: Column) -> Column:
    backwards = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        backwards,
        lambda digit, at: F.when(at % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return total(terms) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def append(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0), F.lit(0), append
        )
        == 1
    )


def is_well_formed(candidate: Column) -> Column:
    """Whether a value passes the check of its kind: its checksum, its ranges or its number of digits."""
    value = candidate["value"]
    dotted = F.forall(
        F.split(value, r"\."), lambda part: part.try_cast("double") <= 255
    )
    checks = {
        "ip": F.when(
            value.contains(":"), value.contains("::") | (_count_chars(value, ":") == 7)
        ).otherwise(dotted),
        "card": _count_chars(value, "0-9").between(12, 19) & _passes_luhn(value),
        "phone": _count_chars(value, "0-9").between(9, 15),
        "ssn": ~value.rlike(r"^(?:000|666|9)|^[0-9]{3}\D?00|0000$"),
        "iban": _passes_mod_97(value),
        "secret": value.rlike(f"^(?:{_SECRET_PREFIX})"),
    }
    return F.coalesce(
        *[F.when(candidate["kind"] == kind, check) for kind, check in checks.items()],
        F.lit(True),
    )


def _cue_pattern(cues: str) -> str:
    """One of the words, and after it at most one more."""
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++)?\P{{L}}*+$"


def features(candidate: Column) -> Column:
    """An array of doubles that describes a candidate: a flag for each of the kinds, its format and its context."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    of_format = [
        is_well_formed(candidate),
        F.length(value),
        *[
            _count_chars(value, characters)
            for characters in ("0-9", "a-z", "A-Z", " ", "-", ".")
        ],
        F.regexp_count(value, F.lit("[0-9]+")),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        F.size(F.array_distinct(F.split(value, ""))),
        *[
            value.rlike(pattern)
            for pattern in (r"^\+", r"\(", "^0", "^[2-6]", f"^{_HEX}++$")
        ],
    ]
    of_context = [
        F.coalesce(
            *[
                F.when(kind == name, before.rlike(_cue_pattern(cues)))
                for name, cues in CONTEXT_KEYWORDS.items()
            ]
        ),
        before.rlike(_cue_pattern(NON_PII_KEYWORDS)),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:[\w#$€£+]|[0-9)][ .,:/-]|\w[/-])\z"),
        after.rlike(r"^(?:\w|[.,:/-]\w)"),
        after.rlike(r"^ [0-9]{1,4}\b(?!\.[0-9])"),
    ]
    of_kind = [kind == name for name in PII_KINDS]
    return F.array(
        *[feature.cast("double") for feature in (*of_kind, *of_format, *of_context)]
    )
