"""Generate synthetic annotated texts for training a PII detector when no real annotations are available.

Each text has filler words around one random value. The value is either PII or a hard negative, and often only the
preceding context distinguishes the two.
"""

import json
import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

ANNOTATION_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# Character set for each template placeholder. All other characters are literals.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "!": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
}
# Template suffixes that request valid check digits.
_LUHN, _MOD_97 = "<luhn>", "<mod97>"
_PLAIN = "plain"
_ANNOUNCED = "announced"
_HARMLESS = "harmless"


class ExampleTemplate(NamedTuple):
    """Value templates for one PII kind, with the contexts that yield positive and negative examples."""

    kind: str
    templates: tuple[str, ...]
    personal_in: tuple[str, ...]
    harmless_in: tuple[str, ...] = ()


_ANYWHERE = (_PLAIN, _ANNOUNCED)
_UNANNOUNCED = (_PLAIN, _HARMLESS)
EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        ("?????.????@??????.com", "????##@????.??.org", "???? [at] ????? [dot] com"),
        _ANYWHERE,
    ),
    ExampleTemplate(
        "email",
        ("??????(at)??????.de", "????.????? {at} ???? {dot} ??? {dot} org"),
        _ANYWHERE,
    ),
    ExampleTemplate(
        "ip",
        (
            "1##.%#.#.1##",
            "%#.1##.%#.%",
            "2~~~:~~~::~~~~",
            ":".join(["~~~~"] * 8),
            "fe80::~~:~~~~",
        ),
        _ANYWHERE,
    ),
    ExampleTemplate(
        "ip",
        ("%#.4##.%.9##", "%.#.%###.##", "1#:3#:4#", "0#:2#", "%:1#", "1#:1#:2#:0#"),
        (),
        _UNANNOUNCED,
    ),
    ExampleTemplate(
        "card",
        (
            f"4{'#' * 14}{_LUHN}",
            f"5### #### #### ###{_LUHN}",
            f"4###-####-####-###{_LUHN}",
        ),
        _ANYWHERE,
    ),
    ExampleTemplate(
        "card",
        (f"37{'#' * 12}{_LUHN}", f"6###.####.####.###{_LUHN}", f"{'#' * 15}{_LUHN}"),
        _ANYWHERE,
    ),
    ExampleTemplate(
        "card", ("4" + "#" * 15, "5### #### #### ####"), (_ANNOUNCED,), _UNANNOUNCED
    ),
    ExampleTemplate(
        "card",
        (
            "#" * 13,
            "#" * 16,
            "#" * 18,
            "#" * 24,
            "978-#-###-#####-#",
            "####-" * 3 + "####",
        ),
        (),
        _UNANNOUNCED,
    ),
    ExampleTemplate(
        "phone",
        ("(%##) %##-####", "+1 (###) %##-####", "+%# ## #### ####", "+%#########"),
        _ANYWHERE,
    ),
    ExampleTemplate(
        "phone",
        ("%##-%##-####", "%##.%##.####", "0% ## ## ## ##", "0%# #### ####"),
        _ANYWHERE,
        (_HARMLESS,),
    ),
    ExampleTemplate(
        "phone",
        ("%#########", "0%## #######", "%##-####", "%## ### ###"),
        (_ANNOUNCED,),
        _UNANNOUNCED,
    ),
    ExampleTemplate(
        "phone",
        ("19##-20##", "%#####", "%###.##", "%# ### ###", "%#", "20##", "%#.######"),
        (),
        _UNANNOUNCED,
    ),
    ExampleTemplate(
        "phone",
        ("+%.##", "+%## ###", "+%# ### ###", "## ## ## ## ## ##", "%" + "#" * 11),
        (),
        _UNANNOUNCED,
    ),
    ExampleTemplate(
        "ssn", ("1##-%#-%###", "4##-%#-%###", "5##-0%-%###"), _ANYWHERE, (_HARMLESS,)
    ),
    ExampleTemplate("ssn", ("2##%#%###", "3## %# %###"), (_ANNOUNCED,), _UNANNOUNCED),
    ExampleTemplate(
        "ssn", ("000-##-####", "9##-##-####", "###-00-####"), (), _UNANNOUNCED
    ),
    ExampleTemplate(
        "iban",
        (f"DE00{'#' * 18}{_MOD_97}", f"GB00 ^^^^ #### #### #### ##{_MOD_97}"),
        _ANYWHERE,
    ),
    ExampleTemplate(
        "iban",
        (f"FR00{' ####' * 5} ###{_MOD_97}", f"NL00^^^^{'#' * 10}{_MOD_97}"),
        _ANYWHERE,
    ),
    ExampleTemplate(
        "iban",
        ("^^##^^^^########", "^^## #### #### ####", "^^" + "#" * 20),
        (),
        _UNANNOUNCED,
    ),
    ExampleTemplate(
        "secret",
        (
            "AKIA^^#^^^^%^^^^^#^^",
            "AKIA" + "^" * 16,
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 47,
        ),
        _ANYWHERE,
    ),
    ExampleTemplate(
        "secret",
        ("~" * 32, "~" * 40, "!" * 40, "~" * 64, "#" + "*" * 23),
        (_ANNOUNCED,),
        _UNANNOUNCED,
    ),
    ExampleTemplate(
        "secret",
        ("???????##", "**********", "??????_????"),
        (_ANNOUNCED,),
        _UNANNOUNCED,
    ),
    ExampleTemplate(
        "secret",
        ("~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~", "???/??????/20##/?????-????"),
        (),
        _UNANNOUNCED,
    ),
    ExampleTemplate(
        "birth_date",
        ("19##-0%-1#", "1#.0%.19##", "%/2#/20##", "20##-1#-0%"),
        (_ANNOUNCED,),
        _UNANNOUNCED,
    ),
)


def _fill_template(template: str, rng: random.Random) -> str:
    body = template.removesuffix(_LUHN).removesuffix(_MOD_97)
    value = "".join(
        rng.choice(_ALPHABETS.get(character, character)) for character in body
    )
    if template.endswith(_LUHN):
        digits = [
            int(character) for character in reversed(value) if character.isdigit()
        ]
        return value + str(
            -sum(digits[1::2] + [sum(divmod(2 * digit, 10)) for digit in digits[::2]])
            % 10
        )
    if template.endswith(_MOD_97):
        number = int(
            "".join(
                str(int(character, 36))
                for character in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        return f"{value[:2]}{98 - number % 97:02d}{value[4:]}"
    return value


def _generate_example(rng: random.Random) -> dict:
    def generate_filler() -> str:
        return " ".join(
            _fill_template("?" * rng.randint(2, 9), rng)
            for _ in range(rng.randint(1, 4))
        )

    spec = rng.choice(EXAMPLE_TEMPLATES)
    context = rng.choice(spec.personal_in + spec.harmless_in)
    keyword = {
        _PLAIN: generate_filler(),
        _ANNOUNCED: CONTEXT_KEYWORDS[spec.kind],
        _HARMLESS: NON_PII_KEYWORDS,
    }[context]
    keyword = rng.choice([str.lower, str.capitalize, str.upper])(
        rng.choice(keyword.split("|")).replace("?", "")
    )
    opening, closing = rng.choice(
        [(" ", "")] * 3
        + [(": ", ""), (" is ", ""), (' = "', '"'), (": '", "'"), ("=", "")]
    )
    prefix = f"{generate_filler()} {keyword}{opening}"
    value = _fill_template(rng.choice(spec.templates), rng)
    suffix = closing + rng.choice(
        [
            "",
            ".",
            f" {generate_filler()}",
            f", {generate_filler()}",
            f". {generate_filler()}",
            f"\n{generate_filler()}",
        ]
    )
    span = {"kind": spec.kind, "start": len(prefix), "end": len(prefix + value)}
    return {
        "text": prefix + value + suffix,
        "spans": [span] if context in spec.personal_in else [],
    }


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` annotated with PII ``spans``."""
    rng = random.Random(seed)
    json_lines = "\n".join(
        json.dumps(_generate_example(rng)) for _ in range(num_examples)
    )
    lines_df = spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(json_lines), "\n")).alias("line")
    )
    return lines_df.select(F.inline(F.array(F.from_json("line", ANNOTATION_SCHEMA))))
