"""Rule-based quality filtering: a table of thresholds compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher", 2021,
appendix A. Filtering runs entirely in the JVM and requires no shuffle.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import let, total
from millrace.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    text_or_empty,
    with_struct_fields,
    words,
)


@dataclass(frozen=True)
class Rule:
    """Inclusive lower and upper bounds for a quality metric. A bound of ``None`` is not checked."""

    measure: str
    low: float | None = None
    high: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        """Return a boolean column that is true when the metrics struct violates this rule."""
        limits = ((operator.lt, self.low), (operator.gt, self.high))
        violations = [
            compare(metrics[self.measure], bound)
            for compare, bound in limits
            if bound is not None
        ]
        return reduce(operator.or_, violations, F.lit(False))


# Always enforced, regardless of which other rules are configured.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_word_ratio", high=0.5))
RULES = (
    Rule("mean_word_length", low=2.5, high=12),
    Rule("symbol_ratio", high=0.25),
    Rule("exclamation_ratio", high=0.25),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_char_ratio", high=0.5),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    a and are as be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les pas pour que qui sur un une
    con del el es las lo los no para por se su una y
    """.split())

_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = rf"\A{WHITESPACE_PATTERN}*+[-*•‣◦▪]{WHITESPACE_PATTERN}"
_WINDOW = 3
_PLACE_BITS = 32


def _filter_adjacent_duplicates(sorted_array: Column, key_func) -> Column:
    """Keep the elements of a sorted array that have the same key as the previous or next element."""
    return let(
        sorted_array,
        lambda items: F.filter(
            items,
            lambda item, i: (key_func(F.get(items, i - 1)) == key_func(item))
            | (key_func(F.get(items, i + 1)) == key_func(item)),
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram's hash and position are first packed into a
    long and sorted. Only n-grams with matching hashes are then compared as strings.
    """
    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - (_WINDOW - 1), F.lit(0))
    )

    def ngram_at(position: Column) -> list[Column]:
        return [tokens[position + offset] for offset in range(_WINDOW)]

    def unpack(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_PLACE_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(position)).alias("window"),
            position.alias("place"),
        )

    def non_overlapping_lengths(positions: Column) -> Column:
        return F.transform(
            positions,
            lambda position, i: F.least(
                position - F.get(positions, i - 1), F.lit(_WINDOW)
            ),
        )

    hashed = F.transform(
        start_tokens,
        lambda _, i: F.shiftleft(F.hash(*ngram_at(i)).cast("long"), _PLACE_BITS) + i,
    )
    candidates = _filter_adjacent_duplicates(
        F.sort_array(hashed), lambda packed: F.shiftright(packed, _PLACE_BITS)
    )
    repeated = _filter_adjacent_duplicates(
        F.sort_array(F.transform(candidates, unpack)), lambda item: item["window"]
    )
    return total(let(F.sort_array(repeated["place"]), non_overlapping_lengths))


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_chars(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def build_counts(parsed: Column) -> Column:
        tokens, lines = parsed["tokens"], parsed["lines"]
        counts = {
            "n_words": F.size(tokens),
            "word_chars": count_chars(tokens),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_stop_words": F.size(
                F.filter(tokens, lambda word: word.isin(*stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "line_chars": count_chars(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "distinct_line_chars": count_chars(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.struct(words(text).alias("tokens"), lines_with_words.alias("lines")),
        build_counts,
    )


def _compute_metrics(counts: Column) -> Column:
    ratios = {
        "mean_word_length": (counts["word_chars"], "n_words"),
        "symbol_ratio": (counts["n_symbols"], "n_words"),
        "exclamation_ratio": (counts["n_exclamations"], "n_words"),
        "stop_word_ratio": (counts["n_stop_words"], "n_words"),
        "repeat_word_ratio": (counts["n_repeat_words"], "n_words"),
        "dup_line_ratio": (counts["n_dup_lines"], "n_lines"),
        "dup_line_char_ratio": (
            counts["line_chars"] - counts["distinct_line_chars"],
            "line_chars",
        ),
        "bullet_line_ratio": (counts["n_bullet_lines"], "n_lines"),
        "ellipsis_line_ratio": (counts["n_ellipsis_lines"], "n_lines"),
    }
    output_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    return F.struct(
        *[counts[name].alias(name) for name in output_counts],
        *[
            (numer / F.greatest(counts[denom], F.lit(1))).alias(name)
            for name, (numer, denom) in ratios.items()
        ],
    )


def compile_rules(
    text: Column, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Build a single struct expression containing a text's quality metrics and rule results."""

    def evaluate_rules(metrics: Column) -> Column:
        def get_failed_rules(rule_set: Sequence[Rule]) -> Column:
            return F.array_compact(
                F.array(
                    *[
                        F.when(rule.is_broken(metrics), rule.measure)
                        for rule in rule_set
                    ]
                )
            )

        failed_rules = get_failed_rules([*BASE_RULES, *rules])
        return (
            metrics.withField("failed_rules", failed_rules)
            .withField("base_failed", F.size(get_failed_rules(BASE_RULES)) > 0)
            .withField("kept", F.size(failed_rules) == 0)
        )

    return let(let(_counts(text, stop_words), _compute_metrics), evaluate_rules)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics computed over each full text, plus ``failed_rules``, ``base_failed`` and ``kept``.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line. ``n_repeat_words`` counts the words in repeated trigrams, including the first occurrence. Stop words
    are matched in both lowercase and capitalised form.

    Rows are evaluated independently, so duplicate rows get the same result. Null text is treated as empty: its counts
    and ratios are 0, and it fails the minimum word count. The default rules set no maximum length, and thresholds are
    inclusive. Existing columns are preserved unless an added column has the same name. Empty input gives empty output.
    """
    return with_struct_fields(docs, compile_rules(text_or_empty(), rules, stop_words))


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that ``apply_rules`` marks as ``kept``, without adding any columns."""
    return docs.filter(compile_rules(text_or_empty(), rules, stop_words)["kept"])
