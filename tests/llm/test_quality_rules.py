"""Test the quality rules against a Python reference and texts that each violate one rule. All texts are synthetic."""

import random

from millrace.llm.quality_rules import Rule, apply_rules, drop_rejected
from tests.llm.plain import compute_base_quality_counts
from tests.llm.support import (
    DOCS_SCHEMA,
    corpus,
    generate_text,
    is_jvm_only_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_tuples

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_base_counts_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a",
        "A",
        "b",
        "😀",
        "#",
        "<",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\x1c",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)
    ]
    texts = [
        None,
        "",
        " \n\t\n \n",
        "a a a a",
        "x\nx\n x",
        generate_text(200_000, 1),
        "ab " * 100_000,
        *random_texts,
    ]
    rows = [*enumerate(texts), (None, "a b"), (None, "a b")]
    result = apply_rules(make_df(spark, rows, DOCS_SCHEMA)).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_same_rows(
        result, [(doc_id, *compute_base_quality_counts(text)) for doc_id, text in rows]
    )


def test_each_rule_rejects_violating_text(spark):
    words = generate_text(90, 2).split()
    lines = [" ".join(words[start : start + 9]) for start in range(0, 90, 9)]

    def suffix_every_third_word(suffix: str) -> str:
        return " ".join(
            word + suffix * (index % 3 == 0) for index, word in enumerate(words)
        )

    violations = {
        "n_words": generate_text(49, 3),
        "repeat_word_ratio": " ".join(words * 2),
        "mean_word_length": suffix_every_third_word("z" * 40),
        "symbol_ratio": suffix_every_third_word("#"),
        "exclamation_ratio": suffix_every_third_word("!"),
        "stop_word_ratio": " ".join(words).upper(),
        "dup_line_char_ratio": "\n".join(f"{line}\n{'y' * 20:<80}" for line in lines),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    result = apply_rules(
        corpus(spark, [*violations.values(), "\n".join(lines)])
    ).orderBy("doc_id")
    assert collect_tuples(result.select("failed_rules", "kept")) == [
        *[((rule,), False) for rule in violations],
        ((), True),
    ]


def test_thresholds_are_inclusive(spark):
    passage = generate_text(15, 4)
    half_repeated = f"{passage} {generate_text(30, 5)} {passage}"
    assert compute_base_quality_counts(half_repeated)[4] == 30
    assert (
        drop_rejected(corpus(spark, [generate_text(50, 6), half_repeated])).count() == 2
    )


def test_custom_rules_replace_defaults_but_not_base_rules(spark):
    docs = corpus(
        spark,
        [generate_text(10, 7), generate_text(60, 7).upper(), generate_text(80, 7)],
    )
    assert collect_tuples(
        drop_rejected(docs, [Rule("n_words", high=70)]).select("doc_id")
    ) == [(1,)]


def test_preserves_extra_columns_and_replaces_conflicting_ones(spark):
    docs = with_conflicting_columns(
        corpus(spark, [generate_text(60, 8)]), "kept", "N_Words"
    )
    row = apply_rules(docs).first()
    assert (row.kept, row.n_words, row.row, row["a.b"]) == (True, 60, "mine", "mine")
    assert drop_rejected(docs).collect() == docs.collect()


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(corpus(spark, [])).collect() == []


def test_plan_is_jvm_only_projection_with_single_split(spark, odd_folder):
    result = apply_rules(spark.read.parquet(f"{odd_folder}/documents.parquet"))
    plan = get_physical_plan(result)
    assert (
        is_jvm_only_plan(result) and "Exchange" not in plan and "Generate" not in plan
    )
    assert plan.count("split(") == 1
