"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan

DOCS_SCHEMA = "doc_id bigint, text string"
DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words mixed with some English stop words."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("bdeiklmnorstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
    return " ".join(
        word if rng.random() < 0.8 else rng.choice(["the", "of", "and"])
        for word in random_words
    )


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, columns that collide with operator internals, a dotted column name and a map column."""
    conflicting_names = (
        "row",
        "row_key",
        "key",
        "count",
        "name",
        "size",
        "group",
        "place",
        "copy",
        "_slice",
        "_slices",
        "a.b",
    )
    extra_cols = [
        F.lit("mine").alias(name)
        for name in dict.fromkeys([*names, *conflicting_names])
    ]
    return docs.select(
        "*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("properties")
    )


def is_jvm_only_plan(df: DataFrame) -> bool:
    """Return True if the physical plan contains no Python execution nodes."""
    return not re.search(r"EvalPython|InPandas|InArrow", get_physical_plan(df))
