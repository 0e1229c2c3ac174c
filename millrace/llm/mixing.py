"""Mix sources according to target weights, with exact word counts.

Each document gets a pseudorandom hash key. Within each source, keys are range-sorted to compute a cumulative word
count. A source is included in full for as many epochs as fit its budget, then up to the cutoff key at which the
cumulative count reaches the remaining budget. Only keys and counts are shuffled: texts are compared with their
source's cutoff in their existing partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN, text_or_empty
from millrace.plans.checkpoints import checkpoint_as_table, attach_observation
from millrace.plans.joins import Lookup
from millrace.plans.ranking import number_rows
from millrace.session import get_shuffle_partitions

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_RANGES_PER_PARTITION = 4


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("pos") - 1) % len(weights)).cast("int"),
    )
    return (
        lambda sources: number_rows(sources, [F.asc_nulls_last("source")])
        .withColumn("weight", weight)
        .drop("pos")
    )


def _with_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add ``target``, each source's weighted share of the budget, redistributing the shortfall of capped sources."""
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        stats = sources.agg(
            F.count_if(is_capped).alias("full_sources"),
            (
                F.sum("source_size") * float(share)
                - F.sum(F.when(is_capped, max_words).otherwise(0))
            ).alias("open_words"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
            F.count_if(weight.isNull() | (weight < 0)).alias("bad_weights"),
        ).first()
        if stats.bad_weights:
            raise ValueError("every source needs a weight of zero or more")
        if stats.full_sources <= num_capped or not stats.open_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            )
        words_per_weight = stats.open_words / stats.open_weight
        num_capped = stats.full_sources


def _with_word_offsets(df: DataFrame, key_column: str) -> DataFrame:
    """Add ``before``, the sum of ``size`` over rows in the same ``group`` with a smaller hash in ``key_column``.

    Hashes are uniform, so equal-width ranges are balanced and the range sort needs no sampling. Each range is summed
    by its own task and offset by the totals of the preceding ranges.
    """
    range_bits = (
        get_shuffle_partitions(df.sparkSession) * _RANGES_PER_PARTITION
    ).bit_length()
    bucketed = df.withColumn("range", F.shiftright(key_column, 64 - range_bits))
    range_totals = bucketed.groupBy("group", "range").agg(F.sum("size").alias("size"))

    def exclusive_prefix_sum(order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    range_offsets = range_totals.select(
        "group", "range", exclusive_prefix_sum("range", "group").alias("start")
    )
    joined = bucketed.join(range_offsets.hint("merge"), ["group", "range"])
    return joined.select(
        *df.columns,
        (F.col("start") + exclusive_prefix_sum(key_column, "group", "range")).alias(
            "before"
        ),
    )


def _with_shuffle_key(
    docs: DataFrame, seed: int, *extra_columns: Column | str
) -> DataFrame:
    # Wrap the source in a struct, which is never null, to make the join key null-safe.
    group = F.struct(F.col("source").cast("string").alias("source"))
    return docs.select(
        group.alias("group"),
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("key"),
        *extra_columns,
    )


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def _first_words(text: Column, count: Column) -> Column:
    return F.concat_ws(
        "",
        F.slice(
            F.regexp_extract_all(
                text, F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
            ),
            1,
            count.cast("int"),
        ),
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources, created by ``plan_mix``."""

    docs: DataFrame
    seed: int
    sizes: DataFrame
    cuts: Lookup
    cuts_repeated_rows: bool

    def allocation(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` per input row."""
        sampled_words = F.col("copies") * F.col("size") + F.col("cut_to")
        allocated = self._with_shares(self.sizes)
        return allocated.select(
            "doc_id",
            "group.source",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
        )

    def documents(self, epoch_column: str | None = None) -> DataFrame:
        """Return each document once per epoch that samples it, with the zero-based epoch in ``epoch_column`` if set.

        The document at a source's cutoff is truncated after its last sampled word. Documents without words are dropped.
        """
        text = text_or_empty("row.text")
        non_empty_docs = _with_shuffle_key(
            self.docs, self.seed, F.struct("*").alias("row")
        ).filter(text.rlike(WORD_PATTERN))
        allocated = self._with_shares(
            non_empty_docs.withColumn("size", _word_count(text))
        )
        epochs = F.array_repeat(
            F.lit(0), (F.col("copies") + F.signum("cut_to")).cast("int")
        )
        output_text = F.when(F.col("epoch") < F.col("copies"), text).otherwise(
            _first_words(text, F.col("cut_to"))
        )
        output_row = F.col("row").withField("text", output_text)
        if epoch_column:
            output_row = output_row.withField(epoch_column, F.col("epoch"))
        exploded = allocated.select(
            "row", "copies", "cut_to", F.posexplode(epochs).alias("epoch", "unused")
        )
        return exploded.select(output_row.alias("row")).select("row.*")

    def _with_shares(self, keyed_df: DataFrame) -> DataFrame:
        """Add ``copies``, each row's number of full copies, and ``cut_to``, the word count of its partial copy."""
        joined = self.cuts.join_to(keyed_df, ["group"])
        key = F.col("key")
        cutoff_key = F.col("cut_key")
        size = F.col("size")
        with_offsets = joined.withColumn("before", F.lit(0))
        if self.cuts_repeated_rows:
            # Duplicate rows share a key, so those at the cutoff need a tie-breaker to split the remaining words.
            ties = joined.filter(key == cutoff_key).withColumn(
                "tie", F.xxhash64(F.monotonically_increasing_id())
            )
            ties = _with_word_offsets(checkpoint_as_table(ties, "ties"), "tie").drop(
                "tie"
            )
            with_offsets = with_offsets.filter(~key.eqNullSafe(cutoff_key)).unionByName(
                ties
            )
        remaining = F.when(key == cutoff_key, F.col("cut_words") - F.col("before"))
        return with_offsets.withColumns(
            {
                "copies": F.col("epochs")
                + F.when((key < cutoff_key) | (remaining >= size), 1).otherwise(0),
                "cut_to": F.when(
                    (remaining > 0) & (remaining < size), remaining
                ).otherwise(0),
            }
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``share`` times the word count of ``docs``, split across ``source`` values by weight.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. Each
    source contributes exactly its target, rounded to whole words. The result depends on the seed and the rows, but not
    on row order or partitioning.

    Null is treated as a regular source. Null texts count as zero words, and a source without words contributes nothing.
    Null ids are allowed, and duplicate rows count separately. A text longer than its source's entire target is
    truncated as usual. Extra columns pass through regardless of name, and empty input produces an empty mix.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs cannot be negative")
    sizes = checkpoint_as_table(
        _with_shuffle_key(
            docs, seed, "doc_id", _word_count(text_or_empty()).alias("size")
        ),
        "sizes",
    )
    sources = checkpoint_as_table(
        sizes.groupBy("group.source").agg(F.sum("size").alias("source_size")), "sources"
    )
    budget = F.least(
        F.round("target").cast("long"),
        F.floor(F.col("source_size") * float(max_epochs)),
    )
    words_per_epoch = F.greatest("source_size", F.lit(1))
    budgets = Lookup.of(
        _with_source_targets(
            checkpoint_as_table(weighting(sources), "weights"), share, max_epochs
        ).select(
            F.struct("source").alias("group"),
            "source_size",
            "target",
            F.floor(budget / words_per_epoch).alias("epochs"),
            (budget % words_per_epoch).alias("rest"),
        )
    )
    key_totals = sizes.groupBy("group", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    remaining_words = F.col("rest") - F.col("before")
    cutoffs = (
        budgets.join_to(_with_word_offsets(key_totals, "key"), ["group"])
        .filter(remaining_words.between(1, F.col("size")))
        .select(
            "group",
            F.col("key").alias("cut_key"),
            remaining_words.alias("cut_words"),
            "rows",
        )
    )
    cutoffs, observation = attach_observation(
        budgets.rows.join(cutoffs, "group", "left"),
        repeated=F.count_if(F.col("rows") > 1),
    )
    return MixPlan(
        docs,
        seed,
        sizes,
        Lookup.of(cutoffs.drop("rows")),
        bool(observation.get["repeated"]),
    )


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan the default mix: 150% of the word count, round-robin weights 5, 2 and 1, and up to two epochs per source."""
    return plan_mix(docs, round_robin_weights((5, 2, 1)), share=1.5, max_epochs=2)
