"""Build a user directory from a change log of upserts and removals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.plans.checkpoints import checkpoint
from millrace.plans.scans import first_after, last_before, scan_short_groups

UPSERT = "upsert"
REMOVE = "remove"
DETAIL_COLUMNS = ("realname", "host_name", "port")


def _is_valid_change() -> Column:
    return F.coalesce(
        F.col("username").isNotNull() & F.col("op").isin(UPSERT, REMOVE), F.lit(False)
    )


def refused_calls(changes: DataFrame) -> DataFrame:
    """Return the changes rejected for a null username or an unknown operation."""
    return changes.filter(~_is_valid_change())


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the entry with the highest ``last_seq`` per username, regardless of input order."""
    latest = F.max_by(F.struct("present", *DETAIL_COLUMNS, "last_seq"), "last_seq")
    return (
        entries.groupBy("username")
        .agg(latest.alias("latest"))
        .select("username", "latest.*")
    )


def get_latest_entries(changes: DataFrame) -> DataFrame:
    """Return each user's state after their latest valid change.

    Removed users are kept as tombstones (``present`` is false), so an older upsert cannot restore them.
    """
    is_upsert = F.col("op") == UPSERT
    details = [F.when(is_upsert, F.col(name)).alias(name) for name in DETAIL_COLUMNS]
    return latest_entries(
        changes.filter(_is_valid_change()).select(
            "username",
            is_upsert.alias("present"),
            *details,
            F.col("seq").alias("last_seq")
        )
    )


def get_current_state(changes: DataFrame) -> DataFrame:
    """Return the currently registered users, each with the ``seq`` of their latest upsert."""
    return (
        get_latest_entries(changes)
        .filter("present")
        .select("username", *DETAIL_COLUMNS, F.col("last_seq").alias("seq"))
    )


def classify_changes(changes: DataFrame) -> DataFrame:
    """Return each change's ``outcome`` and, for an upsert, the ``seq`` that superseded it as ``ended_seq``.

    An outcome depends only on the user's previous change, so even a hot key can be replayed in parallel.
    """
    distinct_changes = checkpoint(changes.select("seq", "username", "op").distinct())
    is_upsert = F.col("op") == UPSERT
    folds = {
        "was_present": last_before(is_upsert),
        "next_seq": first_after(F.col("seq")),
    }
    replayed = scan_short_groups(
        distinct_changes.filter(_is_valid_change()), "seq", ["username"], folds
    )
    outcome = (
        F.when(is_upsert & F.col("was_present"), "replaced")
        .when(is_upsert, "created")
        .when(F.col("was_present"), "removed")
        .otherwise("absent")
    )
    accepted = replayed.select(
        "seq",
        "username",
        outcome.alias("outcome"),
        F.when(is_upsert, F.col("next_seq")).alias("ended_seq"),
    )
    rejected = refused_calls(distinct_changes).select(
        "seq", "username", F.lit("refused").alias("outcome")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
