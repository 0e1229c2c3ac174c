"""Rating statistics for TV series, aggregated from episode scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.titles import TV_SERIES, title_key, title_label
from millrace.operators.credits import filter_by_title_type

# Captures the season number from an episode name such as "Pilot (#1.1)".
_SEASON = r"\(#([0-9]+)\.[0-9]+\)"


def series_episodes(ratings: DataFrame, merge_namesakes: bool = False) -> DataFrame:
    """Return ``series``, ``episode`` and ``score`` for every rated episode, excluding mini-series.

    A series is labelled ``title#year#numeral``. With ``merge_namesakes`` the label is ``title#year``,
    which merges series that share a title and year.
    """
    series = title_label(title_key(), "#", numeral=not merge_namesakes)
    return (
        filter_by_title_type(ratings, TV_SERIES)
        .select(series.alias("series"), "episode", "score")
        .filter(F.col("episode").isNotNull() & F.col("score").isNotNull())
    )


def series_averages(ratings: DataFrame, merge_namesakes: bool = False) -> DataFrame:
    """Compute each series' ``avg_rating``: its mean episode score, not weighted by votes."""
    return (
        series_episodes(ratings, merge_namesakes)
        .groupBy("series")
        .agg(F.avg("score").alias("avg_rating"))
    )


def series_summary(ratings: DataFrame) -> DataFrame:
    """Return each series' top episode, its score and the mean score. Ties are broken by ascending episode name."""
    top_episode = F.min(F.struct(-F.col("score"), "episode"))
    return (
        series_episodes(ratings)
        .groupBy("series")
        .agg(
            top_episode["episode"].alias("best_episode"),
            F.max("score").alias("best_rating"),
            F.avg("score").alias("avg_rating"),
        )
    )


def season_averages(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``avg_rating`` per series and ``season`` (null for unnumbered episodes)."""
    season = F.nullif(F.regexp_extract("episode", _SEASON, 1), F.lit("")).try_cast(
        "int"
    )
    return (
        series_episodes(ratings)
        .groupBy("series", season.alias("season"))
        .agg(F.count("*").alias("n_ratings"), F.avg("score").alias("avg_rating"))
    )
