"""Film jobs. Input is raw film lists or TSV credits and ratings, where "null" and -1 mark missing values."""

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.records import is_tsv_safe
from millrace.functions.titles import GOOD_MIN_SCORE, GOOD_MIN_VOTES
from millrace.jobs.reports import (
    Report,
    quarantine_rows,
    export_and_report,
    write_parquet,
)
from millrace.models.movie_scores import CastModel, compute_cast_shares, split_movies
from millrace.operators import costars, film_lists, series
from millrace.operators.credits import display_text
from millrace.operators.film_lists import CAST_HEADER_LINES, RATING_HEADER_LINES
from millrace.operators.lines import FILE_ORDER
from millrace.operators.ratings import good_and_bad_counts, good_movie_counts
from millrace.operators.words import count_order
from millrace.plans.checkpoints import checkpoint
from millrace.sources.delimited import (
    read_complete_tsv,
    read_tsv,
    stream_tsv,
    write_split_by_value,
    write_tsv,
    write_tuples,
)
from millrace.sources.folders import bind_work_folder_to_inputs
from millrace.sources.lines import read_numbered_lines, write_lines
from millrace.sources.schemas import CREDITS, RATINGS
from millrace.sources.stored import TableSpec, Transform
from millrace.streaming import films as streams

_REJECTED_LINES = "file_name string, line_no bigint, reason string, line_text string"


def _read_lists(spark: SparkSession, **paths_by_kind: str | None) -> DataFrame:
    list_dfs = [
        read_numbered_lines(spark, path).withColumn("list_kind", F.lit(kind))
        for kind, path in paths_by_kind.items()
        if path
    ]
    if not list_dfs:
        raise ValueError(f"name at least one list of {' or '.join(paths_by_kind)}")
    return reduce(DataFrame.unionByName, list_dfs)


def _count_by_reason(rejected: DataFrame) -> dict[str, int]:
    return dict(rejected.groupBy("reason").count().collect())


def _write_ingested(
    parsed_df: DataFrame, select_valid: Transform, output: str, gzip: bool
) -> Report:
    tsv_error = F.when(
        ~is_tsv_safe(parsed_df.drop(*FILE_ORDER, "line_text").schema), "tab_in_field"
    )
    parsed_df = checkpoint(
        parsed_df.withColumn("reason", F.coalesce("reason", tsv_error))
    )
    lines_written = write_tsv(select_valid(parsed_df).drop(*FILE_ORDER), output, gzip)
    rejected_df = film_lists.get_rejected_lines(parsed_df)
    quarantine_rows(rejected_df, output)
    return {"lines_written": lines_written, "rejected": _count_by_reason(rejected_df)}


def _write_by_gender(counts: DataFrame, output: str) -> Report:
    paths = {"MALE": f"{output}/actors", "FEMALE": f"{output}/actresses"}
    lines_written = write_split_by_value(
        counts.select("cnt", "star", "gender"), "gender", paths, count_order("star")
    )
    return {"actors": lines_written["MALE"], "actresses": lines_written["FEMALE"]}


def ingest_cast_lists(
    spark: SparkSession,
    output: str,
    actors: str | None = None,
    actresses: str | None = None,
    header_lines: int = CAST_HEADER_LINES,
    gzip: bool = False,
) -> Report:
    """Parse raw actor and actress lists into credits, and report credits missing a year and blocks missing a star."""
    raw_df = _read_lists(spark, actors=actors, actresses=actresses)
    return _write_ingested(
        film_lists.parse_cast_lists(raw_df, header_lines),
        film_lists.accepted_credits,
        output,
        gzip,
    )


def ingest_rating_list(
    spark: SparkSession,
    source: str,
    output: str,
    header_lines: int = RATING_HEADER_LINES,
    gzip: bool = False,
) -> Report:
    """Parse a raw fixed-width rating list into ratings, and report short lines and invalid numbers or titles."""
    parsed_df = film_lists.parse_rating_lists(
        _read_lists(spark, ratings=source), header_lines
    )
    return _write_ingested(parsed_df, film_lists.accepted_ratings, output, gzip)


def quarantine_film_lists(
    spark: SparkSession,
    output: str,
    actors: str | None = None,
    actresses: str | None = None,
    ratings: str | None = None,
) -> Report:
    """Write all malformed lines in the raw lists to Parquet, along with their rejection reasons."""
    raw_df = _read_lists(spark, actors=actors, actresses=actresses, ratings=ratings)
    write_parquet(film_lists.find_malformed_lines(raw_df), output)
    return {
        "rejected": _count_by_reason(spark.read.schema(_REJECTED_LINES).parquet(output))
    }


def lists_to_top_stars(
    spark: SparkSession,
    actors: str,
    actresses: str,
    ratings: str,
    work: str,
    output: str,
) -> Report:
    """Count highly rated movies per star from the raw lists, writing to <output>/actors and <output>/actresses.

    The credits, ratings and quarantine tables are persisted in the work directory and reused for the same input files.
    """
    bind_work_folder_to_inputs(spark, work, actors, actresses, ratings)

    @cache
    def parse_cast() -> DataFrame:
        return checkpoint(
            film_lists.parse_cast_lists(
                _read_lists(spark, actors=actors, actresses=actresses)
            )
        )

    @cache
    def parse_ratings() -> DataFrame:
        return checkpoint(
            film_lists.parse_rating_lists(_read_lists(spark, ratings=ratings))
        )

    def load_or_build(
        name: str, schema: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        return TableSpec(schema).at(spark, f"{work}/{name}").build_once(build)

    def build_rejected() -> DataFrame:
        return film_lists.get_rejected_lines(parse_cast()).unionByName(
            film_lists.get_rejected_lines(parse_ratings())
        )

    credits_df = load_or_build(
        "credits", CREDITS, lambda: film_lists.accepted_credits(parse_cast())
    )
    ratings_df = load_or_build(
        "ratings", RATINGS, lambda: film_lists.accepted_ratings(parse_ratings())
    )
    rejected_df = load_or_build("rejected", _REJECTED_LINES, build_rejected)
    lines_written = _write_by_gender(good_movie_counts(credits_df, ratings_df), output)
    return {**lines_written, "rejected": _count_by_reason(rejected_df)}


def _export(df: DataFrame, output: str, gzip: bool) -> Report:
    is_safe = is_tsv_safe(df.schema)
    lines_written = write_tsv(df.filter(is_safe), output, gzip)
    return {
        "lines_written": lines_written,
        "rows_set_aside": quarantine_rows(df.filter(~is_safe), output),
    }


def export_credits(
    spark: SparkSession,
    table: str,
    output: str,
    gzip: bool = False,
    display: bool = False,
) -> Report:
    """Export a Parquet credits table as TSV or as display strings."""
    df = spark.read.schema(CREDITS).parquet(table)
    if display:
        return {
            "lines_written": write_lines(
                df.select(F.concat_ws("\t", "star", display_text())), output, gzip
            )
        }
    return _export(df, output, gzip)


def export_ratings(
    spark: SparkSession, table: str, output: str, gzip: bool = False
) -> Report:
    """Export a Parquet ratings table as TSV. Rows containing a tab or line break are quarantined."""
    return _export(spark.read.schema(RATINGS).parquet(table), output, gzip)


def pair_costars(spark: SparkSession, credits: str, output: str) -> Report:
    """Write movie and star1#star2 as TSV for each ordered pair of co-stars in a theatrical movie."""
    pairs_df = costars.costar_pairs(read_tsv(spark, credits, CREDITS))
    return {
        "lines_written": write_tsv(
            pairs_df.select("movie", costars.pair_label("#")), output
        )
    }


def count_costars(
    spark: SparkSession, source: str, output: str, from_pairs: bool = False
) -> Report:
    """Write star1#star2 and count for each ordered pair, from credits or from the output of pair-costars."""
    if from_pairs:
        pairs_df, invalid_df = read_complete_tsv(
            spark, source, "movie string, pair_label string"
        )
        lines_written = write_tsv(pairs_df.groupBy("pair_label").count(), output)
        return {
            "lines_written": lines_written,
            "lines_set_aside": quarantine_rows(invalid_df, output),
        }
    counts_df = costars.costar_counts(read_tsv(spark, source, CREDITS))
    return {
        "lines_written": write_tsv(
            counts_df.select(costars.pair_label("#"), "cnt"), output
        )
    }


def rank_costars(spark: SparkSession, credits: str, work: str, output: str) -> Report:
    """Write star1#star2 and count for all ordered pairs, sorted by descending count.

    Counts are persisted in the work directory, so a rerun on the same input files resumes at the sort.
    """
    bind_work_folder_to_inputs(spark, work, credits)
    counts_df = streams.PAIR_COUNTS.at(spark, f"{work}/pair-counts").build_once(
        lambda: costars.costar_counts(read_tsv(spark, credits, CREDITS), ordered=False)
    )
    sorted_df = costars.symmetrize_pairs(counts_df).orderBy(
        *count_order("star1", "star2")
    )
    return {
        "lines_written": write_tsv(
            sorted_df.select(costars.pair_label("#"), "cnt"), output
        )
    }


def rank_unique_pairs(spark: SparkSession, credits: str, output: str) -> Report:
    """Write count and star1##star2 for each unordered pair, sorted by descending count. Credits may omit gender."""
    counts_df = costars.costar_counts(read_tsv(spark, credits, CREDITS), ordered=False)
    sorted_df = counts_df.orderBy(*count_order("star1", "star2"))
    return {
        "lines_written": write_tsv(
            sorted_df.select("cnt", costars.pair_label("##")), output
        )
    }


def top_stars(
    spark: SparkSession,
    credits: str,
    ratings: str,
    output: str,
    min_votes: int = GOOD_MIN_VOTES,
    min_score: float = GOOD_MIN_SCORE,
) -> Report:
    """Rank stars by their number of highly rated theatrical movies, including stars with none.

    Results are written to <output>/actors and <output>/actresses.
    """
    tables = read_tsv(spark, credits, CREDITS), read_tsv(spark, ratings, RATINGS)
    return _write_by_gender(good_movie_counts(*tables, min_votes, min_score), output)


def good_and_bad_credits(
    spark: SparkSession,
    credits: str,
    ratings: str,
    output: str,
    min_votes: int = GOOD_MIN_VOTES,
    min_score: float = GOOD_MIN_SCORE,
) -> Report:
    """Like top-stars, but for all title types, with an extra zero-count row per star with a below-threshold credit."""
    tables = read_tsv(spark, credits, CREDITS), read_tsv(spark, ratings, RATINGS)
    return _write_by_gender(good_and_bad_counts(*tables, min_votes, min_score), output)


def series_averages(
    spark: SparkSession, ratings: str, output: str, merge_namesakes: bool = False
) -> Report:
    """Write one (series,average) line per television series."""
    return {
        "series": write_tuples(
            series.series_averages(read_tsv(spark, ratings, RATINGS), merge_namesakes),
            output,
        )
    }


def series_best_episodes(spark: SparkSession, ratings: str, output: str) -> Report:
    """Write one (series,episode,best,average) line per television series."""
    return {
        "series": write_tuples(
            series.series_summary(read_tsv(spark, ratings, RATINGS)), output
        )
    }


def track_series(
    spark: SparkSession,
    ratings: str,
    output: str,
    every: str | None = None,
    export: str | None = None,
) -> Report:
    """Incrementally update the mean and maximum score per series as rating files arrive in a directory."""
    return export_and_report(
        streams.track_series(stream_tsv(spark, ratings, RATINGS), output, every),
        output,
        export,
    )


def track_costars(
    spark: SparkSession,
    credits: str,
    output: str,
    every: str | None = None,
    export: str | None = None,
) -> Report:
    """Incrementally update co-star counts as credit files arrive in a directory."""
    return export_and_report(
        streams.track_costars(stream_tsv(spark, credits, CREDITS), output, every),
        output,
        export,
    )


def learn_movie_scores(
    spark: SparkSession, credits: str, ratings: str, model: str
) -> Report:
    """Train and save a model that predicts a movie's score from its cast, and report its error on the test set."""
    train_df, test_df = split_movies(read_tsv(spark, ratings, RATINGS))
    shares_df = compute_cast_shares(read_tsv(spark, credits, CREDITS))
    fitted_model = CastModel.fit(train_df, shares_df)
    fitted_model.save(model)
    return fitted_model.errors(fitted_model.predict(test_df, shares_df))


def predict_movie_scores(
    spark: SparkSession, model: str, credits: str, output: str
) -> Report:
    """Write title, year, numeral and predicted score for every theatrical movie in the credits."""
    shares_df = compute_cast_shares(read_tsv(spark, credits, CREDITS))
    predictions_df = CastModel.load(spark, model).predict(
        shares_df.select("movie").distinct(), shares_df
    )
    return {"movies": write_tsv(predictions_df.select("movie.*", "predicted"), output)}
