"""End-to-end tests for the film jobs. All names and titles are synthetic."""

from pathlib import Path

import pytest

from millrace.jobs import films
from millrace.queries import films_sql
from tests.odd_tables import rating_line
from tests.support import assert_same_rows, run_sql, write_file, read_output_lines

CREDIT_LINES = [
    "Ana\tGood\t2000\tnull\tTHEATRICAL_MOVIE\tnull\t1\tnull\tFEMALE",
    "Ana\tGood\t2000\tnull\tTHEATRICAL_MOVIE\tnull\t2\tTwin\tFEMALE",
    "Bob\tGood\t2000\tnull\tTHEATRICAL_MOVIE\tnull\t-1\tnull\tMALE",
    "Bob\tBad\t-1\tII\tTHEATRICAL_MOVIE\tnull\t-1\tnull\tMALE",
    "Al\tBad\t-1\tII\tTHEATRICAL_MOVIE\tnull\t-1\tnull\tMALE",
]
RATING_LINES = [
    "0000000125\t10001\t7.8\tGood\t2000\tnull\tTHEATRICAL_MOVIE\tnull",
    "0000000125\t-1\t2.0\tBad\t-1\tII\tTHEATRICAL_MOVIE\tnull",
    "0000000125\t5\t9.0\tHarbor\t2004\tnull\tTV_SERIES\tPilot",
    "0000000125\t5\t6.0\tHarbor\t2004\tnull\tTV_SERIES\tStorm",
]


@pytest.fixture
def credits(tmp_path):
    return write_file(tmp_path / "credits.tsv", CREDIT_LINES)


@pytest.fixture
def ratings(tmp_path):
    return write_file(tmp_path / "ratings.tsv", RATING_LINES)


def test_ingests_cast_lists_and_reports_rejected_lines(spark, tmp_path, output):
    lines = [
        "Header (1999)",
        "Bob\tBad (????/II)",
        "\tNo Year",
        "\tTwo\tFields (2000)",
        "",
        "\tOrphan (2000)",
    ]
    actresses = write_file(
        tmp_path / "actresses.gz", ["header", "Ana\t\tGood (2000)  <1>"]
    )
    report = films.ingest_cast_lists(
        spark, output, write_file(tmp_path / "actors", lines), actresses, header_lines=1
    )
    assert report["rejected"] == {"bad_credit": 1, "no_star": 1, "tab_in_field": 1}
    assert sorted(read_output_lines(output)) == [CREDIT_LINES[0], CREDIT_LINES[3]]


def test_ingests_rating_list_and_reports_rejected_lines(spark, tmp_path, output):
    lines = [
        "short",
        rating_line("10001", "7.8", "Good (2000)"),
        rating_line("many", "7.8", "Good (2000)"),
    ]
    report = films.ingest_rating_list(
        spark, write_file(tmp_path / "ratings", lines), output, header_lines=0
    )
    assert report["rejected"] == {"short_line": 1, "bad_number": 1}
    assert read_output_lines(output) == [
        "00.0001*22\t10001\t7.8\tGood\t2000\tnull\tTHEATRICAL_MOVIE\tnull"
    ]


def test_malformed_list_lines_are_quarantined(spark, tmp_path, output):
    ratings = write_file(tmp_path / "ratings", ["short"] * 297)
    assert films.quarantine_film_lists(spark, output, ratings=ratings) == {
        "rejected": {"short_line": 1}
    }


def test_top_stars_pipeline_reuses_completed_intermediate_tables(
    spark, tmp_path, output, monkeypatch
):
    actors = write_file(
        tmp_path / "actors",
        [""] * 239 + ["Al\tBad (2000)", "", "Bob\tGood (2000)", "\t?"],
    )
    actresses = write_file(tmp_path / "actresses", [""] * 239 + ["Ana\tGood (2000)"])
    ratings = write_file(
        tmp_path / "ratings", [""] * 296 + [rating_line("10001", "7.8", "Good (2000)")]
    )
    work_dir = str(tmp_path / "work")
    first_report = films.lists_to_top_stars(
        spark, actors, actresses, ratings, work_dir, str(tmp_path / "first")
    )
    monkeypatch.delattr("millrace.jobs.films._read_lists")
    assert (
        films.lists_to_top_stars(spark, actors, actresses, ratings, work_dir, output)
        == first_report
    )
    with pytest.raises(ValueError, match="other input"):
        films.lists_to_top_stars(spark, actresses, actors, ratings, work_dir, output)
    assert first_report == {"actors": 2, "actresses": 1, "rejected": {"bad_credit": 1}}
    assert read_output_lines(f"{output}/actors") == ["1\tBob\tMALE", "0\tAl\tMALE"]


def test_credits_are_exported_as_tsv(spark, odd_folder, output):
    films.export_credits(spark, f"{odd_folder}/star_roles.parquet", output, gzip=True)
    assert_same_rows(
        zip(read_output_lines(output)),
        run_sql(films_sql.FORMAT_CREDITS, odd_folder).select(["tsv_line"]),
    )


def test_ratings_not_serializable_as_tsv_are_quarantined(spark, odd_folder, output):
    assert (
        films.export_ratings(spark, f"{odd_folder}/title_ratings.parquet", output)[
            "rows_set_aside"
        ]
        == 1
    )
    assert spark.read.parquet(f"{output}-rejected").first().title == "Tab\tinside"


def test_costar_counts_from_saved_pairs_match_counts_from_credits(
    spark, credits, tmp_path, output
):
    pairs_path = str(tmp_path / "pairs")
    direct_output = str(tmp_path / "direct")
    films.pair_costars(spark, credits, pairs_path)
    assert "Bad##-1##II\tBob#Al" in read_output_lines(pairs_path)
    films.count_costars(spark, pairs_path, output, from_pairs=True)
    films.count_costars(spark, credits, direct_output)
    expected = ["Al#Bob\t1", "Ana#Bob\t2", "Bob#Al\t1", "Bob#Ana\t2"]
    assert (
        sorted(read_output_lines(output))
        == sorted(read_output_lines(direct_output))
        == expected
    )


def test_costar_ranking_resumes_from_saved_counts(
    spark, credits, tmp_path, output, monkeypatch
):
    films.rank_costars(spark, credits, str(tmp_path / "work"), str(tmp_path / "first"))
    monkeypatch.delattr("millrace.jobs.films.read_tsv")
    films.rank_costars(spark, credits, str(tmp_path / "work"), output)
    with pytest.raises(ValueError, match="other input"):
        films.rank_costars(
            spark,
            write_file(Path(credits), CREDIT_LINES[1:]),
            str(tmp_path / "work"),
            output,
        )
    assert read_output_lines(output) == [
        "Ana#Bob\t2",
        "Bob#Ana\t2",
        "Al#Bob\t1",
        "Bob#Al\t1",
    ]


def test_unique_pairs_do_not_require_gender_column(spark, tmp_path, output):
    credits = write_file(
        tmp_path / "credits", [line.rsplit("\t", 1)[0] for line in CREDIT_LINES]
    )
    films.rank_unique_pairs(spark, credits, output)
    assert read_output_lines(output) == ["2\tAna##Bob", "1\tAl##Bob"]


@pytest.mark.parametrize(
    "job, extra_lines",
    [(films.top_stars, []), (films.good_and_bad_credits, ["0\tBob\tMALE"])],
)
def test_actors_and_actresses_are_written_to_separate_directories(
    spark, credits, ratings, output, job, extra_lines
):
    assert job(spark, credits, ratings, output)["actresses"] == 1
    assert read_output_lines(f"{output}/actors") == [
        "1\tBob\tMALE",
        "0\tAl\tMALE",
        *extra_lines,
    ]


def test_series_are_written_as_tuples(spark, ratings, tmp_path, output):
    films.series_averages(spark, ratings, output, merge_namesakes=True)
    assert read_output_lines(output) == ["(Harbor#2004,7.5)"]
    films.series_best_episodes(spark, ratings, str(tmp_path / "best"))
    assert read_output_lines(tmp_path / "best") == ["(Harbor#2004#null,Pilot,9.0,7.5)"]


def test_tracked_tables_can_be_exported(spark, credits, ratings, tmp_path):
    series_path = str(tmp_path / "series")
    pairs_path = str(tmp_path / "pairs")
    films.track_series(spark, ratings, f"{series_path}-table", export=series_path)
    assert_same_rows(
        spark.read.parquet(series_path), [("Harbor#2004#null", 2, 7.5, 9.0)]
    )
    films.track_costars(spark, credits, f"{pairs_path}-table", export=pairs_path)
    assert_same_rows(
        spark.read.parquet(pairs_path), [("Ana", "Bob", 2), ("Al", "Bob", 1)]
    )


def test_saved_model_scores_new_movies(spark, credits, ratings, tmp_path, output):
    report = films.learn_movie_scores(spark, credits, ratings, str(tmp_path / "model"))
    assert report == pytest.approx({"movies": 1, "rmse": 5.8, "baseline_rmse": 5.8})
    films.predict_movie_scores(spark, str(tmp_path / "model"), credits, output)
    assert sorted(read_output_lines(output)) == [
        "Bad\t-1\tII\t2.0",
        "Good\t2000\tnull\t2.0",
    ]
