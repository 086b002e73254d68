"""End-to-end CLI tests, from an empty warehouse to a mart with ratings."""

import pytest

from dinelink import schemas
from dinelink.cli import main
from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import (
    make_logged_response,
    make_inspection,
    make_api_reply,
    make_venue,
    write_parquet,
)

FAILURE_EXIT_CODE = 1


def test_builds_mart_with_ratings_from_downloads(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")

    def land_export(dataset, day, schema, rows):
        download_path = write_parquet(
            tmp_path / f"{dataset}-{day}.parquet", schema, rows
        )
        assert main(["land", root, dataset, download_path, "--date", day]) == 0

    legacy_log_path = write_parquet(
        tmp_path / "log.parquet",
        schemas.RESPONSE_LOG,
        [make_logged_response(1, {"rating": "3.5"})],
    )
    assert main(["import", root, "tripadvisor_details", legacy_log_path]) == 0
    land_export(
        "inspection_exports", "2025-06-09", schemas.INSPECTIONS, [make_inspection()]
    )
    land_export(
        "venue_exports", "2025-06-09", schemas.VENUES, [make_venue(1, cuisine="french")]
    )
    # Row counts are far below the data quality thresholds, so every command that runs a build exits with a failure code.
    assert main(["first-build", root]) == main(["quality", root]) == FAILURE_EXIT_CODE

    land_export(
        "venue_exports", "2025-06-16", schemas.VENUES, [make_venue(1), make_venue(1)]
    )
    assert main(["merge-venues", root]) == FAILURE_EXIT_CODE
    assert main(["merge-venues", root, "--date", "2025-06-09"]) == 0

    api_replies = [make_api_reply(1, "google_search", 1, {"rating": 4.5})]
    write_parquet(tmp_path / "calls" / "1.parquet", schemas.API_REPLIES, api_replies)
    main(
        [
            "enrich-google",
            root,
            "--run-date",
            "2025-06-16",
            "--quota",
            "1",
            "--landing",
            str(tmp_path / "calls"),
        ]
    )
    assert main(["stream", root, "latest_ratings"]) == 0
    assert main(["latest-ratings", root]) == 0
    assert (
        main(["train", root, "cuisine_tags"])
        == main(["score", root, "cuisine_tags"])
        == 0
    )

    statement = """
        SELECT service, rating, google_rating, predicted_cuisine
        FROM mart_restaurants_latest
        JOIN live_latest_ratings USING (meta_osm_id)
        JOIN mart_cuisine_tags USING (meta_osm_id)
    """
    assert main(["sql", root, statement, "--output", str(tmp_path / "result")]) == 0
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_tuples(result_df) == [
        ("google", 4.5, 4.5, "french"),
        ("tripadvisor", 3.5, 4.5, "french"),
    ]

    assert main(["publish", root, "--prefix", "trial_"]) == 0
    assert collect_sorted_tuples(
        spark.table("trial_mart.restaurants"), "osm_name", "google_rating"
    ) == [("Chez Marie", 4.5)]
    assert spark.table("trial_staging.google_ratings").count() == 1

    assert (
        main(["query", root, "best_restaurants_per_town"])
        == main(["superseded", root])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Chez Marie" in stdout and "mart/restaurants/data/" in stdout


def test_rejects_unknown_query(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", str(tmp_path), "nonsense"])
    assert "matched_restaurants" in capsys.readouterr().err
