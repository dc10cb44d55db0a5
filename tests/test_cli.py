"""End-to-end tests for the command-line interface."""

import json
import uuid
from pathlib import Path

import pytest
from tests.rows import make_raw_trip, trip, make_trips_df, write_rows
from tripmetrics.cli import main
from tripmetrics.jobs.setup import import_trips
from tripmetrics.plans.catalog import QUERIES
from tripmetrics.schemas import TRIPS, WAREHOUSE_TRIPS, ZONE_FEED
from tripmetrics.streaming.catalog import STREAMS
from tripmetrics.streaming.feed import FARE_ALERTS
from tripmetrics.streaming.live_tables import LIVE_DAILY_ZONE_METRICS


@pytest.fixture
def job(spark, capsys):
    """Provide a function that runs a command, checks its exit code against its report, and returns the report."""

    def run_command(*args: object) -> dict:
        exit_code = main([str(arg) for arg in args])
        report = json.loads(capsys.readouterr().out)
        assert exit_code == (0 if report["succeeded"] else 1)
        return report

    return run_command


def test_compacts_backs_up_and_restores_store_to_new_location(
    spark, job, store, tmp_path, capsys
):
    for _ in range(3):
        import_trips(store, make_trips_df(spark, [trip()]))
    assert main(["compact", store.root]) == 0
    assert json.loads(capsys.readouterr().out) == {"2024-01": [3, 1]}
    assert main(["backup", store.root, str(tmp_path / "backups")]) == 0
    assert (
        job("restore", tmp_path / "elsewhere", capsys.readouterr().out.strip())["trips"]
        == 3
    )


@pytest.mark.parametrize(
    "table", [LIVE_DAILY_ZONE_METRICS, FARE_ALERTS], ids=lambda table: table.name
)
def test_follow_streams_landing_files_into_live_table_using_stored_data(
    spark, job, store, landing, table
):
    import_trips(
        store, make_trips_df(spark, [trip(total_amount=10), trip(total_amount=20)])
    )
    source_table, _ = STREAMS[table.name]
    write_rows(
        Path(landing, "new.parquet"),
        source_table.columns,
        [make_raw_trip() | trip(total_amount=99)],
    )
    assert job("follow", store.root, landing, table.name)["succeeded"]
    assert store.read(table).count() == 1


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["top_routes", "--borough", "Corvane"],
            "top_routes is not a dashboard dataset",
        ),
        (["top_routes", "--as-of", "2024-01-10"], "top_routes does not depend on"),
        (["top_routes", "--from-totals"], "top_routes needs more of the trips"),
        (["hourly_revenue"], "needs a first and a last day"),
    ],
)
def test_rejects_invalid_query_options(spark, awkward_dir, capsys, arguments, message):
    with pytest.raises(SystemExit, match="2"):
        main(["query", awkward_dir, *arguments])
    assert message in capsys.readouterr().err


def test_all_queries_are_listed_with_descriptions_and_appear_in_readme(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
