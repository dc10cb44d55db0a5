"""Tests for store compaction, backup and restore."""

import importlib
import pkgutil
from pathlib import Path
from unittest.mock import patch

import pytest

import tripmetrics
from tests.comparing import collect_sorted_rows
from tests.faults import crash_after_writing
from tests.rows import (
    list_partition_files,
    reopen_store,
    trip,
    make_trips_df,
    count_trips_by_month,
)
from tripmetrics import schemas
from tripmetrics.jobs import loads
from tripmetrics.jobs.backup import STORE_TABLES, create_backup, restore
from tripmetrics.jobs.compaction import compact_trips, get_file_layout_stats
from tripmetrics.jobs.journal import Journal
from tripmetrics.jobs.setup import import_trips
from tripmetrics.schemas import LOAD_ID_COLUMN, RUN_LOGS, TRIPS, Table
from tripmetrics.sources.store import Store


@pytest.fixture
def scattered(spark, store) -> Store:
    """Return a store with a fragmented January partition and a single December file.

    January has two loads of two overlapping files each, and half of its trips share one pickup time.
    """
    for load_id, extra_trips in (("first", [trip("2023-12-05")]), ("second", [])):
        january_trips = [
            trip(f"2024-01-{day}") for day in (10, 20, 15, 15, 11, 19, 15, 15)
        ]
        import_trips(
            store,
            make_trips_df(spark, january_trips + extra_trips).coalesce(2),
            load_id,
        )
    return store


def test_compaction_sorts_trips_into_fewer_files_and_preserves_data(spark, scattered):
    rows_before = collect_sorted_rows(scattered.read(TRIPS).drop(LOAD_ID_COLUMN))
    december_files = list_partition_files(scattered, TRIPS, "2023-12")
    assert [compact_trips(scattered, rows_per_file=6) for _ in range(2)] == [
        {"2024-01": (4, 3)},
        {},
    ]
    assert (
        collect_sorted_rows(reopen_store(scattered).read(TRIPS).drop(LOAD_ID_COLUMN))
        == rows_before
    )
    assert list_partition_files(scattered, TRIPS, "2023-12") == december_files
    assert collect_sorted_rows(
        get_file_layout_stats(scattered.read(TRIPS)), "largest", "overlaps"
    ) == [(1, 0), (6, 0)]
    assert import_trips(scattered, make_trips_df(spark, [trip()]), "second") == {
        "loaded_rows": 0,
        "skipped_loads": 1,
    }


def test_next_job_recovers_compaction_interrupted_before_or_after_validation(scattered):
    rows_before = collect_sorted_rows(scattered.read(TRIPS).drop(LOAD_ID_COLUMN))
    for injected_fault, expected_file_count in (
        (crash_after_writing(TRIPS), 4),
        (patch.object(Store, "clear", side_effect=OSError), 1),
    ):
        with injected_fault, pytest.raises(OSError):
            compact_trips(scattered)
        assert not Journal(scattered).unfinished
        assert (
            collect_sorted_rows(scattered.read(TRIPS).drop(LOAD_ID_COLUMN))
            == rows_before
        )
        assert (
            len(list_partition_files(scattered, TRIPS, "2024-01"))
            == expected_file_count
        )


def test_restore_rejects_incomplete_backup_without_modifying_store(scattered, tmp_path):
    backup_path = create_backup(scattered, str(tmp_path / "backups"))
    # Simulate corruption by truncating the largest trips file.
    max(
        Path(backup_path).glob("trips.parquet/*.parquet"),
        key=lambda path: path.stat().st_size,
    ).write_bytes(b"")
    for invalid_path in (backup_path, str(tmp_path / "backups")):
        with pytest.raises(ValueError, match="is incomplete"):
            restore(scattered, invalid_path)
    assert count_trips_by_month(scattered) == {"2023-12": 1, "2024-01": 16}


def test_backup_covers_all_job_output_tables():
    package_paths = [
        f"{tripmetrics.__path__[0]}/{name}" for name in ("jobs", "streaming")
    ]
    modules = [
        importlib.import_module(
            f"tripmetrics.{Path(module_info.module_finder.path).name}.{module_info.name}"
        )
        for module_info in pkgutil.iter_modules(package_paths)
    ]
    public_members = [
        value
        for module in modules
        for name, value in vars(module).items()
        if not name.startswith("_")
    ]
    source_tables = {
        schemas.RAW_TRIPS,
        schemas.WAREHOUSE_TRIPS,
        schemas.CSV_LINES,
        schemas.ZONE_FEED,
    }
    assert {
        value for value in public_members if isinstance(value, Table)
    } - source_tables <= set(STORE_TABLES)
