"""Checkpoint change rows: progress patches, success marks and rewinds, on rows built here."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from marketflow import schemas
from marketflow.operators import checkpoints as CP

UTC = timezone.utc
T0, T1, T2, NOW = (datetime(2025, 3, d, tzinfo=UTC) for d in (1, 5, 9, 20))


@pytest.fixture()
def changes(spark):
    # Source "a": a success mark at T1 from run 1, then a progress-only patch.
    rows = [
        (1, "a", 1, "x-1", T0, T1, 1, '{"last_page": 2}', T1),
        (2, "a", 2, "x-2", T2, None, None, None, T2),
    ]
    return spark.createDataFrame(rows, schemas.ETL_CHECKPOINTS)


@pytest.fixture()
def runs(spark):
    rows = [(1, "a", "SUCCESS"), (2, "a", "failed"), (3, "a", "success")]
    return spark.createDataFrame(rows, "run_id bigint, source_name string, status string")


def aware(row) -> dict:
    """A collected row with its times as aware UTC datetimes (collect gives local naive ones)."""
    return {k: v.astimezone(UTC) if isinstance(v, datetime) else v for k, v in row.asDict().items()}


def state(spark, changes, new_rows, source):
    rows = CP.state_after(changes, new_rows).where(f"source_name = '{source}'").collect()
    return aware(rows[0]) if rows else None


def test_lookup_takes_each_field_from_the_newest_patch_that_set_it(spark, changes):
    s = aware(CP.lookup_checkpoints(changes).first())
    assert (s["version"], s["last_ingested_id"], s["last_successful_timestamp"], s["last_run_id"]) == (2, "x-2", T1, 1)
    assert s["checkpoint_data"] == '{"last_page": 2}'


def test_a_patch_changes_only_the_given_fields(spark, changes):
    row = CP.patch_row(spark, changes, "a", NOW, checkpoint_data="{}")
    s = state(spark, changes, row, "a")
    assert (s["version"], s["last_ingested_id"], s["checkpoint_data"], s["updated_at"]) == (3, "x-2", "{}", NOW)
    assert (s["last_successful_timestamp"], s["last_run_id"]) == (T1, 1)


@pytest.mark.parametrize("run_id", [2, 99])
def test_failed_or_unknown_runs_change_nothing(spark, changes, runs, run_id):
    assert CP.advance_row(spark, changes, runs, "a", run_id, T2, NOW).count() == 0


def test_a_successful_run_overwrites_the_mark_even_backwards(spark, changes, runs):
    row = CP.advance_row(spark, changes, runs, "a", 3, T0, NOW)
    s = state(spark, changes, row, "a")
    assert (s["version"], s["last_successful_timestamp"], s["last_run_id"]) == (3, T0, 3)
    assert s["last_ingested_timestamp"] == T2


def test_a_null_mark_keeps_the_old_one_and_records_the_run(spark, changes, runs):
    row = CP.advance_row(spark, changes, runs, "a", 3, None, NOW)
    s = state(spark, changes, row, "a")
    assert (s["version"], s["last_successful_timestamp"], s["last_run_id"]) == (3, T1, 3)


def test_a_new_source_needs_a_mark(spark, changes, runs):
    assert CP.advance_row(spark, changes, runs, "b", 1, None, NOW).count() == 0
    row = CP.advance_row(spark, changes, runs, "b", 1, T2, NOW)
    s = state(spark, changes, row, "b")
    assert (s["version"], s["last_successful_timestamp"], s["last_run_id"]) == (1, T2, 1)


def test_a_rewind_moves_only_the_mark(spark, changes):
    row = CP.rewind_row(spark, changes, "a", T0, NOW)
    s = state(spark, changes, row, "a")
    assert (s["version"], s["last_successful_timestamp"], s["last_run_id"], s["last_ingested_id"]) == (3, T0, 1, "x-2")
