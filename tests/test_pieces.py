"""Merging the pieces of stored tables while readers and writers go on."""

from __future__ import annotations

import os

import pytest

from marketflow import schemas
from marketflow.plans import jobs
from marketflow.sources.tables import Warehouse


def rows(df):
    return sorted(map(str, df.collect()))


def files(folder):
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


@pytest.mark.parametrize("name", sorted(schemas.STORED))
def test_a_merge_keeps_every_row(spark, data_dir, tmp_path, name):
    given = jobs.stored(spark, os.path.join(data_dir, "odd"), name)
    store = Warehouse(spark, str(tmp_path))
    few, many = given.randomSplit([0.3, 0.7], seed=1)
    for part in (few, many, given.limit(0)):
        store.append(name, part)
    before = store.table(name)
    store.merge_pieces(name)
    assert len(store.pieces(name).current()) == 1
    assert rows(store.table(name)) == rows(given) == rows(before)  # also for one who began to read before
    store.append(name, few.limit(0))
    store.merge_pieces(name)
    assert store.pieces(name).remove_replaced() == []
    assert len([n for n in os.listdir(tmp_path / name) if n.startswith("piece=")]) == 1
    assert rows(store.table(name)) == rows(given)


def test_rows_appended_during_a_merge_stay_and_a_merge_cut_short_changes_nothing(spark, data_dir, tmp_path, monkeypatch):
    given = jobs.stored(spark, os.path.join(data_dir, "sf0.001"), "prices")
    parts = given.randomSplit([1.0] * 4, seed=2)
    store, other = Warehouse(spark, str(tmp_path)), Warehouse(spark, str(tmp_path))
    for part in parts[:2]:
        store.append("prices", part)
    rename = store.pieces("prices").folders.rename

    def cut_short(old, new):
        raise OSError("made up: the driver is lost")

    monkeypatch.setattr(store.pieces("prices").folders, "rename", cut_short)
    with pytest.raises(OSError):
        store.merge_pieces("prices")
    assert rows(other.table("prices")) == rows(parts[0].unionByName(parts[1]))

    def meanwhile(old, new):
        other.append("prices", parts[2])
        rename(old, new)

    monkeypatch.setattr(store.pieces("prices").folders, "rename", meanwhile)
    store.merge_pieces("prices")
    monkeypatch.undo()
    store.append("prices", parts[3])
    assert rows(other.table("prices")) == rows(given)
    # Another process's folders are only named, never deleted.
    left = Warehouse(spark, str(tmp_path)).pieces("prices").remove_replaced()
    assert len(left) == 2 and all(os.path.isdir(p) for p in left)


def test_files_after_a_merge_do_not_depend_on_the_number_of_runs(spark, data_dir, tmp_path):
    given = jobs.stored(spark, os.path.join(data_dir, "sf0.001"), "market_data").where("source = 'csv'")
    counts = set()
    for runs in (2, 7):
        store = Warehouse(spark, f"{tmp_path}/{runs}")
        for part in given.randomSplit([1.0] * runs, seed=3):
            store.append("market_data", part)
        store.merge_pieces("market_data")
        store.pieces("market_data").remove_replaced()
        counts.add(len(files(f"{tmp_path}/{runs}")))
    assert len(counts) == 1
