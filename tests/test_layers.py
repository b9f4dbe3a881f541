"""Tables kept in layers of changes, against a plain dictionary. All rows are made up for the tests."""

import os
import random

import pytest
from tourspark.sources.layers import Changes
from tourspark.sources.schemas import SPECS
from tourspark.sources.tables import MissingTableError, Tables, read_snapshot, read_table, write_snapshot

GUIDES = SPECS["guides"].schema


def guides(spark, names):
    return spark.createDataFrame([(i, n, None, None, None, True) for i, n in names], GUIDES)


def names(table):
    return {r.guide_id: r.full_name for r in table.collect()}


def folder_bytes(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_every_commit_stays_readable(spark, tmp_path):
    r, state = random.Random(5), {i: "first" for i in range(40)}
    source = write_snapshot(guides(spark, state.items()), str(tmp_path), "guides")
    states = [(source, dict(state))]
    for commit in range(1, 12):
        if commit % 4 == 3:  # only new rows; they may take the id of a guide removed before
            top = max(state)
            new, gone = {top + 1 + i: f"new {commit}" for i in range(3)}, []
            changes = Changes(guides(spark, new.items()), only_new=True)
        else:
            new = {i: f"changed {commit}" for i in r.sample(sorted(state), 5)}
            gone = [i for i in [*r.sample(sorted(state), 3), max(state)] if i not in new]
            changes = Changes(guides(spark, new.items()), gone=spark.createDataFrame([(i,) for i in gone] or [(-1,)], "guide_id long"))
        state = {i: n for i, n in (state | new).items() if i not in gone}
        source = write_snapshot(changes, str(tmp_path), "guides", base=source)
        states.append((source, dict(state)))
    for folder, want in states:
        assert names(read_table(spark, folder, "guides")) == want
    layers = str(read_table(spark, states[11][0], "guides").inputFiles()).count("guides.changes")
    assert layers <= 4


def test_repeated_and_null_keys(spark, tmp_path):
    stored = guides(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    source = write_snapshot(stored, str(tmp_path), "guides")
    folder = write_snapshot(Changes(guides(spark, [(1, "e"), (None, "f")])), str(tmp_path), "guides", base=source)
    assert sorted((x.guide_id or 0, x.full_name) for x in read_table(spark, folder, "guides").collect()) == [
        (0, "d"), (0, "f"), (1, "e"), (2, "c")]


def test_one_set_of_changes_is_matched_without_grouping_its_keys(spark):
    stored = guides(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")])
    changes = Changes(guides(spark, [(1, "f"), (1, "g"), (None, "h"), (4, "i")]), gone=spark.createDataFrame([(3,)], "guide_id long"))
    table = changes.on(stored, "guide_id")
    assert sorted((x.guide_id or 0, x.full_name) for x in table.collect()) == [
        (0, "d"), (0, "h"), (1, "f"), (1, "g"), (2, "c"), (4, "i")]
    plan = Changes(guides(spark, [(1, "f")])).on(stored, "guide_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "Aggregate" not in plan


def test_a_stopped_commit_leaves_the_table_as_it_was(spark, tmp_path):
    source = write_snapshot(guides(spark, [(1, "a")]), str(tmp_path), "guides")
    folder = write_snapshot(Changes(guides(spark, [(1, "b")])), str(tmp_path), "guides", base=source)
    os.remove(f"{folder}/guides.changes.parquet/_SUCCESS")
    with pytest.raises(MissingTableError):
        read_snapshot(spark, folder, "guides")
    assert names(read_table(spark, source, "guides")) == {1: "a"}
