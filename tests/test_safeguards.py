"""Inputs that change, stop half-way or outgrow a limit leave every result right."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from centrum import workspace
from centrum.operators import assign
from centrum.plans import clustering, runs, statistics
from centrum.plans.tables import Tables
from centrum.sinks import snapshots

DAY = datetime.datetime(2026, 1, 5, 12)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-")


def test_rows_added_to_a_spread_table_are_seen(spark, folder, monkeypatch):
    monkeypatch.setattr("centrum.plans.tables.SPREAD_BYTES", 1)
    path = os.path.join(folder, "t.parquet")
    spark.range(10).coalesce(1).write.parquet(path)
    assert Tables(spark, folder)["t"].count() == 10
    spark.range(5).coalesce(1).write.mode("append").parquet(path)
    assert Tables(spark, folder)["t"].count() == 15


def test_cutting_lineage_runs_the_plan_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 1000, 1, 2).mapInArrow(count, "id long").groupBy(F.col("id") % 7).count()
    assert workspace.cut_lineage(rows).agg(F.sum("count")).first()[0] == 1000
    assert seen.value == 1000


def test_split_centroid_sets_label_like_whole_ones(spark):
    points = spark.createDataFrame([(i, "d", x, 0) for i, x in enumerate([0, 49, 75, 100, 101, 500])], "id long, dataset string, x long, y long")
    sets = assign.sets_frame(spark, [("d", [(0, 49, 0), (1, 101, 0), (2, 0, 0), (3, 101, 0)])], [("dataset", "string")])
    label = lambda limit: {r["id"]: r["ord"] for r in assign.label(points, sets, ["dataset"], ["id"], limit).collect()}
    assert label(1) == label(100) == {0: 2, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1}
    assert assign.label(points, sets.limit(0), ["dataset"], ["id"]).count() == 0


def test_a_grown_day_counts_with_its_new_points(spark, folder):
    day = lambda d, n: (datetime.date(2026, 1, d), n)
    daily = lambda *days: spark.createDataFrame([("d", d, 0, n, n * 2, n * 3) for d, n in days], "dataset string, day date, ord int, n long, sum_x long, sum_y long")
    totals = lambda df: [tuple(r) for r in df.collect()]
    statistics.upsert_days(spark, daily(day(1, 1), day(2, 5)), folder)
    grown = statistics.upsert_days(spark, daily(day(1, 3)), folder)
    assert totals(grown) == [("d", 0, 8, 16, 24, datetime.date(2026, 1, 2))]
    assert totals(statistics.upsert_days(spark, daily(day(1, 3)), folder)) == totals(grown)


def test_a_failing_store_is_not_an_empty_one(spark, folder):
    assert workspace.read_if_written(spark, os.path.join(folder, "none")) is None
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        workspace.read_if_written(spark, "nowhere://x/y")


def test_shorter_rerun_leaves_no_later_iterations(spark, folder):
    history = lambda n: spark.createDataFrame([("r", i, 0, i, i) for i in range(1, n + 1)], "run_id string, iteration int, ord int, cx long, cy long")
    for n in (4, 2):
        runs.write_history(history(n), folder + "/h")
    assert sorted(r["iteration"] for r in runs.read_history(spark, folder + "/h").collect()) == [1, 2]
    assert any(d.startswith("run_id=") for d in os.listdir(folder + "/h/version=1"))


def test_snapshots_hold_every_run_once(spark, folder):
    ddl, path = "run_id string, iteration int, cx long", folder + "/h"
    rows = lambda *found: spark.createDataFrame(list(found), ddl)
    read = lambda version=None: sorted(map(tuple, snapshots.read(spark, path, ddl, "run_id", version).collect()))
    assert read() == []
    snapshots.replace(rows(("007", 1, 5), ("007", 2, 6), ("8", 1, 1)), path, "run_id", ["iteration"])
    snapshots.replace(rows(("007", 1, 9)), path, "run_id", ["iteration"])
    assert read() == [("007", 1, 9), ("8", 1, 1)]
    assert read(1) == [("007", 1, 5), ("007", 2, 6), ("8", 1, 1)]
    assert [tuple(r) for r in snapshots.replaced(spark, path, ddl, "run_id").collect()] == [("007", 1)]
    # A write that stopped before its snapshot was complete is never read, nor is its number used again.
    rows(("8", 1, 3)).write.partitionBy("run_id", "iteration").parquet(path + "/version=3")
    os.makedirs(path + "_snapshots/version=3")
    assert read() == [("007", 1, 9), ("8", 1, 1)]
    assert snapshots.replace(rows(("8", 1, 4)), path, "run_id", ["iteration"]) == 4
    assert read() == [("007", 1, 9), ("8", 1, 4)]


def test_resumed_history_ends_with_the_final_centroids(spark, data_root, folder):
    source = os.path.join(data_root, "sf0.001")
    final = {(r["run_id"], r["ord"], r["cx"], r["cy"]) for r in clustering.kmeans_resume(spark, source, folder).collect()}
    history = clustering.resume_history(spark, source, folder).collect()
    last = {}
    for r in history:
        last[r["run_id"]] = max(last.get(r["run_id"], 0), r["iteration"])
    assert {(r["run_id"], r["ord"], r["cx"], r["cy"]) for r in history if r["iteration"] == last[r["run_id"]]} == final
    assert len({(r["run_id"], r["iteration"], r["ord"]) for r in history}) == len(history)
