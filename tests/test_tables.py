"""Stored tables: versions, added batches, buckets and pull dates."""

import os
from datetime import date, datetime
from glob import glob

import pytest

from marquee.operators import facts as FX
from marquee.plans import jobs
from marquee.session import stored_once
from marquee.sources import tables as T
from tests.fixtures import EDGE_RECORDS, lines_df, record

DAY = datetime(2025, 1, 15)


def test_only_the_newest_versions_stay(spark, scratch):
    path = T.table_path(scratch, "silver", "t")
    for k in range(5):
        T.write_table(spark.range(k + 1), scratch, "silver", "t")
        assert T.expire_versions(spark, path, 2) == []
    assert len(T.complete_versions(spark, path)) == len(glob(f"{path}/version=*")) == 2
    assert T.read_table(spark, scratch, "silver", "t").count() == 5
    with pytest.raises(ValueError):
        T.expire_versions(spark, path, 0)


def test_versions_of_other_runs_are_named_but_stay(spark, scratch):
    path = T.table_path(scratch, "silver", "t")
    for k in range(3):
        spark.range(k).write.parquet(f"{path}/version=10{k}")  # as an earlier run left them
    T.write_table(spark.range(9), scratch, "silver", "t")
    left = T.expire_versions(spark, path, 1)
    assert [os.path.basename(f) for f in left] == ["version=100", "version=101", "version=102"]
    assert len(glob(f"{path}/version=*")) == 4


def _half_written(spark, folder, df):
    """What a job leaves that ended before its commit: files, but no mark of success."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)


def test_half_a_batch_is_never_read(spark, scratch):
    first, second = (lines_df(spark, EDGE_RECORDS[a:b], file=f) for a, b, f in ((0, 2, "f1"), (2, 7, "f2")))
    jobs.load_new_files(first, None, scratch)
    path = T.table_path(scratch, "bronze", jobs.BRONZE_TABLE)
    version = T.current_version(spark, path)
    half = T.read_table(spark, scratch, "bronze", jobs.BRONZE_TABLE).limit(1).selectExpr("raw_data", "'f2' AS filename", "loaded_at")
    _half_written(spark, f"{path}/added={version.rpartition('=')[2]}/batch=1", half)
    stored = [jobs.load_new_files(first.unionByName(second), None, scratch) for _ in range(2)][1]
    assert {r.filename: r["count"] for r in stored.groupBy("filename").count().collect()} == {"f1": 2, "f2": 5}


def test_half_a_merge_changes_nothing(spark, scratch):
    rows = [record(f"E{i}", f"2024-11-0{1 + i % 3}", "Show", "Music", "2024-12-01", "onsale", "Rock", "Indie") for i in range(9)]
    path = os.path.join(scratch, "current")
    jobs.merge_current(lines_df(spark, rows), path)
    empty = spark.createDataFrame([(date(2024, 11, 1), 1)], "pull_date date, n int")
    _half_written(spark, f"{path}/rows/version={10 ** 19}", empty)
    _half_written(spark, f"{path}/dates/version={10 ** 19}", empty)
    again = jobs.merge_current(lines_df(spark, rows[:2]), path)
    assert sorted(r.id_event for r in again.collect()) == [f"E{i}" for i in range(9)]


def test_silver_in_buckets_joins_without_a_shuffle(spark, scratch):
    jobs.load_bronze(lines_df(spark, EDGE_RECORDS), None, scratch)
    jobs.refresh_silver(spark, scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t, e, p, v = (T.read_bucketed(spark, scratch, "silver", n, FX.JOIN_KEYS)
                      for n in ("ticket_sales", "event_information", "artist_performer_details", "venue_details"))
        fact = FX.event_fact(FX.join_silver(t, e, p, v), DAY)
        assert fact.count() == 4
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(("read_", "written_"))]


def test_one_day_of_the_fact_reads_one_folder(spark, scratch):
    rows = [record(f"E{i}", f"2024-11-0{1 + i % 3}", "Show", "Music", "2024-12-01", "onsale", "Rock", "Indie",
                   venue=("Hall", 9, 1), price=(5, 9, "USD"), performers=[("Ann", 1)]) for i in range(9)]
    jobs.nightly_refresh(spark, lines_df(spark, rows), None, scratch, DAY)
    day = jobs.stored_fact(spark, scratch).where("pull_date = date'2024-11-02'")
    assert day.count() == 3 and len(day.inputFiles()) >= 1
    scan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pull_date" in scan


def test_stored_rows_are_read_by_column(spark):
    kept = stored_once(spark.range(3).selectExpr("id", "id * 2 AS twice"), "rows")
    assert "ReadSchema: struct<twice:bigint>" in kept.select("twice")._jdf.queryExecution().executedPlan().toString()
