import json
import os
from datetime import datetime, timedelta

from marquee.operators import facts as FX
from marquee.operators import records as R
from marquee.operators import snapshots as S
from marquee.plans import jobs
from marquee.sources import schemas
from marquee.sources.landing_files import load_raw, read_landing, write_landing
from marquee.sources.tables import read_or_empty, read_table, write_table
from marquee.streaming.feed import start_feed_to_landing
from marquee.streaming.landing import start_silver_events
from tests.fixtures import EDGE_RECORDS, api_event, crawl_df, feed_df, lines_df, page_body, rows_df

AS_OF = datetime(2025, 1, 15)
T1 = datetime(2024, 11, 6, 1)


def _arrays(spark):
    return spark.createDataFrame([("exports/a.json", json.dumps(EDGE_RECORDS[4:], indent=4), T1),
                                  ("exports/empty.json", "[]", T1)],
                                 "filename string, raw_data string, loaded_at timestamp_ntz")


def _roster(spark):
    return spark.createDataFrame([("aurora", 7, 7, datetime(2024, 6, 1), None),
                                  (None, None, None, datetime(2024, 6, 30, 2), None)], schemas.PERFORMER_ROSTER)


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_nightly_refresh_and_rerun(spark, scratch):
    lines, arrays = lines_df(spark, EDGE_RECORDS[:4]), _arrays(spark)
    fact = jobs.nightly_refresh(spark, lines, arrays, scratch, AS_OF, _roster(spark))
    recs = R.flatten_bronze(R.bronze(lines, arrays))
    expected = FX.event_fact(FX.join_silver(R.silver_tickets(recs), R.silver_events(recs),
                                            R.silver_performers(recs), R.silver_venues(recs)), AS_OF)
    assert _sorted(fact) == _sorted(expected)
    report = {r.table_name: r.n_rows for r in jobs.gold_report(spark, scratch).collect()}
    assert report["dim_date"] == 73413 and report["fact_event_details"] == 4
    dim1 = _sorted(read_table(spark, scratch, "gold", "dim_performer"))
    # The roster's "aurora" matches both case variants, and its own member without a name is the null-name candidate.
    names = sorted((r.performer_description or "", r.effective_date == AS_OF) for r in dim1)
    assert names == [("", False), ("Birch", True), ("Dune", True), ("Dune", True), ("aurora", False)]
    jobs.nightly_refresh(spark, lines, arrays, scratch, AS_OF, _roster(spark))
    assert _sorted(read_table(spark, scratch, "gold", "dim_performer")) == dim1
    audit = {r.column_name: r.failures for r in read_table(spark, scratch, "audit", "not_null").collect()}
    assert audit == {"event_name": 1, "event_date": 1, "venue_name": 1}


def test_nightly_refresh_scans_events_once_for_their_dimensions(spark, scratch, monkeypatch):
    written, write_tables = {}, jobs.write_tables

    def noted(tables, *args, **kwargs):
        written.update(tables)
        write_tables(tables, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_tables", noted)
    for report in ("silver_report", "gold_report"):  # nobody reads them in a nightly run
        monkeypatch.setattr(jobs, report, lambda *_: 1 / 0)
    jobs.nightly_refresh(spark, lines_df(spark, EDGE_RECORDS + EDGE_RECORDS[4:]), None, scratch, AS_OF, _roster(spark))
    scanned = {n: any("/silver/event_information/" in f for f in df.inputFiles()) for n, df in written.items()}
    assert not [n for n in ("dim_event_type", "dim_event_status", "dim_event_genre") if scanned[n]]
    members = {n: _sorted(read_table(spark, scratch, "gold", n).drop("event_bk", "effective_date", "end_date"))
               for n in ("dim_event_type", "dim_event_status", "dim_event_genre")}
    assert members == {"dim_event_type": [("MUSIC",), ("Music",), ("Sports",), (None,)],
                       "dim_event_status": [("cancelled",), ("offsale",), ("onsale",)],
                       "dim_event_genre": [("Hockey", "Minor"), ("Rock", "Indie"), ("Rock", None), (None, None)]}


def test_full_refresh_replaces(spark, scratch):
    empty = read_or_empty(spark, scratch, "silver", "event_information", schemas.EVENT_INFORMATION)
    assert empty.count() == 0 and empty.schema == schemas.EVENT_INFORMATION
    events = R.silver_events(R.line_records(lines_df(spark, EDGE_RECORDS)))
    write_table(events, scratch, "silver", "event_information")
    write_table(events, scratch, "silver", "event_information")
    assert read_table(spark, scratch, "silver", "event_information").count() == 7


def test_incremental_bronze_loads_each_file_once(spark, scratch):
    a = lines_df(spark, EDGE_RECORDS[:2] + EDGE_RECORDS[:1], file="f1")
    b = lines_df(spark, EDGE_RECORDS[2:4], file="f2")
    jobs.load_new_files(a, None, scratch)
    jobs.load_new_files(a.unionByName(b), _arrays(spark), scratch)
    out = jobs.load_new_files(b, _arrays(spark), scratch)
    counts = {r.filename: r["count"] for r in out.groupBy("filename").count().collect()}
    assert counts == {"f1": 3, "f2": 2, "exports/a.json": 1, "exports/empty.json": 1}


def test_merge_current_equals_snapshots(spark, scratch):
    e1_new = dict(EDGE_RECORDS[0], event_information=dict(EDGE_RECORDS[0]["event_information"], name="Renamed"))
    first = rows_df(spark, [("f1", i, T1, r) for i, r in enumerate(EDGE_RECORDS)])
    second = rows_df(spark, [("f2", 1, T1 + timedelta(days=1), e1_new), ("f0", 9, T1 - timedelta(days=1), e1_new)])
    path = os.path.join(scratch, "current")
    jobs.merge_current(first, path)
    jobs.merge_current(second, path)
    out = jobs.merge_current(second, path).select(*jobs.CURRENT_COLUMNS)
    expected = S.snapshot_rows(R.line_records(first.unionByName(second)), jobs.CURRENT_COLUMNS)
    assert _sorted(out) == _sorted(expected)
    assert {r.event_name for r in out.where("id_event = 'E1'").collect()} == {"Renamed", "Opening"}


def test_landing_files_round_trip(spark, scratch):
    recs = read_landing(spark, _write_json_lines(scratch, EDGE_RECORDS))
    path = os.path.join(scratch, "landing")
    write_landing(recs, path)
    back = read_landing(spark, path)
    assert _sorted(back) == _sorted(recs)
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".json")][0], encoding="utf-8").read()
    assert "Café" in text or "Opening" in text
    raw = load_raw(spark, path, "lines", AS_OF)
    assert R.flatten_bronze(raw).count() == 7
    arr = os.path.join(scratch, "arrays")
    os.makedirs(arr)
    with open(os.path.join(arr, "export.json"), "w", encoding="utf-8") as f:
        json.dump(EDGE_RECORDS, f, indent=4, ensure_ascii=False)
    with open(os.path.join(arr, "empty.json"), "w", encoding="utf-8") as f:
        f.write("[]")
    bronze = load_raw(spark, arr, "array", AS_OF)
    assert bronze.count() == 2
    assert R.silver_events(R.flatten_bronze(bronze)).count() == 7


def _write_json_lines(folder, records):
    path = os.path.join(folder, "src.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        for r in records:
            f.write(json.dumps(r, ensure_ascii=False) + "\n")
    return path


def test_stream_landing_to_silver_survives_restarts(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    parts = [EDGE_RECORDS[:3], EDGE_RECORDS[3:5] + EDGE_RECORDS[:1], EDGE_RECORDS[5:]]
    for i, part in enumerate(parts):
        lines_df(spark, part, file=f"f{i}").write.mode("append").parquet(source)
        start_silver_events(spark, source, sink, ckpt).awaitTermination()
    start_silver_events(spark, source, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    expected = None
    for i, part in enumerate(parts):
        df = R.silver_events(R.line_records(lines_df(spark, part, file=f"f{i}")))
        expected = df if expected is None else expected.unionByName(df)
    assert _sorted(got) == _sorted(expected)


def test_stream_feed_ignores_failed_and_repeated_fetches(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    t0 = datetime(2024, 8, 12, 6)
    sp = "2024-08-12T00:00:00Z"
    p0 = page_body([api_event("A"), api_event("B")], total_pages=2)
    p1 = page_body([api_event("C")], total_pages=2)
    p1_late = page_body([api_event("X")], total_pages=2)
    batches = [
        [(1, 1, sp, 0, 200, t0, p0), (2, 1, sp, 1, 503, t0 + timedelta(seconds=1), "<html/>")],
        [(3, 1, sp, 1, 200, t0 + timedelta(seconds=5), p1), (4, 1, sp, 0, 200, t0 + timedelta(seconds=6), p0)],
        [(5, 2, sp, 1, 200, t0 + timedelta(hours=5), p1_late)],
    ]
    runs = crawl_df(spark, [(1, None, 1000, 9000), (2, 1, 1000, 9000)])
    for rows in batches:
        feed_df(spark, rows).write.mode("append").parquet(source)
        start_feed_to_landing(spark, source, runs, sink, ckpt).awaitTermination()
    got = sorted((r.crawl_id, r.page_no, r.pos, r.id_event) for r in spark.read.parquet(sink).collect())
    assert got == [(1, 0, 0, "A"), (1, 0, 1, "B"), (1, 1, 0, "C")]


def test_feed_state_is_checkpointed_by_its_changes(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    runs = crawl_df(spark, [(1, None, 1000, 9000)])
    for page in range(2):
        body = page_body([api_event(f"E{page}")], total_pages=2)
        feed_df(spark, [(page, 1, "2024-08-12T00:00:00Z", page, 200, datetime(2024, 8, 12, 6, page), body)]
                ).write.mode("append").parquet(source)
        start_feed_to_landing(spark, source, runs, sink, ckpt).awaitTermination()
    partitions = [os.path.join(ckpt, "state", "0", p) for p in os.listdir(os.path.join(ckpt, "state", "0")) if p.isdigit()]
    assert partitions and all({"1.changelog", "2.changelog"} <= set(os.listdir(p)) for p in partitions)
    assert sorted(r.id_event for r in spark.read.parquet(sink).collect()) == ["E0", "E1"]


def test_gzip_landing_files_and_missing_input(spark, scratch):
    import gzip

    import pytest
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    folder = os.path.join(scratch, "gz")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "part-0.jsonl.gz"), "wt", encoding="utf-8") as f:
        for r in EDGE_RECORDS:
            f.write(json.dumps(r, ensure_ascii=False) + "\n")
    raw = load_raw(spark, folder, "lines", AS_OF)
    assert R.silver_events(R.flatten_bronze(raw)).count() == 7
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_raw(spark, os.path.join(scratch, "absent"), "lines", AS_OF).count()


def test_failed_silver_stops_the_run_before_gold(spark, scratch):
    import pytest
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from tests.fixtures import record

    bad = record("E9", "2024-11-05", "Bad date", "Music", "TBA", "onsale", "Rock", "Indie")
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.nightly_refresh(spark, lines_df(spark, EDGE_RECORDS + [bad]), None, scratch, AS_OF)
    assert not os.path.exists(os.path.join(scratch, "gold"))
