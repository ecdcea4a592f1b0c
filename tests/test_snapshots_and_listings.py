from datetime import date, datetime

from pyspark.sql import functions as F

from marquee.operators import listings as L
from marquee.operators import records as R
from marquee.operators import snapshots as S
from tests.fixtures import EDGE_RECORDS, record, rows_df

T1, T2 = datetime(2024, 11, 6, 1), datetime(2024, 11, 7, 1)


def _snaps(spark, rows, columns=None):
    return S.snapshot_rows(R.line_records(rows_df(spark, rows)), columns)


def test_snapshot_winner_order_and_null_keys(spark):
    a = record("E1", "2024-11-05", "old", "Music", "2024-12-01", "onsale", "Rock", "Indie")
    b = dict(a, event_information=dict(a["event_information"], name="new"))
    c = dict(a, event_information=dict(a["event_information"], name="newest-line"))
    nokey = dict(a, event_information=dict(a["event_information"], id_event=None))
    rows = [("f1", 1, T1, a), ("f2", 1, T2, b), ("f2", 3, T2, c), ("f1", 2, T2, a), ("f3", 1, T1, nokey),
            ("f2", 3, T2, c)]
    out = _snaps(spark, rows).collect()
    assert len(out) == 1
    assert (out[0].event_name, out[0].source_file, out[0].line_no) == ("newest-line", "f2", 3)


def test_snapshot_flags_and_names(spark):
    out = {r.id_event: r for r in _snaps(spark, [("f", i, T1, r) for i, r in enumerate(EDGE_RECORDS)],
                                          S.SNAPSHOT_COLUMNS + S.EXTRA_COLUMNS).collect()}
    assert out["E1"].performer_names == ["Aurora", "Birch", "Cedar"]
    assert out["E5"].performer_names == [] and not out["E5"].has_performers
    assert not out["E3"].has_tickets and out["E4"].has_venue is False
    assert out["E1"].pull_date == date(2024, 11, 5)


def _status_snaps(spark, seq):
    rows = []
    for i, (pull, status) in enumerate(seq):
        rows.append(("f", i, T1, record("E1", pull, "x", "Music", "2024-12-01", status, "Rock", "Indie")))
    return _snaps(spark, rows)


def test_status_changes_treat_null_as_a_value(spark):
    seq = [("2024-11-01", "onsale"), ("2024-11-02", "onsale"), ("2024-11-03", None), ("2024-11-04", None),
           ("2024-11-05", "cancelled")]
    out = L.status_changes(_status_snaps(spark, seq)).orderBy("date_event_pull").collect()
    assert [(str(r.date_event_pull.date()), r.previous_status, r.event_status) for r in out] == [
        ("2024-11-03", "onsale", None), ("2024-11-05", None, "cancelled")]


def test_price_changes_only_between_priced_pulls(spark):
    prices = [("2024-11-01", (10, 20, "USD")), ("2024-11-02", None), ("2024-11-03", (10, 20, "USD")),
              ("2024-11-04", (None, 20, "USD")), ("2024-11-05", (None, 20, "USD")), ("2024-11-06", (12, 20, "USD"))]
    rows = [("f", i, T1, record("E1", p, "x", "Music", "2024-12-01", "onsale", "Rock", "Indie", price=pr))
            for i, (p, pr) in enumerate(prices)]
    out = L.price_changes(_snaps(spark, rows)).orderBy("date_event_pull").collect()
    assert [(str(r.date_event_pull.date()), r.prev_min_price, r.min_price, r.min_change) for r in out] == [
        ("2024-11-04", 10.0, None, None), ("2024-11-06", None, 12.0, None)]


def test_genre_rollup_levels(spark):
    snaps = _snaps(spark, [("f", i, T1, r) for i, r in enumerate(EDGE_RECORDS)])
    out = L.genre_rollup(snaps).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r.level, []).append(r)
    assert len(by_level[0]) == 1 and by_level[0][0].n_snapshots == 7 and by_level[0][0].n_events == 6
    assert {r.segment for r in by_level[1]} == {"music", "sports", None}
    assert sum(r.n_snapshots for r in by_level[3]) == 7


def test_currency_mix_and_top_k(spark):
    snaps = _snaps(spark, [("f", i, T1, r) for i, r in enumerate(EDGE_RECORDS)])
    mix = L.currency_mix_by_month(snaps).first().asDict()
    assert mix == {"month": "2024-11", "usd": 4, "cad": 1, "eur": 0, "gbp": 0, "other": 0, "missing": 1, "total": 6}
    top = L.top_venues_by_month(snaps, k=2).orderBy("rank").collect()
    assert [(r.rank, r.venue, r.n_events) for r in top] == [(1, "north hall", 2), (2, "south rink", 2)]


def test_lead_time_bands(spark):
    df = spark.createDataFrame([(d,) for d in (-1, 0, 6, 7, 29, 30, 89, 90, 179, 180)], "d int")
    bands = [r[0] for r in df.select(L.lead_time_band(F.col("d"))).collect()]
    assert bands == ["past", "0-6", "0-6", "7-29", "7-29", "30-89", "30-89", "90-179", "90-179", "180+"]


def test_venue_versions_against_brute_force(spark):
    seq = [("2024-11-01", 100, 5), ("2024-11-02", 100, 5), ("2024-11-03", 100, 6), ("2024-11-04", None, 6),
           ("2024-11-05", None, 6), ("2024-11-06", 100, 5)]
    rows = [("f", i, T1, record(f"E{i}", p, "x", "Music", "2024-12-01", "onsale", "Rock", "Indie",
                                venue=(" Harbor  Hall", cap, sched))) for i, (p, cap, sched) in enumerate(seq)]
    out = L.venue_versions(_snaps(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.venue_capacity, r.event_schedule, str(r.valid_from.date()), r.is_current) for r in out] == [
        (1, 100, 5, "2024-11-01", False), (2, 100, 6, "2024-11-03", False), (3, None, 6, "2024-11-04", False),
        (4, 100, 5, "2024-11-06", True)]
    assert out[0].valid_to == out[1].valid_from and out[-1].valid_to is None
    assert {r.venue for r in out} == {"harbor hall"}
