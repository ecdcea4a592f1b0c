from datetime import date, datetime

from pyspark.sql import functions as F

from marquee.operators import calendar as C
from marquee.operators import dimensions as D
from marquee.operators import facts as FX
from marquee.operators import records as R
from tests.fixtures import EDGE_RECORDS, lines_df

AS_OF = datetime(2025, 1, 15)


def _silver(spark, records):
    recs = R.line_records(lines_df(spark, records))
    return R.silver_tickets(recs), R.silver_events(recs), R.silver_performers(recs), R.silver_venues(recs)


def _rows_and_keys(df, key):
    rows = df.collect()
    return len(rows), len({r[key] for r in rows if r[key] is not None})


def test_dimensions_of_edge_records(spark):
    t, e, p, v = _silver(spark, EDGE_RECORDS)
    assert _rows_and_keys(D.dim_currency(t, AS_OF), "currency_bk") == (3, 2)
    assert _rows_and_keys(D.dim_event_type(e, AS_OF), "event_bk") == (4, 2)
    assert _rows_and_keys(D.dim_event_status(e, AS_OF), "event_bk") == (3, 3)
    assert _rows_and_keys(D.dim_event_genre(e, AS_OF), "event_bk") == (4, 2)
    assert _rows_and_keys(D.dim_venue(v, AS_OF), "venue_bk") == (6, 3)
    perf = D.dim_performer(p, AS_OF)
    assert _rows_and_keys(perf, "performer_bk") == (6, 4)
    assert "Cedar" not in {r.performer_description for r in perf.collect()}
    dim = D.dim_currency(t, AS_OF).first()
    assert dim.effective_date == AS_OF and dim.end_date is None


def test_fact_keeps_only_complete_records_and_multiplies_copies(spark):
    fact = FX.event_fact(FX.join_silver(*_silver(spark, EDGE_RECORDS)), AS_OF)
    rows = fact.collect()
    assert len(rows) == 4
    late = [r for r in rows if r.event_name == "Late"][0]
    assert late.dim_venue is None and late.dim_currency is None
    assert late.dim_performer2 == "fee32a90fa68beba65301a3be115a1da90243d2f"
    assert all(r.load_date == date(2025, 1, 15) for r in rows)
    doubled = FX.event_fact(FX.join_silver(*_silver(spark, EDGE_RECORDS + EDGE_RECORDS[:1])), AS_OF)
    assert doubled.count() == 19


def test_performer_delta_feedback_and_insert_only_load(spark):
    _, _, p, _ = _silver(spark, EDGE_RECORDS)
    empty = spark.createDataFrame([], D.with_performer_key(D.dim_performer(p, AS_OF)).schema)
    run1 = D.dim_performer_delta(p, empty, AS_OF)
    run2 = D.dim_performer_delta(p, run1, AS_OF)
    run3 = D.dim_performer_delta(p, run2, AS_OF)
    assert (run1.count(), run2.count(), run3.count()) == (6, 1, 6)
    stored = run1
    delta = D.dim_performer_delta(p, stored, AS_OF)
    assert D.members_to_append(delta, stored).count() == 0


def test_surrogate_keys_are_gap_free_in_order(spark):
    _, _, _, v = _silver(spark, EDGE_RECORDS * 3)
    dim = D.dim_venue(v, AS_OF).drop("effective_date", "end_date").repartition(5)
    order = ["venue_bk", *D.VENUE_ATTRIBUTES]
    got = D.with_surrogate_key(dim, "venue_sk", order).collect()
    assert sorted(r.venue_sk for r in got) == list(range(1, len(got) + 1))

    def sort_key(r):
        return tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in order)

    expected = sorted(got, key=sort_key)
    assert [r.venue_sk for r in expected] == list(range(1, len(got) + 1))


def test_one_row_per_key_takes_smallest_tuple(spark):
    df = spark.createDataFrame([("k", "b", 1), ("k", None, 5), ("k", "a", 0), (None, "z", 1)], "k string, a string, b int")
    out = D.one_row_per_key(df, "k", ["a", "b"]).collect()
    assert [(r.k, r.a, r.b) for r in out] == [("k", None, 5)]


def test_calendar(spark):
    cal = C.dim_date(spark)
    assert cal.count() == 73413
    rows = {r.date: r for r in cal.where(F.col("date").isin(
        date(1900, 1, 1), date(2024, 2, 29), date(2100, 12, 30))).collect()}
    first, leap, last = rows[date(1900, 1, 1)], rows[date(2024, 2, 29)], rows[date(2100, 12, 30)]
    assert (first.date_sk, first.day_name, first.day_of_week, first.month_id) == ("1019000101", "Monday", 1, "190001")
    assert (leap.date_sk, leap.day_name, leap.day_of_week, leap.quarter_id) == ("4535920240229", "Thursday", 4, "2024Q1")
    assert leap.first_day_quarter == date(2024, 1, 1) and leap.last_day_quarter == date(2024, 3, 31)
    assert leap.last_day_month == date(2024, 2, 29) and leap.month_name == "February"
    assert (last.date_sk, last.last_day_month, last.first_day_quarter) == ("7342221001230", date(2100, 12, 31),
                                                                           date(2100, 10, 1))
