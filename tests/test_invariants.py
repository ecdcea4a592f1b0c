"""Invariants of the star schema that hold whatever the data."""

from datetime import datetime

from pyspark.sql import functions as F

from marquee.functions import keys as K
from marquee.operators import dimensions as D
from marquee.operators import facts as FX
from marquee.operators import listings as L
from marquee.operators import records as R
from marquee.operators import snapshots as S
from tests.fixtures import EDGE_RECORDS, lines_df

AS_OF = datetime(2025, 1, 15)
EMPTY_PERFORMER_KEY = "fee32a90fa68beba65301a3be115a1da90243d2f"


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def _results(spark, lines):
    recs = R.line_records(lines)
    fact = FX.event_fact(FX.join_silver(R.silver_tickets(recs), R.silver_events(recs), R.silver_performers(recs),
                                        R.silver_venues(recs)), AS_OF)
    snaps = S.event_snapshots(recs)
    return [_sorted(fact), _sorted(snaps), _sorted(L.genre_rollup(snaps)),
            _sorted(D.dim_venue(R.silver_venues(recs), AS_OF))]


def test_results_do_not_depend_on_partitioning(spark):
    lines = lines_df(spark, EDGE_RECORDS * 3 + EDGE_RECORDS[:2])
    base = _results(spark, lines.coalesce(1))
    assert _results(spark, lines.repartition(7)) == base
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _results(spark, lines.repartition(5, "line_no")) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_fact_keys_are_in_their_dimensions(spark):
    recs = R.line_records(lines_df(spark, EDGE_RECORDS))
    t, e, p, v = R.silver_tickets(recs), R.silver_events(recs), R.silver_performers(recs), R.silver_venues(recs)
    fact = FX.event_fact(FX.join_silver(t, e, p, v), AS_OF)
    dims = {
        "dim_currency": D.dim_currency(t, AS_OF).select(F.col("currency_bk").alias("k")),
        "dim_event_genre": D.dim_event_genre(e, AS_OF).select(F.col("event_bk").alias("k")),
        "dim_event_status": D.dim_event_status(e, AS_OF).select(F.col("event_bk").alias("k")),
        "dim_event_type": D.dim_event_type(e, AS_OF).select(F.col("event_bk").alias("k")),
        "dim_performer1": D.dim_performer(p, AS_OF).select(F.col("performer_bk").alias("k")),
        "dim_performer2": D.dim_performer(p, AS_OF).select(F.col("performer_bk").alias("k")),
        "dim_venue": D.dim_venue(v, AS_OF).select(F.col("venue_bk").alias("k")),
    }
    for column, dim in dims.items():
        missing = (fact.select(F.col(column).alias("k")).where(F.col("k").isNotNull())
                   .join(dim, "k", "left_anti").distinct().collect())
        assert [r.k for r in missing] in ([], [EMPTY_PERFORMER_KEY]), column


def test_silver_has_one_row_per_record_and_keys_ignore_case(spark):
    recs = R.line_records(lines_df(spark, EDGE_RECORDS + EDGE_RECORDS[:1]))
    for section in R.SECTIONS:
        assert R.silver_table(recs, section).count() == 8
    df = spark.createDataFrame([("USD", "usd", "Usd ")], "a string, b string, c string")
    row = df.select(K.currency_key("a").alias("a"), K.currency_key("b").alias("b"),
                    K.currency_key("c").alias("c")).first()
    assert row.a == row.b != row.c


def test_run_time_does_not_shift_with_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        recs = R.line_records(lines_df(spark, EDGE_RECORDS[:1]))
        dim = D.dim_currency(R.silver_tickets(recs), AS_OF).first()
        ev = R.silver_events(recs).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert dim.effective_date == AS_OF
    assert str(ev.date_event_pull) == "2024-11-05 00:00:00"
