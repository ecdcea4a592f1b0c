import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.functions import keys as K
from marquee.functions.text import normalize_name
from marquee.operators import records as R
from tests.fixtures import EDGE_RECORDS, lines_df, record

# Digests of fixed key texts (lowercase hex SHA-1).
KNOWN_DIGESTS = {
    "usd": "8084589732a6f17a79bed9e80442f850821dfbf3",
    "music": "3a01be17246d588caf9a649f8a04e3e5d629db94",
    "onsale": "e7c8d502cac100639e3aa8ed1031bdd455177687",
    "rock;indie": "eb5a42448c3c8fb67f07211215eca6285daed079",
    "north hall;0;12": "7886693fc1cbe571dc40bfafb7955c27e97ac5d4",
    "aurora;7;7": "0b5935213c11c88028fec90b08470f6efed4d7d4",
    "birch;3;3": "904c8fd622413efc262b70e15328e1b025a5bb0e",
    ";0;0": "fee32a90fa68beba65301a3be115a1da90243d2f",
}


def test_key_definitions_match_known_digests(spark):
    df = spark.createDataFrame(
        [("USD", "Music", "ONSALE", "Rock", "Indie", "North Hall", None, 12, "Aurora", 7, 7, None, None, None)],
        "cur string, typ string, st string, g string, sg string, vn string, cap bigint, sched bigint, "
        "pn string, pp bigint, ph bigint, qn string, qp bigint, qh bigint")
    row = df.select(
        K.currency_key("cur").alias("usd"), K.event_type_key("typ").alias("music"),
        K.event_status_key("st").alias("onsale"), K.genre_key("g", "sg").alias("rock;indie"),
        K.venue_key("vn", "cap", "sched").alias("north hall;0;12"),
        K.performer_key("pn", "pp", "ph").alias("aurora;7;7"),
        K.performer_key("qn", "qp", "qh").alias(";0;0"),
    ).first().asDict()
    for text, digest in row.items():
        assert digest == KNOWN_DIGESTS[text], text


def test_null_part_makes_key_null_and_spaces_matter(spark):
    df = spark.createDataFrame([(None, "Rock", " Music", "x", None)], "a string, b string, c string, n string, s bigint")
    row = df.select(K.genre_key("b", "a").alias("g"), K.event_type_key("c").alias("t"),
                    K.venue_key("n", "s", "s").alias("v")).first()
    assert row.g is None and row.v is None
    assert row.t != KNOWN_DIGESTS["music"]


def test_normalize_name(spark):
    df = spark.createDataFrame([("  Harbor\t Line   ARENA ",)], "n string")
    assert df.select(normalize_name("n")).first()[0] == "harbor line arena"


def test_silver_tables_keep_one_row_per_record(spark):
    recs = R.line_records(lines_df(spark, EDGE_RECORDS))
    for section in R.SECTIONS:
        assert R.silver_table(recs, section).count() == 7
    venues = R.silver_venues(recs).where(F.col("id_event").isNull()).collect()
    assert len(venues) == 1 and venues[0].venue_name is None and venues[0].source_file == "landing/f1.jsonl"
    perf = {r.id_event: r for r in R.silver_performers(recs).collect() if r.id_event}
    assert perf["E1"].team2_name == "Birch"
    assert perf["E2"].team2_name is None


def test_silver_types_and_wall_clock(spark):
    recs = R.line_records(lines_df(spark, EDGE_RECORDS[:1]))
    ev = R.silver_events(recs).first()
    assert str(ev.date_event_pull) == "2024-11-05 00:00:00"
    assert str(ev.event_date) == "2024-12-01"
    ve = R.silver_venues(recs).first()
    assert ve.venue_latitude == 40.5 and ve.venue_capacity is None and ve.event_schedule == 12
    ti = R.silver_tickets(recs).first()
    assert str(ti.sale_start_date) == "2024-10-01 10:00:00" and ti.ticket_limit == "Limit 8"


def test_unconvertible_value_fails(spark):
    bad = record("E9", "2024-11-05", "Bad date", "Music", "TBA", "onsale", "Rock", "Indie")
    with pytest.raises((PySparkException, Py4JJavaError)):
        R.silver_events(R.line_records(lines_df(spark, [bad]))).collect()


def test_malformed_json_fails(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        R.line_records(lines_df(spark, ['{"event_information": {']), keep_raw=False).collect()


def test_empty_section_forms(spark):
    rec_null = dict(EDGE_RECORDS[0], venue_details=None, ticket_sales={})
    recs = R.line_records(lines_df(spark, [rec_null]))
    row = recs.select(R.has_section("venue_details").alias("v"), R.has_section("ticket_sales").alias("t"),
                      R.n_performers().alias("n")).first()
    assert (row.v, row.t, row.n) == (False, False, 3)


def test_flatten_both_layouts(spark):
    lines = lines_df(spark, EDGE_RECORDS[:2])
    arrays = spark.createDataFrame(
        [("a.json", json.dumps(EDGE_RECORDS[2:5], indent=4), None), ("empty.json", "[]", None)],
        "filename string, raw_data string, loaded_at timestamp_ntz")
    flat = R.flatten_bronze(R.bronze(lines, arrays))
    rows = sorted((r.source_file, r.position) for r in flat.collect())
    assert rows == [("a.json", 0), ("a.json", 1), ("a.json", 2), ("landing/f1.jsonl", 0), ("landing/f1.jsonl", 0)]
