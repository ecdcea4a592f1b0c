"""Hand-built landing records and API pages for the tests.

All names, ids and prices here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import schemas


def record(id_, pull, name, type_, date, status, genre, subgenre, venue=None, price=None, performers=()):
    """A landing record; ``venue`` is (name, capacity, count), ``price`` (min, max, currency)."""
    p = f"{pull}T00:00:00Z"
    rec = {
        "event_information": {"id_event": id_, "date_event_pull": p, "name": name, "type": type_,
                              "dates": date, "status": status, "genre": genre, "subgenre": subgenre},
        "venue_details": {},
        "ticket_sales": {},
        "artist_performer_details": [],
    }
    if venue is not None:
        rec["venue_details"] = {"id_event": id_, "date_event_pull": p, "name": venue[0],
                                "location": {"latitude": "40.5", "longitude": "-73.25", "address": "1 Main St"},
                                "capacity": venue[1], "event_schedule": venue[2]}
    if price is not None:
        rec["ticket_sales"] = {"id_event": id_, "date_event_pull": p,
                               "price_range": {"min": price[0], "max": price[1], "currency": price[2]},
                               "sale_dates": "2024-10-01T10:00:00Z", "available_quantities": "Limit 8"}
    rec["artist_performer_details"] = [
        {"id_event": id_, "date_event_pull": p, "name": n, "genre": "Rock", "popularity": c,
         "event_participation_history": c} for n, c in performers]
    return rec


EDGE_RECORDS = [
    record("E1", "2024-11-05", "Opening", "Music", "2024-12-01", "onsale", "Rock", "Indie",
           ("North Hall", None, 12), (20, 80, "USD"), [("Aurora", 7), ("Birch", 3), ("Cedar", 1)]),
    record("E1", "2024-11-04", "Opening", "Music", "2024-12-01", "onsale", "Rock", "Indie",
           ("North Hall", None, 13), (20, 80, "USD"), [("Aurora", 7), ("Birch", 3)]),
    record("E2", "2024-11-05", "Solo", "MUSIC", "2024-12-02", "onsale", "Rock", None,
           ("North Hall", 0, 12), (10, 10, "usd"), [("aurora", 7)]),
    record("E3", "2024-11-05", "Unpriced", "Sports", "2024-12-03", "offsale", "Hockey", "Minor",
           ("South Rink", 900, 4), None, [("Dune", None)]),
    record("E4", "2024-11-05", None, "Sports", None, "onsale", "Hockey", "Minor",
           None, (5, 9, "CAD"), [("Dune", 0)]),
    record("E5", "2024-11-05", "Café", None, "2024-12-05", "cancelled", None, None,
           ("South Rink", 900, 4), (1, 2, "USD"), []),
    record("E6", "2024-11-05", "Late", "Music", "2100-12-31", "onsale", "Rock", "Indie",
           ("East Barn", 50, None), (3, 4, None), [("Birch", 3)]),
]


def lines_df(spark: SparkSession, records, file="landing/f1.jsonl",
             loaded_at=datetime(2024, 11, 6, 1, 0, 0)) -> DataFrame:
    rows = [(file, i + 1, loaded_at, r if isinstance(r, str) else json.dumps(r, ensure_ascii=False))
            for i, r in enumerate(records)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES)


def rows_df(spark: SparkSession, rows) -> DataFrame:
    """Landing lines from explicit (file, line_no, loaded_at, record) tuples."""
    data = [(f, n, t, r if isinstance(r, str) else json.dumps(r, ensure_ascii=False)) for f, n, t, r in rows]
    return spark.createDataFrame(data, schemas.LANDING_LINES)


def api_event(id_, name="Show", venues=None, classifications=None, price_ranges="absent", attractions=None,
              provider="boxline"):
    ev = {"id": id_, "name": name, "dates": {"start": {"localDate": "2024-12-01"}, "status": {"code": "onsale"}},
          "sales": {"public": {"startDateTime": "2024-10-01T10:00:00Z"}}, "ticketLimit": {"info": "Limit 6"}}
    if classifications is not None:
        ev["classifications"] = classifications
    if price_ranges != "absent":
        ev["priceRanges"] = price_ranges
    emb = {}
    if venues is not None:
        emb["venues"] = venues
    if attractions is not None:
        emb["attractions"] = attractions
    if emb:
        ev["_embedded"] = emb
    return ev


def page_body(events, total_pages=1, embedded=True):
    body = {"page": {"size": 20, "totalElements": len(events), "totalPages": total_pages, "number": 0}}
    if embedded:
        body["_embedded"] = {"events": events}
    return json.dumps(body)


def feed_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (fetch_id, crawl_id, start_param, page_no, status, fetched_at, body)."""
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def crawl_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (crawl_id, resumed_from, per_date_limit, max_records)."""
    data = [(c, "US", "boxline", 20, m, d, "2024-08-12T00:00:00Z", datetime(2024, 8, 12), r, "completed")
            for c, r, d, m in rows]
    return spark.createDataFrame(data, schemas.CRAWL_RUNS)
