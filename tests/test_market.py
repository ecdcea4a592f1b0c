from datetime import date, datetime

import pytest

from marquee.operators import catalog as C
from marquee.operators import market as M
from marquee.operators.fields import inner_values

COLUMNS = ("id_event string, date_event_pull timestamp_ntz, pull_date date, event_type string, event_date date, "
           "event_status string, min_price double, max_price double, price_currency string")


def _snapshots(spark, *rows):
    """Snapshots from (id, (month, day) of the pull, type, (month, day) of the event, status, min, max, currency)."""
    return spark.createDataFrame(
        [(i, datetime(2024, *p), date(2024, *p), t, d and date(2024, *d), *rest) for i, p, t, d, *rest in rows], COLUMNS)


def test_events_keep_their_state_between_pulls_and_end_with_their_date(spark):
    out = {(r.day.day, r.segment): tuple(r)[2:] for r in M.daily_state(_snapshots(
        spark,
        ("a", (5, 1), " Music ", (5, 4), "OnSale", 10.0, None, "usd "),
        ("a", (5, 3), "music", (5, 4), "offsale", None, None, "USD"),
        ("b", (5, 2), "music", None, "onsale", 30.0, None, "USD"),   # no date: listed up to the last pull
        ("c", (5, 2), None, (4, 1), "onsale", 1.0, None, "USD"),     # took place before its first pull
        ("d", (5, 6), None, (9, 1), None, 5.0, None, "EUR"))).collect()}
    assert out == {(1, "music"): (1, 1, 1, 10.0), (2, "music"): (2, 2, 2, 20.0), (3, "music"): (2, 1, 1, 30.0),
                   (4, "music"): (2, 1, 1, 30.0), (5, "music"): (1, 1, 1, 30.0), (6, "music"): (1, 1, 1, 30.0),
                   (6, None): (1, 0, 0, None)}


def test_survival_counts_events_still_on_sale_as_long_as_watched(spark):
    sale = lambda i, day, status: (i, (5, day), "x", None, status, None, None, None)
    out = M.onsale_survival(_snapshots(
        spark, sale("a", 1, "onsale"), sale("a", 3, None), sale("a", 4, "Offsale"), sale("a", 9, "onsale"),
        sale("b", 1, "ONSALE"), sale("b", 3, "onsale"),                            # watched for two days
        sale("c", 1, "onsale"), sale("c", 6, "cancelled"),
        sale("d", 1, "offsale"), sale("d", 2, "onsale"), sale("e", 1, None),       # not on sale at first
        sale("f", 2, "onsale"), sale("f", 3, "cancelled"))).orderBy("days").collect()
    assert [tuple(r)[:4] for r in out] == [("x", 1, 4, 1), ("x", 3, 2, 1), ("x", 5, 1, 1)]
    assert [r.survival for r in out] == pytest.approx([0.75, 0.375, 0.0])


def test_price_index_compares_events_with_themselves_and_fills_months(spark):
    price = lambda i, pull, low, high=None, currency="EUR": (i, pull, None, None, None, low, high, currency)
    out = M.price_index(_snapshots(
        spark, price("a", (1, 1), 5.0), price("a", (1, 9), 10.0), price("a", (2, 1), 20.0, 30.0, " eur"),
        price("b", (1, 1), 10.0), price("b", (2, 1), 5.0), price("c", (2, 1), 900.0), price("c", (5, 1), 90.0),
        price("a", (2, 2), 0.0), price("a", (2, 3), 9.0, 8.0), price("a", (6, 1), 7.0), price("c", (6, 1), 45.0),
        price("z", (3, 1), 4.0, None, None))).collect()
    got = {(r.currency, r.month): (r.n_matched, r.change, r.price_index) for r in out}
    assert got == {("EUR", "2024-01"): (0, None, 100.0), ("EUR", "2024-02"): (2, pytest.approx(1.0), pytest.approx(100.0)),
                   ("EUR", "2024-03"): (0, None, pytest.approx(100.0)), ("EUR", "2024-04"): (0, None, pytest.approx(100.0)),
                   ("EUR", "2024-05"): (0, None, pytest.approx(100.0)),
                   ("EUR", "2024-06"): (1, pytest.approx(0.5), pytest.approx(50.0)), (None, "2024-03"): (0, None, 100.0)}


def test_catalogue_lists_changes_only_and_replaces_the_earlier_one(spark, scratch):
    pulls = [(1, True, 5.0, "onsale"), (2, False, None, None), (3, True, 5.0, None), (4, True, None, "onsale")]
    rows = [("a", datetime(2024, 5, d), date(2024, 5, d), f"name\n{d}", None, status, d < 4, None, None, None, None,
             [(None, "Rock"), ("Aurora", None)], tickets, low, None, None) for d, tickets, low, status in pulls]
    schema = ("id_event string, date_event_pull timestamp_ntz, pull_date date, event_name string, event_date date, "
              "event_status string, has_venue boolean, venue_name string, venue_address string, venue_latitude double, "
              "venue_longitude double, performers array<struct<name:string,genre:string>>, has_tickets boolean, "
              "min_price double, max_price double, price_currency string")
    first = C.publish_catalog(spark.createDataFrame(rows[:1], schema), f"{scratch}/catalogue").collect()[0]
    assert tuple(first.venue) == (None,) * 4
    [event] = C.publish_catalog(spark.createDataFrame(rows, schema), f"{scratch}/catalogue").collect()
    assert event.event_name == "name\n4" and event.venue is None
    assert [tuple(p) for p in event.performers] == [(None, "Rock"), ("Aurora", None)]
    assert [(p.pull_date.day, p.min_price) for p in event.prices] == [(1, 5.0), (4, None)]
    assert [(s.pull_date.day, s.status) for s in event.statuses] == [(1, "onsale"), (2, None), (4, "onsale")]


def test_paths_of_nested_values():
    found = sorted(inner_values({"a": [{"b.c": None}, [], True], "A": {}, "n": 1.5}))
    assert found == [("A", "object"), ("a", "array"), ("a[]", "array"), ("a[]", "boolean"), ("a[]", "object"),
                     ("a[].b.c", "null"), ("n", "number")]
