from datetime import date

import pytest

from marquee.operators import shows as SH

COLUMNS = ("id_event string, event_date date, event_status string, event_type string, venue_name string, "
           "venue_latitude double, venue_longitude double, performer_names array<string>")


def _shows(spark, *rows):
    return spark.createDataFrame(list(rows), COLUMNS)


def test_competition_counts_days_distance_and_longitude_180(spark):
    day = lambda d: date(2024, 12, d)
    out = {r.id_event: r[2:] for r in SH.competing_shows(_shows(
        spark,
        ("a", day(1), None, "Music ", "v", 10.0, 179.9, []),
        ("b", day(4), None, "music", "v", 10.0, -179.9, []),   # about 22 km east of a
        ("c", day(5), None, None, "v", 10.0, 179.9, []),       # four days after a, one after b
        ("d", day(5), None, None, "v", 10.0, 179.9, []),
        ("e", day(1), None, "Music", "v", 89.9, 0.0, []),      # across the pole from f
        ("f", day(1), None, "Music", "v", 89.9, 180.0, []),
        ("g", day(1), None, "Music", "v", None, 0.0, []))).collect()}
    assert out["a"] == (1, 1, pytest.approx(21.9, abs=0.1))
    assert out["b"] == (3, 1, pytest.approx(21.9, abs=0.1))
    assert out["c"] == out["d"] == (2, 0, 0.0)
    assert out["e"] == out["f"] == (1, 1, pytest.approx(22.2, abs=0.1))
    assert "g" not in out


def test_listings_are_followed_from_link_to_link(spark):
    d = date(2024, 12, 1)
    out = {r.id_event: (r.show_id, r.n_listings) for r in SH.same_show_listings(_shows(
        spark,
        ("c", d, None, None, "North  Hall", 0.0, 0.0, ["Aurora", None]),
        ("b", d, None, None, "north hall ", 0.0, 0.0, ["Birch", "AURORA"]),
        ("a", d, None, None, "North Hall", 0.0, 0.0, ["birch"]),
        ("d", d, None, None, "East Barn", 0.0, 0.0, ["Birch"]),
        ("e", d, None, None, "East Barn", 0.0, 0.0, [None]),
        ("f", None, None, None, "East Barn", 0.0, 0.0, ["Birch"]))).collect()}
    assert out == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_tour_goes_on_over_same_day_shows(spark):
    shows = SH.taking_place(_shows(
        spark,
        ("b", date(2024, 12, 1), None, None, "v", 0.0, 0.0, ["Aurora", "aurora"]),
        ("a", date(2024, 12, 1), "onsale", None, "v", 0.0, 1.0, ["Aurora"]),
        ("c", date(2024, 12, 9), "onsale", None, "v", None, 1.0, ["Aurora", "Birch"]),
        ("x", date(2024, 12, 2), "Cancelled", None, "v", 0.0, 1.0, ["Aurora"])))
    legs = sorted(SH.tour_legs(shows).collect(), key=lambda r: r.from_event)
    assert [(r.performer, r.from_event, r.to_event, r.days_between) for r in legs] == [
        ("aurora", "a", "b", 0), ("aurora", "b", "c", 8)]
    assert legs[0].distance_km == pytest.approx(111.19, abs=0.01) and legs[1].distance_km is None
