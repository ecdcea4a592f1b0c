from datetime import date, datetime

from pyspark.sql import functions as F

from marquee.plans import increments
from tests.fixtures import lines_df, record

AS_OF = datetime(2025, 1, 15)


def _listing(id_, pull, name="Opening"):
    return record(id_, pull, name, "Music", "2024-12-01", "onsale", "Rock", "Indie",
                  ("North Hall", 5, 12), (20, 80, "USD"), [("Aurora", 7)])


def _per_date(spark, warehouse):
    counted = increments.stored_fact(spark, warehouse).groupBy("pull_date").agg(F.count(F.lit(1)).alias("n"))
    return {r.pull_date.day: r.n for r in counted.collect()}


def test_only_touched_dates_are_built_again(spark, scratch):
    first = [_listing("E1", "2024-11-04"), _listing("E1", "2024-11-05"), _listing("E2", "2024-11-05")]
    increments.add_to_fact(lines_df(spark, first), scratch, "monday", AS_OF)
    assert _per_date(spark, scratch) == {4: 1, 5: 2}
    second = [_listing("E2", "2024-11-05"), _listing("E3", "2024-11-06"),
              record("E4", "2024-11-07", "Unpriced", "Music", "2024-12-01", "onsale", "Rock", "Indie")]
    for _ in range(2):  # the same load again changes nothing
        touched = increments.add_to_fact(lines_df(spark, second), scratch, "tuesday", AS_OF)
        assert {r.pull_date for r in touched.collect()} == {date(2024, 11, d) for d in (5, 6, 7)}
        # E2 was delivered twice, so its four silver tables join to 2 ** 4 rows.
        assert _per_date(spark, scratch) == {4: 1, 5: 17, 6: 1}


def test_empty_load_and_corrected_batch(spark, scratch):
    increments.add_to_fact(lines_df(spark, []), scratch, "monday", AS_OF)
    assert _per_date(spark, scratch) == {}
    increments.add_to_fact(lines_df(spark, [_listing("E1", "2024-11-04"), _listing("E2", "2024-11-04")]), scratch, "tuesday", AS_OF)
    increments.add_to_fact(lines_df(spark, [_listing("E1", "2024-11-04")]), scratch, "tuesday", AS_OF)
    assert _per_date(spark, scratch) == {4: 1}
