"""The market over time: listed events by day, time on sale, and a price index of the same events.

All functions take event snapshots, one row per event and pull.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import normalize_code, normalize_name

STATE_COLUMNS = ["id_event", "date_event_pull", "pull_date", "event_type", "event_date", "event_status",
                 "min_price", "price_currency"]
SALE_COLUMNS = ["id_event", "date_event_pull", "pull_date", "event_type", "event_status"]
PRICE_COLUMNS = ["id_event", "date_event_pull", "pull_date", "min_price", "max_price", "price_currency"]


def daily_state(snapshots: DataFrame) -> DataFrame:
    """Listed events, those on sale and their mean price in dollars, per day and segment.

    An event is listed from its first pull to its date, or to the last pull of all events if
    that is earlier or the date unknown. Between pulls it keeps the values of the last one.
    ``snapshots`` must be stored or cheap, since it is read twice.

    Each snapshot is spread over the days for which it holds. These rows are counted in the
    task that makes them, so only days and segments are shuffled.
    """
    last_pull = snapshots.agg(F.max("pull_date")).scalar()
    event = Window.partitionBy("id_event")
    following = F.lead("pull_date").over(event.orderBy("date_event_pull"))
    event_date = F.max(F.struct("date_event_pull", "event_date")).over(event).event_date
    held = snapshots.select(
        "pull_date", normalize_name("event_type").alias("segment"),
        (F.lower("event_status") == "onsale").alias("onsale"),
        F.when(normalize_code("price_currency") == "USD", F.col("min_price")).alias("usd"),
        F.date_sub(following, 1).alias("until"), event_date.alias("event_date"))
    # least() passes over nulls: no later pull, or no known date.
    days = held.withColumn("until", F.least("until", "event_date", last_pull)).where("pull_date <= until")
    return (days.select(F.explode(F.sequence("pull_date", "until")).alias("day"), "segment", "onsale", "usd")
            .groupBy("day", "segment")
            .agg(F.count(F.lit(1)).alias("n_listed"), F.count_if("onsale").alias("n_onsale"),
                 F.count("usd").alias("n_usd"), F.avg("usd").alias("avg_usd_price")))


def onsale_survival(snapshots: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the days that events stay on sale, per segment.

    Events count if they were on sale when first seen. One leaves at its first other known
    status; one that never does counts as watched up to its last pull. The segment is that
    of the first snapshot.
    """
    onsale = F.lower("event_status") == "onsale"
    events = snapshots.groupBy("id_event").agg(
        F.min(F.struct("date_event_pull", "pull_date", onsale.alias("onsale"), "event_type")).alias("first"),
        F.min(F.when(~onsale, F.col("pull_date"))).alias("left_on"), F.max("pull_date").alias("seen_on"))
    durations = events.where("first.onsale").select(
        normalize_name("first.event_type").alias("segment"), F.col("left_on").isNotNull().alias("left"),
        F.date_diff(F.coalesce("left_on", "seen_on"), "first.pull_date").alias("days"))
    longest_first = Window.partitionBy("segment").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("segment").orderBy("days")
    return (durations.groupBy("segment", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("n_left"))
            .withColumn("n_at_risk", F.sum("n").over(longest_first)).where("n_left > 0")
            .select("segment", "days", "n_at_risk", "n_left",
                    F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(shortest_first).alias("survival")))


def _month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def price_index(snapshots: DataFrame) -> DataFrame:
    """A chained index of minimum prices per currency and month, 100 in the currency's first month.

    The change of a month is the geometric mean over the events that also had a price in the
    month before, so events that come and go don't move it. Months without such events keep
    the index. Prices of zero or above their maximum are left out.
    """
    priced = snapshots.where("min_price > 0 and coalesce(min_price <= max_price, true)").select(
        "id_event", normalize_code("price_currency").alias("currency"),
        (F.year("pull_date") * 12 + F.month("pull_date") - 1).alias("m"), "date_event_pull", "min_price")
    monthly = priced.groupBy("id_event", "currency", "m").agg(F.max_by("min_price", "date_event_pull").alias("price"))
    of_event = Window.partitionBy("id_event", "currency").orderBy("m")
    before = F.when(F.lag("m").over(of_event) == F.col("m") - 1, F.lag("price").over(of_event))
    changes = (monthly.withColumn("log_change", F.ln(F.col("price") / before)).groupBy("currency", "m")
               .agg(F.count("log_change").alias("n_matched"), F.exp(F.avg("log_change")).alias("change")))
    by_month = Window.partitionBy("currency").orderBy("m")
    # A month is followed by the months without prices up to the next one.
    upto = F.coalesce(F.lead("m").over(by_month) - 1, F.col("m"))
    return (changes.withColumn("price_index", 100 * F.product(F.coalesce("change", F.lit(1.0))).over(by_month))
            .withColumn("upto", upto).withColumn("month_no", F.explode(F.sequence("m", "upto")))
            .select("currency", _month_text(F.col("month_no")).alias("month"),
                    F.when(F.col("month_no") == F.col("m"), F.col("n_matched")).otherwise(0).alias("n_matched"),
                    F.when(F.col("month_no") == F.col("m"), F.col("change")).alias("change"), "price_index"))
