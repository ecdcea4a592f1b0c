"""The event catalogue: one nested document per event, for a website or a search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import write_version

CATALOG_COLUMNS = ["id_event", "date_event_pull", "pull_date", "event_name", "event_date", "event_status", "has_venue",
                   "venue_name", "venue_address", "venue_latitude", "venue_longitude", "performers", "has_tickets",
                   "min_price", "max_price", "price_currency"]


def _changes(history: Column, values: list[str]) -> Column:
    """Entries of a history in order that differ from the one before in any of ``values``."""
    def differs(entry: Column, i: Column) -> Column:
        before = F.get(history, i - 1)
        same = F.lit(True)
        for name in values:
            same = same & entry[name].eqNullSafe(before[name])
        return (i == 0) | ~same

    return F.transform(F.filter(history, differs), lambda e: F.struct(e.pull_date.alias("pull_date"),
                                                                       *[e[n].alias(n) for n in values]))


def event_documents(snapshots: DataFrame) -> DataFrame:
    """One document per event: its latest snapshot, with the changes of price and status over all of them.

    The venue is null only if the latest snapshot has none. Prices come from snapshots with
    tickets. A history is gathered per event and has a small entry per pull, without texts
    but for status and currency.
    """
    venue = F.struct(F.col("venue_name").alias("name"), F.col("venue_address").alias("address"),
                     F.col("venue_latitude").alias("latitude"), F.col("venue_longitude").alias("longitude"))
    latest = F.struct("event_name", "event_date", "event_status", F.when(F.col("has_venue"), venue).alias("venue"), "performers")
    pull = F.struct("date_event_pull", "pull_date", "has_tickets", "min_price", "max_price",
                    F.col("price_currency").alias("currency"), F.col("event_status").alias("status"))
    events = snapshots.groupBy("id_event").agg(F.max_by(latest, "date_event_pull").alias("latest"),
                                               F.array_sort(F.collect_list(pull)).alias("pulls"))
    priced = events.select("id_event", "latest.*", "pulls", F.filter("pulls", lambda p: p.has_tickets).alias("priced"))
    return priced.select("id_event", "event_name", "event_date", "event_status", "venue", "performers",
                         _changes(F.col("priced"), ["min_price", "max_price", "currency"]).alias("prices"),
                         _changes(F.col("pulls"), ["status"]).alias("statuses"))


def publish_catalog(snapshots: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as JSON Lines, as the newest version at ``path``, and return it as its readers see it.

    Readers take the newest complete version, so the earlier catalogue is replaced only when
    the new one is whole. Nulls are written, so every document has all fields.
    """
    documents = event_documents(snapshots)
    folder = write_version(documents.hint("rebalance"), path, file_format="json", ignoreNullFields="false")
    return snapshots.sparkSession.read.schema(documents.schema).json(folder)
