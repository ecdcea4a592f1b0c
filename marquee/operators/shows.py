"""Shows in space and time: nearby competition, double listings and tours.

A show is an event as its latest snapshot describes it. Places are compared by
great-circle distance on a sphere of ``EARTH_KM`` radius.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import normalize_name, normalize_segment
from marquee.operators import graph as G

EARTH_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points in degrees; null if a coordinate is null."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.when(h.isNotNull(), 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h))))


def taking_place(latest: DataFrame) -> DataFrame:
    """Events with a date that aren't cancelled; an unknown status counts as taking place."""
    return latest.where(F.col("event_date").isNotNull()
                        & F.coalesce(F.lower("event_status") != "cancelled", F.lit(True)))


def _near_places(places: DataFrame, km: float) -> DataFrame:
    """``(lat, lon, lat2, lon2, km)`` of places within ``km``, each with itself.

    The places are put in cubes of space, so neighbours are found by an equality
    join, near the poles and across longitude 180 as well.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    side = F.lit(km * 1.0001)
    cube = [F.floor(EARTH_KM * x / side) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    placed = places.select("lat", "lon", *[c.alias(n) for c, n in zip(cube, "xyz")])
    around = placed
    for n in "xyz":
        around = around.withColumn(n, F.explode(F.array(*[F.col(n) + d for d in (-1, 0, 1)])))
    other = placed.select(F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "x", "y", "z")
    same = (F.col("lat") == F.col("lat2")) & (F.col("lon") == F.col("lon2"))
    apart = F.when(same, 0.0).otherwise(distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")))
    return (around.join(other, ["x", "y", "z"]).select("lat", "lon", "lat2", "lon2", apart.alias("km"))
            .where(F.col("km") <= km))


def competing_shows(shows: DataFrame, days: int = 3, km: float = 50.0) -> DataFrame:
    """Per show: the others within ``days`` and ``km``, those of its type, and how near the nearest is.

    ``shows`` must be checkpointed or cheap, since it is read more than once. Shows
    are first counted by place, date and type. Only these counts meet, so a venue
    with very many shows costs no more than its dates.
    """
    shows = shows.where(F.col("venue_latitude").isNotNull() & F.col("venue_longitude").isNotNull()).select(
        "id_event", "event_date", F.col("venue_latitude").alias("lat"), F.col("venue_longitude").alias("lon"),
        normalize_segment("event_type").alias("type"))
    counts = shows.groupBy("lat", "lon", "event_date", "type").agg(F.count(F.lit(1)).alias("n"))
    near = _near_places(shows.select("lat", "lon").distinct(), km)
    at_other = counts.select(F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "type", "n",
                             F.explode(F.array(*[F.date_add("event_date", d) for d in range(-days, days + 1)]))
                             .alias("event_date"))
    # Counts of a place spread to the dates around; only dates with a show there are looked up.
    dates = shows.select("lat", "lon", "event_date").distinct()
    by_type = (near.join(at_other, ["lat2", "lon2"]).join(dates, ["lat", "lon", "event_date"], "left_semi")
               .groupBy("lat", "lon", "event_date", "type")
               .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("km") == 0, F.col("n")).otherwise(0)).alias("here"),
                    F.min(F.when(F.col("km") > 0, F.col("km"))).alias("km")))
    around = by_type.groupBy("lat", "lon", "event_date").agg(
        F.sum("n").alias("n"), F.sum("here").alias("here"), F.min("km").alias("km"))
    same_type = by_type.select("lat", "lon", "event_date", "type", F.col("n").alias("n_type"))
    return (shows.join(around, ["lat", "lon", "event_date"])
            .join(same_type, ["lat", "lon", "event_date", "type"], "left")
            .select("id_event", "event_date", (F.col("n") - 1).alias("n_competing"),
                    F.coalesce(F.col("n_type") - 1, F.lit(0)).cast("bigint").alias("n_same_type"),
                    F.when(F.col("here") > 1, 0.0).otherwise(F.col("km")).alias("nearest_km")))


def _performers() -> Column:
    """The distinct non-null names of a bill, normalised."""
    return F.array_distinct(F.filter(F.transform("performer_names", normalize_name), lambda n: n.isNotNull()))


def same_show_listings(latest: DataFrame) -> DataFrame:
    """Events with a common performer at one venue on one date, followed from link to link, as one show.

    ``latest`` must be checkpointed or cheap, since it is read more than once. Events
    without a date, a venue or a performer are left out.
    """
    billed = latest.select("id_event", "event_date", normalize_name("venue_name").alias("venue"),
                           F.explode(_performers()).alias("performer")).where("event_date is not null and venue is not null")
    members = billed.select(F.struct("event_date", "venue", "performer").alias("bill"), "id_event")
    shows = G.connected_components(billed.select(F.col("id_event").alias("node")).distinct(),
                                   G.star_edges(members, "bill", "id_event"))
    return shows.select(F.col("node").alias("id_event"), F.col("component").alias("show_id"),
                        F.col("component_size").alias("n_listings"))


def tour_legs(shows: DataFrame) -> DataFrame:
    """Each performer's way from a show to the next, by date and event id.

    The next show is looked for on the same date first, then it is the first one of
    the performer's next date. So no task has to order all shows of a performer
    who plays everywhere.
    """
    played = shows.select(F.explode(_performers()).alias("performer"), "event_date",
                          F.struct("id_event", F.col("event_date").alias("date"), F.col("venue_latitude").alias("lat"),
                                   F.col("venue_longitude").alias("lon")).alias("show"))
    on_date = Window.partitionBy("performer", "event_date").orderBy("show.id_event")
    by_date = Window.partitionBy("performer").orderBy("event_date")
    following = (played.groupBy("performer", "event_date").agg(F.min("show").alias("first"))
                 .select("performer", "event_date", F.lead("first").over(by_date).alias("later")))
    here, there = F.col("show"), F.col("next")
    return (played.withColumn("same_date", F.lead("show").over(on_date))
            .join(following, ["performer", "event_date"])
            .select("performer", "show", F.coalesce("same_date", "later").alias("next")).where("next is not null")
            .select("performer", here.id_event.alias("from_event"), there.id_event.alias("to_event"),
                    here.date.alias("from_date"), there.date.alias("to_date"),
                    F.date_diff(there.date, here.date).alias("days_between"),
                    distance_km(here.lat, here.lon, there.lat, there.lon).alias("distance_km")))
