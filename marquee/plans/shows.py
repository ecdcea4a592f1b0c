"""Competition, double listings and tours over the latest snapshots of landing lines, with SQL that states the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import shows as SH
from marquee.operators import snapshots as S
from marquee.plans import oracle
from marquee.plans.common import snapshots
from marquee.session import checkpoint_root

_LATEST = f"""snapshots AS ({oracle.EVENT_SNAPSHOTS_SQL}),
latest AS (SELECT DISTINCT ON (id_event) * FROM snapshots ORDER BY id_event, date_event_pull DESC),
shows AS (SELECT * FROM latest WHERE event_date IS NOT NULL AND coalesce(lower(event_status) <> 'cancelled', true))"""

_KM = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians({b}.venue_latitude - {a}.venue_latitude) / 2), 2)
  + cos(radians({a}.venue_latitude)) * cos(radians({b}.venue_latitude))
  * pow(sin(radians({b}.venue_longitude - {a}.venue_longitude) / 2), 2))))"""

COMPETING_SHOWS_SQL = f"""WITH {_LATEST},
placed AS (SELECT *, lower(trim(event_type)) AS kind FROM shows
           WHERE venue_latitude IS NOT NULL AND venue_longitude IS NOT NULL),
pairs AS (SELECT a.id_event, a.kind = b.kind AS alike, {_KM.format(a="a", b="b")} AS km
          FROM placed a JOIN placed b ON b.event_date BETWEEN a.event_date - 3 AND a.event_date + 3
          AND a.id_event <> b.id_event)
SELECT p.id_event, p.event_date, count(km) AS n_competing, count(*) FILTER (WHERE alike) AS n_same_type, min(km) AS nearest_km
FROM placed p LEFT JOIN (SELECT * FROM pairs WHERE km <= 50) USING (id_event) GROUP BY ALL"""

SAME_SHOW_LISTINGS_SQL = rf"""WITH RECURSIVE {_LATEST},
billed AS (SELECT DISTINCT id_event, event_date, lower(trim(regexp_replace(venue_name, '\s+', ' ', 'g'))) AS venue,
                  lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS performer
           FROM (SELECT *, unnest(performer_names) AS name FROM latest)
           WHERE event_date IS NOT NULL AND venue_name IS NOT NULL AND name IS NOT NULL),
reached AS (SELECT DISTINCT id_event, id_event AS other FROM billed
            UNION SELECT r.id_event, b.id_event FROM reached r JOIN billed a ON a.id_event = r.other
            JOIN billed b USING (event_date, venue, performer))
SELECT id_event, min(other) AS show_id, count(*) AS n_listings FROM reached GROUP BY id_event"""

PERFORMER_TOUR_LEGS_SQL = rf"""WITH {_LATEST},
played AS (SELECT DISTINCT lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS performer, id_event, event_date,
                  venue_latitude, venue_longitude
           FROM (SELECT *, unnest(performer_names) AS name FROM shows) WHERE name IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY performer ORDER BY event_date, id_event) AS k FROM played)
SELECT a.performer, a.id_event AS from_event, b.id_event AS to_event, a.event_date AS from_date, b.event_date AS to_date,
       b.event_date - a.event_date AS days_between,
       CASE WHEN a.venue_latitude + a.venue_longitude + b.venue_latitude + b.venue_longitude IS NOT NULL
            THEN {_KM.format(a="a", b="b")} END AS distance_km
FROM numbered a JOIN numbered b ON a.performer = b.performer AND b.k = a.k + 1"""


def _latest(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    wanted = ["id_event", "date_event_pull", "event_date", *columns]
    return S.latest_snapshots(snapshots(spark, root, wanted), wanted)


def competing_shows(spark: SparkSession, root: str) -> DataFrame:
    """How many other shows take place within three days and 50 km of each, and how near the nearest is."""
    checkpoint_root(spark)
    latest = _latest(spark, root, "event_status", "event_type", "venue_latitude", "venue_longitude")
    return SH.competing_shows(SH.taking_place(latest).checkpoint())


def same_show_listings(spark: SparkSession, root: str) -> DataFrame:
    """Events that list the same show: a common performer at the same venue on the same date."""
    checkpoint_root(spark)
    return SH.same_show_listings(_latest(spark, root, "venue_name", "performer_names").checkpoint())


def performer_tour_legs(spark: SparkSession, root: str) -> DataFrame:
    """Days and distance from each show of a performer to the next; same-day legs hint at double bookings."""
    checkpoint_root(spark)
    latest = _latest(spark, root, "event_status", "performer_names", "venue_latitude", "venue_longitude")
    return SH.tour_legs(SH.taking_place(latest).checkpoint())
