"""The market over time and the event catalogue, with SQL that states the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as C
from marquee.operators import market as M
from marquee.plans import oracle
from marquee.plans.common import snapshots
from marquee.session import run_folder, stored_once

_SEGMENT = r"lower(trim(regexp_replace({0}, '\s+', ' ', 'g')))"

DAILY_MARKET_STATE_SQL = f"""WITH snapshots AS ({oracle.EVENT_SNAPSHOTS_SQL}),
bounds AS (SELECT max(pull_date) AS last_pull FROM snapshots),
listed AS (SELECT id_event, min(pull_date) AS first_day,
                  least(coalesce(arg_max_null(event_date, date_event_pull), last_pull), last_pull) AS last_day
           FROM snapshots, bounds GROUP BY id_event, last_pull),
days AS (SELECT id_event, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM listed),
state AS (SELECT DISTINCT ON (d.id_event, d.day) d.day, s.* FROM days d JOIN snapshots s
          ON s.id_event = d.id_event AND s.pull_date <= d.day ORDER BY d.id_event, d.day, s.date_event_pull DESC)
SELECT day, {_SEGMENT.format("event_type")} AS segment, count(*) AS n_listed,
       count(*) FILTER (WHERE lower(event_status) = 'onsale') AS n_onsale,
       count(min_price) FILTER (WHERE upper(trim(price_currency)) = 'USD') AS n_usd,
       avg(min_price) FILTER (WHERE upper(trim(price_currency)) = 'USD') AS avg_usd_price
FROM state GROUP BY 1, 2"""

ONSALE_SURVIVAL_SQL = f"""WITH snapshots AS ({oracle.EVENT_SNAPSHOTS_SQL}),
first AS (SELECT DISTINCT ON (id_event) * FROM snapshots ORDER BY id_event, date_event_pull),
durations AS (SELECT {_SEGMENT.format("f.event_type")} AS segment,
                     min(s.pull_date) FILTER (WHERE lower(s.event_status) <> 'onsale') AS left_on,
                     coalesce(left_on, max(s.pull_date)) - f.pull_date AS days
              FROM first f JOIN snapshots s USING (id_event) WHERE lower(f.event_status) = 'onsale'
              GROUP BY f.id_event, f.event_type, f.pull_date),
leaving AS (SELECT segment, days, count(*) AS n_left FROM durations WHERE left_on IS NOT NULL GROUP BY ALL),
risk AS (SELECT l.segment, l.days, n_left, count(*) AS n_at_risk FROM leaving l JOIN durations d
         ON l.segment IS NOT DISTINCT FROM d.segment AND d.days >= l.days GROUP BY ALL)
SELECT segment, days, n_at_risk, n_left, product(1 - n_left / n_at_risk) OVER (PARTITION BY segment ORDER BY days) AS survival
FROM risk"""

TICKET_PRICE_INDEX_SQL = f"""WITH snapshots AS ({oracle.EVENT_SNAPSHOTS_SQL}),
monthly AS (SELECT id_event, upper(trim(price_currency)) AS currency, CAST(date_trunc('month', pull_date) AS DATE) AS month,
                   arg_max(min_price, date_event_pull) AS price
            FROM snapshots WHERE min_price > 0 AND (max_price IS NULL OR min_price <= max_price) GROUP BY ALL),
months AS (SELECT currency, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM monthly GROUP BY currency),
matched AS (SELECT a.currency, a.month, count(*) AS n, exp(avg(ln(a.price / b.price))) AS change
            FROM monthly a JOIN monthly b ON a.id_event = b.id_event AND a.currency IS NOT DISTINCT FROM b.currency
            AND b.month = a.month - INTERVAL 1 MONTH GROUP BY ALL)
SELECT m.currency, strftime(m.month, '%Y-%m') AS month, coalesce(n, 0) AS n_matched, change,
       100 * product(coalesce(change, 1)) OVER (PARTITION BY m.currency ORDER BY m.month) AS price_index
FROM months m LEFT JOIN matched c ON m.currency IS NOT DISTINCT FROM c.currency AND m.month = c.month"""


EVENT_CATALOG_SQL = f"""WITH {oracle.SNAPSHOTS},
pulls AS (SELECT *, CAST(ev_pull AS DATE) AS pull_date FROM snap),
latest AS (SELECT DISTINCT ON (ev_id) * FROM pulls ORDER BY ev_id, ev_pull DESC),
prices AS (SELECT ev_id, list((pull_date, min_price, max_price, price_currency) ORDER BY ev_pull) AS prices FROM (
    SELECT *, lag((min_price, max_price, price_currency)) OVER w AS before, row_number() OVER w AS k FROM pulls
    WHERE has_tickets WINDOW w AS (PARTITION BY ev_id ORDER BY ev_pull))
  WHERE k = 1 OR (min_price, max_price, price_currency) IS DISTINCT FROM before GROUP BY ev_id),
statuses AS (SELECT ev_id, list((pull_date, event_status) ORDER BY ev_pull) AS statuses FROM (
    SELECT *, lag(event_status) OVER w AS before, row_number() OVER w AS k FROM pulls
    WINDOW w AS (PARTITION BY ev_id ORDER BY ev_pull))
  WHERE k = 1 OR event_status IS DISTINCT FROM before GROUP BY ev_id)
SELECT ev_id AS id_event, event_name, event_date, event_status,
       CASE WHEN has_venue THEN (venue_name, venue_address, venue_latitude, venue_longitude) END AS venue,
       list_transform(CAST(json_extract(raw_record, '$.artist_performer_details[*]') AS JSON[]),
                      lambda p: (p->>'$.name', p->>'$.genre')) AS performers,
       coalesce(prices, []) AS prices, statuses
FROM latest LEFT JOIN prices USING (ev_id) JOIN statuses USING (ev_id)"""


def daily_market_state(spark: SparkSession, root: str) -> DataFrame:
    """Listed events per day and segment, each with its last known status and price."""
    return M.daily_state(stored_once(snapshots(spark, root, M.STATE_COLUMNS), "market-snapshots"))


def onsale_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long events stay on sale, per segment, as a survival curve."""
    return M.onsale_survival(snapshots(spark, root, M.SALE_COLUMNS))


def ticket_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index per currency that compares each event only with itself."""
    return M.price_index(snapshots(spark, root, M.PRICE_COLUMNS))


def event_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish one nested document per event as JSON Lines; the documents as read back."""
    return C.publish_catalog(snapshots(spark, root, C.CATALOG_COLUMNS), run_folder(spark, "event-catalog"))
