"""Independent SQL statements of what several queries return, for DuckDB.

They read the input tables as views named like the tables and work from the
raw JSON text with DuckDB's own JSON functions, so they share no parsing code
with the Spark plans. The test suite runs both and compares the results.
"""

# Every landing line with the fields of its four sections, typed as silver types them.
def _landing_fields(source: str = "landing_lines", raw: str = "raw_record",
                    lineage: str = "source_file, line_no, loaded_at") -> str:
    """The landing CTE over ``source``, whose ``raw`` column holds one record each."""
    return """
landing AS (
  SELECT {lineage}, {raw} AS raw_record,
    json_extract_string({raw}, '$.event_information.id_event') AS ev_id,
    json_extract_string({raw}, '$.event_information.date_event_pull') AS ev_pull_text,
    CAST(json_extract_string({raw}, '$.event_information.date_event_pull') AS TIMESTAMP) AS ev_pull,
    json_extract_string({raw}, '$.event_information.name') AS event_name,
    json_extract_string({raw}, '$.event_information.type') AS event_type,
    CAST(json_extract_string({raw}, '$.event_information.dates') AS DATE) AS event_date,
    json_extract_string({raw}, '$.event_information.status') AS event_status,
    json_extract_string({raw}, '$.event_information.genre') AS event_genre,
    json_extract_string({raw}, '$.event_information.subgenre') AS event_subgenre,
    json_extract_string({raw}, '$.venue_details.id_event') AS ve_id,
    CAST(json_extract_string({raw}, '$.venue_details.date_event_pull') AS TIMESTAMP) AS ve_pull,
    json_extract_string({raw}, '$.venue_details.name') AS venue_name,
    CAST(json_extract_string({raw}, '$.venue_details.location.latitude') AS DOUBLE) AS venue_latitude,
    CAST(json_extract_string({raw}, '$.venue_details.location.longitude') AS DOUBLE) AS venue_longitude,
    json_extract_string({raw}, '$.venue_details.location.address') AS venue_address,
    CAST(json_extract_string({raw}, '$.venue_details.capacity') AS BIGINT) AS venue_capacity,
    CAST(json_extract_string({raw}, '$.venue_details.event_schedule') AS BIGINT) AS event_schedule,
    json_extract_string({raw}, '$.ticket_sales.id_event') AS ti_id,
    CAST(json_extract_string({raw}, '$.ticket_sales.date_event_pull') AS TIMESTAMP) AS ti_pull,
    CAST(json_extract_string({raw}, '$.ticket_sales.price_range.min') AS DOUBLE) AS min_price,
    CAST(json_extract_string({raw}, '$.ticket_sales.price_range.max') AS DOUBLE) AS max_price,
    json_extract_string({raw}, '$.ticket_sales.price_range.currency') AS price_currency,
    CAST(json_extract_string({raw}, '$.ticket_sales.sale_dates') AS TIMESTAMP) AS sale_start_date,
    json_extract_string({raw}, '$.ticket_sales.available_quantities') AS ticket_limit,
    json_extract_string({raw}, '$.artist_performer_details[0].id_event') AS pe_id,
    CAST(json_extract_string({raw}, '$.artist_performer_details[0].date_event_pull') AS TIMESTAMP) AS pe_pull,
    json_extract_string({raw}, '$.artist_performer_details[0].name') AS team1_name,
    json_extract_string({raw}, '$.artist_performer_details[0].genre') AS team1_genre,
    CAST(json_extract_string({raw}, '$.artist_performer_details[0].popularity') AS BIGINT) AS team1_popularity,
    CAST(json_extract_string({raw}, '$.artist_performer_details[0].event_participation_history') AS BIGINT)
      AS team1_participation_history,
    json_extract_string({raw}, '$.artist_performer_details[1].name') AS team2_name,
    json_extract_string({raw}, '$.artist_performer_details[1].genre') AS team2_genre,
    CAST(json_extract_string({raw}, '$.artist_performer_details[1].popularity') AS BIGINT) AS team2_popularity,
    CAST(json_extract_string({raw}, '$.artist_performer_details[1].event_participation_history') AS BIGINT)
      AS team2_participation_history,
    coalesce(len(json_keys({raw}, '$.ticket_sales')), 0) > 0 AS has_tickets,
    coalesce(len(json_keys({raw}, '$.venue_details')), 0) > 0 AS has_venue,
    coalesce(json_array_length({raw}, '$.artist_performer_details'), 0) AS n_performers,
    coalesce(json_extract_string({raw}, '$.artist_performer_details[*].name'), []) AS performer_names
  FROM {source}
)""".format(source=source, raw=raw, lineage=lineage)


_LANDING_FIELDS = _landing_fields()

SILVER_EVENTS_SQL = f"""WITH {_LANDING_FIELDS}
SELECT ev_id AS id_event, ev_pull AS date_event_pull, event_name, event_type, event_date, event_status,
       event_genre, event_subgenre, loaded_at, source_file
FROM landing"""

SILVER_VENUES_SQL = f"""WITH {_LANDING_FIELDS}
SELECT ve_id AS id_event, ve_pull AS date_event_pull, venue_name, venue_latitude, venue_longitude,
       venue_address, venue_capacity, event_schedule, loaded_at, source_file
FROM landing"""

SILVER_TICKETS_SQL = f"""WITH {_LANDING_FIELDS}
SELECT ti_id AS id_event, ti_pull AS date_event_pull, min_price, max_price, price_currency, sale_start_date,
       ticket_limit, loaded_at, source_file
FROM landing"""

SILVER_PERFORMERS_SQL = f"""WITH {_LANDING_FIELDS}
SELECT pe_id AS id_event, pe_pull AS date_event_pull, team1_name, team1_genre, team1_popularity,
       team1_participation_history, team2_name, team2_genre, team2_popularity, team2_participation_history,
       loaded_at, source_file
FROM landing"""

NOT_NULL_AUDIT_SQL = f"""WITH {_LANDING_FIELDS}
SELECT 'event_name' AS column_name, count(*) FILTER (WHERE event_name IS NULL) AS failures FROM landing
UNION ALL SELECT 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM landing
UNION ALL SELECT 'venue_name', count(*) FILTER (WHERE venue_name IS NULL) FROM landing"""

SNAPSHOTS = f"""{_LANDING_FIELDS},
snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ev_id, ev_pull_text
                                 ORDER BY loaded_at DESC, source_file DESC, line_no DESC) AS rn
    FROM landing WHERE ev_id IS NOT NULL AND ev_pull_text IS NOT NULL) WHERE rn = 1
)"""

EVENT_SNAPSHOTS_SQL = f"""WITH {SNAPSHOTS}
SELECT ev_id AS id_event, ev_pull AS date_event_pull, CAST(ev_pull AS DATE) AS pull_date, event_name,
       event_type, event_date, event_status, event_genre, event_subgenre, venue_name, venue_address,
       venue_latitude, venue_longitude, venue_capacity, event_schedule, has_tickets, min_price, max_price,
       price_currency, sale_start_date, ticket_limit, performer_names, source_file, line_no, loaded_at
FROM snap"""

DAILY_PULL_SUMMARY_SQL = f"""WITH {SNAPSHOTS},
raw AS (SELECT CAST(ev_pull AS DATE) AS pull_date, count(*) AS n_raw_rows FROM landing
        WHERE ev_pull IS NOT NULL GROUP BY 1)
SELECT s.pull_date, n_events, n_priced, n_no_venue, n_cancelled, avg_min_price, coalesce(n_raw_rows, 0) AS n_raw_rows
FROM (SELECT CAST(ev_pull AS DATE) AS pull_date, count(*) AS n_events,
             count(*) FILTER (WHERE has_tickets) AS n_priced,
             count(*) FILTER (WHERE venue_name IS NULL) AS n_no_venue,
             count(*) FILTER (WHERE lower(event_status) = 'cancelled') AS n_cancelled,
             avg(min_price) AS avg_min_price
      FROM snap GROUP BY 1) s LEFT JOIN raw USING (pull_date)"""

_AS_OF = "TIMESTAMP '2025-01-15 00:00:00'"

DIM_CURRENCY_SQL = f"""WITH {_LANDING_FIELDS}
SELECT price_currency AS currency, sha1(lower(price_currency)) AS currency_bk,
       {_AS_OF} AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date
FROM (SELECT DISTINCT price_currency FROM landing WHERE price_currency IS NOT NULL)"""

DIM_EVENT_TYPE_SQL = f"""WITH {_LANDING_FIELDS}
SELECT event_type, sha1(lower(event_type)) AS event_bk, {_AS_OF} AS effective_date,
       CAST(NULL AS TIMESTAMP) AS end_date
FROM (SELECT DISTINCT event_type FROM landing)"""

DIM_EVENT_STATUS_SQL = f"""WITH {_LANDING_FIELDS}
SELECT event_status, sha1(lower(event_status)) AS event_bk, {_AS_OF} AS effective_date,
       CAST(NULL AS TIMESTAMP) AS end_date
FROM (SELECT DISTINCT event_status FROM landing)"""

DIM_EVENT_GENRE_SQL = f"""WITH {_LANDING_FIELDS}
SELECT event_genre, event_subgenre, sha1(lower(event_genre) || ';' || lower(event_subgenre)) AS event_bk,
       {_AS_OF} AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date
FROM (SELECT DISTINCT event_genre, event_subgenre FROM landing)"""

DIM_VENUE_SQL = f"""WITH {_LANDING_FIELDS}
SELECT venue_name,
       sha1(lower(venue_name) || ';' || CAST(coalesce(venue_capacity, 0) AS VARCHAR) || ';'
            || CAST(event_schedule AS VARCHAR)) AS venue_bk,
       venue_latitude, venue_longitude, venue_address, venue_capacity, event_schedule,
       {_AS_OF} AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date
FROM (SELECT DISTINCT venue_name, venue_latitude, venue_longitude, venue_address, venue_capacity,
                      event_schedule FROM landing)"""

PERFORMER_UNION_SQL = f"""WITH {_LANDING_FIELDS}
SELECT team1_name AS performer_description, team1_popularity AS performer_popularity,
       team1_participation_history AS performer_participation_history FROM landing
UNION
SELECT team2_name, team2_popularity, team2_participation_history FROM landing WHERE team2_name IS NOT NULL"""

_JOINED_BODY = """t AS (SELECT ti_id AS id, ti_pull AS pull, min_price, max_price, price_currency, sale_start_date, ticket_limit
      FROM landing),
e AS (SELECT ev_id AS id, ev_pull AS pull, event_name, event_type, event_date, event_status, event_genre,
             event_subgenre FROM landing),
p AS (SELECT pe_id AS id, pe_pull AS pull, team1_name, team1_popularity, team1_participation_history,
             team2_name, team2_popularity, team2_participation_history FROM landing),
v AS (SELECT ve_id AS id, ve_pull AS pull, venue_name, venue_capacity, event_schedule FROM landing),
j AS (SELECT * FROM t JOIN e USING (id, pull) JOIN p USING (id, pull) JOIN v USING (id, pull))"""
_JOINED = f"""{_LANDING_FIELDS},
{_JOINED_BODY}"""

SILVER_JOIN_SQL = f"""WITH {_JOINED}
SELECT id AS id_event, pull AS date_event_pull, event_name, event_type, venue_name, venue_capacity,
       min_price, max_price, price_currency, team1_name, team2_name
FROM j"""

_FACT_SELECT = """SELECT sha1(lower(price_currency)) AS dim_currency,
       sha1(lower(event_genre) || ';' || lower(event_subgenre)) AS dim_event_genre,
       sha1(lower(event_status)) AS dim_event_status,
       sha1(lower(event_type)) AS dim_event_type,
       sha1(lower(coalesce(team1_name, '')) || ';' || CAST(coalesce(team1_popularity, 0) AS VARCHAR) || ';'
            || CAST(coalesce(team1_participation_history, 0) AS VARCHAR)) AS dim_performer1,
       sha1(lower(coalesce(team2_name, '')) || ';' || CAST(coalesce(team2_popularity, 0) AS VARCHAR) || ';'
            || CAST(coalesce(team2_participation_history, 0) AS VARCHAR)) AS dim_performer2,
       sha1(lower(venue_name) || ';' || CAST(coalesce(venue_capacity, 0) AS VARCHAR) || ';'
            || CAST(event_schedule AS VARCHAR)) AS dim_venue,
       event_date AS dim_event_date, CAST(sale_start_date AS DATE) AS dim_sale_start_date,
       pull AS dim_date_event_pull, DATE '2025-01-15' AS load_date, event_schedule,
       coalesce(venue_capacity, 0) AS venue_capacity, event_name, min_price, max_price, ticket_limit
FROM j"""



def fact_sql(source: str = "landing_lines") -> str:
    """The event fact over the landing lines in ``source``."""
    return f"""WITH {_landing_fields(source)},
{_JOINED_BODY}
{_FACT_SELECT}"""


FACT_EVENT_DETAILS_SQL = fact_sql()

LATE_ARRIVALS_SQL = f"""WITH {_LANDING_FIELDS}
SELECT CAST(ev_pull AS DATE) AS pull_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(ev_pull) > 48 * 3600000000) AS n_late,
       max((epoch_us(loaded_at) - epoch_us(ev_pull)) / 3600000000.0) AS max_lag_hours
FROM landing WHERE ev_pull IS NOT NULL GROUP BY 1"""

# A snapshot row per event and pull with the published column names.
_SNAP_COLUMNS = f"""{SNAPSHOTS},
s AS (SELECT ev_id AS id_event, ev_pull AS date_event_pull, CAST(ev_pull AS DATE) AS pull_date, event_name,
             event_type, event_date, event_status, event_genre, event_subgenre, venue_name, venue_address,
             venue_latitude, venue_longitude, venue_capacity, event_schedule, has_tickets, has_venue,
             n_performers, min_price, max_price, price_currency, sale_start_date, ticket_limit, performer_names
      FROM snap)"""

_NORM = "lower(trim(regexp_replace({0}, '\\s+', ' ', 'g')))"

EVENT_LATEST_SNAPSHOT_SQL = f"""WITH {_SNAP_COLUMNS},
agg AS (SELECT id_event, min(date_event_pull) AS first_pull, count(DISTINCT date_event_pull) AS n_pulls,
               max(date_event_pull) AS last_pull FROM s GROUP BY id_event)
SELECT a.id_event, a.last_pull, a.first_pull, a.n_pulls, s.event_name, s.event_status, s.event_date,
       s.venue_name, s.min_price, s.max_price, s.price_currency
FROM agg a JOIN s ON s.id_event = a.id_event AND s.date_event_pull = a.last_pull"""

EVENT_STATUS_CHANGES_SQL = f"""WITH {_SNAP_COLUMNS},
w AS (SELECT id_event, date_event_pull, event_status,
             lag(date_event_pull) OVER (PARTITION BY id_event ORDER BY date_event_pull) AS previous_pull,
             lag(event_status) OVER (PARTITION BY id_event ORDER BY date_event_pull) AS previous_status FROM s)
SELECT id_event, date_event_pull, previous_pull, previous_status, event_status FROM w
WHERE previous_pull IS NOT NULL AND event_status IS DISTINCT FROM previous_status"""

PRICE_CHANGES_SQL = f"""WITH {_SNAP_COLUMNS},
w AS (SELECT id_event, date_event_pull, min_price, max_price,
             lag(date_event_pull) OVER (PARTITION BY id_event ORDER BY date_event_pull) AS prev_pull,
             lag(min_price) OVER (PARTITION BY id_event ORDER BY date_event_pull) AS prev_min_price,
             lag(max_price) OVER (PARTITION BY id_event ORDER BY date_event_pull) AS prev_max_price
      FROM s WHERE has_tickets)
SELECT id_event, date_event_pull, prev_min_price, min_price, prev_max_price, max_price,
       min_price - prev_min_price AS min_change
FROM w WHERE prev_pull IS NOT NULL
  AND (min_price IS DISTINCT FROM prev_min_price OR max_price IS DISTINCT FROM prev_max_price)"""

PRICE_STATS_BY_GENRE_SQL = f"""WITH {_SNAP_COLUMNS}
SELECT event_genre, upper(trim(price_currency)) AS currency, count(*) AS n_snapshots,
       count(DISTINCT id_event) AS n_events, avg(min_price) AS avg_min_price, min(min_price) AS lowest_min_price,
       max(max_price) AS highest_max_price
FROM s WHERE min_price IS NOT NULL GROUP BY 1, 2"""

GENRE_ROLLUP_SQL = f"""WITH {_SNAP_COLUMNS},
g AS (SELECT lower(trim(event_type)) AS segment, event_genre AS genre, event_subgenre AS subgenre, id_event FROM s)
SELECT CAST(3 - grouping(segment) - grouping(genre) - grouping(subgenre) AS INTEGER) AS level,
       segment, genre, subgenre, count(DISTINCT id_event) AS n_events, count(*) AS n_snapshots
FROM g GROUP BY ROLLUP (segment, genre, subgenre)"""

CURRENCY_MIX_SQL = f"""WITH {_SNAP_COLUMNS},
c AS (SELECT strftime(pull_date, '%Y-%m') AS month, upper(trim(price_currency)) AS cur FROM s WHERE has_tickets)
SELECT month, count(*) FILTER (WHERE cur = 'USD') AS usd, count(*) FILTER (WHERE cur = 'CAD') AS cad,
       count(*) FILTER (WHERE cur = 'EUR') AS eur, count(*) FILTER (WHERE cur = 'GBP') AS gbp,
       count(*) FILTER (WHERE cur IS NOT NULL AND cur NOT IN ('USD', 'CAD', 'EUR', 'GBP')) AS other,
       count(*) FILTER (WHERE cur IS NULL) AS missing, count(*) AS total
FROM c GROUP BY month"""

TOP_VENUES_SQL = f"""WITH {_SNAP_COLUMNS},
v AS (SELECT strftime(pull_date, '%Y-%m') AS month, {_NORM.format('venue_name')} AS venue,
             count(DISTINCT id_event) AS n_events FROM s WHERE venue_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n_events DESC, venue ASC) AS rank FROM v)
SELECT month, CAST(rank AS INTEGER) AS rank, venue, n_events FROM r WHERE rank <= 5"""

TOP_PERFORMERS_SQL = f"""WITH {_SNAP_COLUMNS},
p AS (SELECT DISTINCT id_event, date_event_pull, {_NORM.format('name')} AS performer
      FROM (SELECT id_event, date_event_pull, unnest(performer_names) AS name FROM s) WHERE name IS NOT NULL),
c AS (SELECT performer, count(DISTINCT id_event) AS n_events, count(*) AS n_snapshots FROM p GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n_events DESC, n_snapshots DESC, performer ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, performer, n_events, n_snapshots FROM r WHERE rank <= 20"""

LEAD_TIME_SQL = f"""WITH {_SNAP_COLUMNS},
d AS (SELECT lower(trim(event_type)) AS segment, date_diff('day', pull_date, event_date) AS lead, id_event
      FROM s WHERE event_date IS NOT NULL)
SELECT segment, CASE WHEN lead < 0 THEN 'past' WHEN lead <= 6 THEN '0-6' WHEN lead <= 29 THEN '7-29'
                     WHEN lead <= 89 THEN '30-89' WHEN lead <= 179 THEN '90-179' ELSE '180+' END AS band,
       count(*) AS n_snapshots, count(DISTINCT id_event) AS n_events
FROM d GROUP BY 1, 2"""

_LATEST = f"""{_SNAP_COLUMNS},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_event ORDER BY date_event_pull DESC) AS rn
                          FROM s) WHERE rn = 1)"""

SALE_WINDOW_SQL = f"""WITH {_LATEST}
SELECT id_event, CAST(sale_start_date AS DATE) AS sale_start, event_date,
       CAST(date_diff('day', CAST(sale_start_date AS DATE), event_date) AS INTEGER) AS window_days
FROM latest WHERE sale_start_date IS NOT NULL AND event_date IS NOT NULL"""

EVENTS_PER_CALENDAR_MONTH_SQL = f"""WITH {_LATEST}
SELECT strftime(event_date, '%Y%m') AS month_id, strftime(event_date, '%B') AS month_name,
       CAST(year(event_date) AS BIGINT) AS year, count(*) AS n_events,
       count(*) FILTER (WHERE dayofweek(event_date) IN (0, 6)) AS n_weekend
FROM latest WHERE event_date >= DATE '1900-01-01' AND event_date < DATE '2100-12-31'
GROUP BY 1, 2, 3"""

VENUE_GRID_SQL = f"""WITH {_SNAP_COLUMNS}
SELECT CAST(floor(venue_latitude) AS INTEGER) AS cell_lat, CAST(floor(venue_longitude) AS INTEGER) AS cell_lon,
       count(DISTINCT id_event) AS n_events, count(DISTINCT lower(trim(venue_name))) AS n_venues,
       count(*) AS n_snapshots
FROM s WHERE venue_latitude IS NOT NULL AND venue_longitude IS NOT NULL GROUP BY 1, 2"""

TICKET_LIMIT_SQL = f"""WITH {_SNAP_COLUMNS}
SELECT ticket_limit, TRY_CAST(nullif(regexp_extract(ticket_limit, '[0-9]+'), '') AS BIGINT) AS limit_value,
       count(*) AS n_snapshots, count(DISTINCT id_event) AS n_events
FROM s WHERE ticket_limit IS NOT NULL GROUP BY ticket_limit"""

PAST_EVENT_SQL = f"""WITH {_SNAP_COLUMNS}
SELECT id_event, date_event_pull, event_date, CAST(date_diff('day', event_date, pull_date) AS INTEGER) AS days_after,
       event_status
FROM s WHERE event_date < pull_date"""

PRICE_ANOMALIES_SQL = f"""WITH {_SNAP_COLUMNS},
i AS (SELECT id_event, date_event_pull, min_price, max_price, price_currency,
             CASE WHEN min_price IS NULL THEN 'missing_min' WHEN max_price IS NULL THEN 'missing_max'
                  WHEN min_price > max_price THEN 'min_above_max' WHEN min_price <= 0 THEN 'non_positive_min' END
             AS issue
      FROM s WHERE has_tickets)
SELECT * FROM i WHERE issue IS NOT NULL"""

EVENTS_WITHOUT_SECTIONS_SQL = f"""WITH {_SNAP_COLUMNS}
SELECT pull_date, count(*) AS n_snapshots, count(*) FILTER (WHERE NOT has_venue) AS n_no_venue,
       count(*) FILTER (WHERE NOT has_tickets) AS n_no_tickets,
       count(*) FILTER (WHERE n_performers = 0) AS n_no_performers,
       count(*) FILTER (WHERE has_venue AND has_tickets AND n_performers > 0) AS n_complete
FROM s GROUP BY pull_date"""

DUPLICATE_RECORD_AUDIT_SQL = f"""WITH {_LANDING_FIELDS}
SELECT ev_id AS id_event, ev_pull_text AS date_event_pull, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT raw_record) = 1 AS identical
FROM landing GROUP BY ev_id, ev_pull_text HAVING count(*) >= 2"""

PERFORMER_SLOT_OVERFLOW_SQL = f"""WITH {_LANDING_FIELDS}
SELECT source_file, line_no, ev_id AS id_event, ev_pull_text AS date_event_pull,
       CAST(len(performer_names) AS INTEGER) AS n_performers, performer_names[3:] AS dropped_names
FROM landing WHERE len(performer_names) >= 3"""

_PERFORMER_KEY = ("sha1(lower(coalesce({n}, '')) || ';' || CAST(coalesce({p}, 0) AS VARCHAR) || ';' "
                  "|| CAST(coalesce({h}, 0) AS VARCHAR))")

BUSINESS_KEYS_SQL = f"""WITH {_LANDING_FIELDS}
SELECT ev_id AS id_event, ev_pull AS date_event_pull, sha1(lower(price_currency)) AS currency_bk,
       sha1(lower(event_genre) || ';' || lower(event_subgenre)) AS genre_bk, sha1(lower(event_status)) AS status_bk,
       sha1(lower(event_type)) AS type_bk,
       {_PERFORMER_KEY.format(n='team1_name', p='team1_popularity', h='team1_participation_history')} AS performer1_bk,
       {_PERFORMER_KEY.format(n='team2_name', p='team2_popularity', h='team2_participation_history')} AS performer2_bk,
       sha1(lower(venue_name) || ';' || CAST(coalesce(venue_capacity, 0) AS VARCHAR) || ';'
            || CAST(event_schedule AS VARCHAR)) AS venue_bk
FROM landing"""

_CANDIDATE_BODY = """cand AS (SELECT team1_name AS performer_description, team1_popularity AS performer_popularity,
                team1_participation_history AS performer_participation_history FROM landing
         UNION
         SELECT team2_name, team2_popularity, team2_participation_history FROM landing WHERE team2_name IS NOT NULL)"""
_CANDIDATES = f"""{_LANDING_FIELDS},
{_CANDIDATE_BODY}"""

_PERFORMER_ROW = (f"{_PERFORMER_KEY.format(n='performer_description', p='performer_popularity', h='performer_participation_history')} "
                  "AS performer_bk, performer_description, performer_popularity, performer_participation_history, "
                  "TIMESTAMP '2025-01-15 00:00:00' AS effective_date, CAST(NULL AS TIMESTAMP) AS end_date")

DIM_PERFORMER_SQL = f"""WITH {_CANDIDATES}
SELECT {_PERFORMER_ROW} FROM cand"""

DIM_PERFORMER_DELTA_SQL = f"""WITH {_CANDIDATES}
SELECT {_PERFORMER_ROW} FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM performer_roster r
                  WHERE lower(r.performer_description) = lower(c.performer_description)
                    AND coalesce(r.performer_popularity, 0) = coalesce(c.performer_popularity, 0)
                    AND coalesce(r.performer_participation_history, 0) = coalesce(c.performer_participation_history, 0))"""

RECORD_COUNTS_SQL = """SELECT source_file, CAST(sum(n) AS BIGINT) AS n_records FROM (
  SELECT source_file, 1 AS n FROM landing_lines
  UNION ALL SELECT filename, json_array_length(raw_data) FROM landing_arrays) GROUP BY source_file"""

BRONZE_FLATTEN_SQL = """SELECT source_file, loaded_at, 0 AS position,
       json_extract_string(raw_record, '$.event_information.id_event') AS id_event,
       json_extract_string(raw_record, '$.event_information.date_event_pull') AS date_event_pull
FROM landing_lines
UNION ALL
SELECT filename, loaded_at, CAST(i - 1 AS INTEGER),
       json_extract_string(raw_data, '$[' || (i - 1) || '].event_information.id_event'),
       json_extract_string(raw_data, '$[' || (i - 1) || '].event_information.date_event_pull')
FROM (SELECT filename, loaded_at, raw_data, unnest(range(1, CAST(json_array_length(raw_data) AS BIGINT) + 1)) AS i
      FROM landing_arrays)"""

NAME_VARIANT_GROUPS_SQL = f"""WITH {_LANDING_FIELDS},
names AS (SELECT DISTINCT 'venue' AS kind, venue_name AS name FROM landing WHERE venue_name IS NOT NULL
          UNION SELECT DISTINCT 'performer', name FROM (SELECT unnest(performer_names) AS name FROM landing)
          WHERE name IS NOT NULL)
SELECT kind, {_NORM.format('name')} AS normalized, list_sort(list(name)) AS variants,
       CAST(count(*) AS INTEGER) AS n_variants
FROM names GROUP BY 1, 2 HAVING count(*) >= 2"""

PERFORMER_COAPPEARANCE_SQL = f"""WITH {_SNAP_COLUMNS},
ep AS (SELECT DISTINCT id_event, {_NORM.format('name')} AS performer
       FROM (SELECT id_event, unnest(performer_names) AS name FROM s) WHERE name IS NOT NULL)
SELECT a.performer AS performer_a, b.performer AS performer_b, count(*) AS n_events
FROM ep a JOIN ep b ON a.id_event = b.id_event AND a.performer < b.performer GROUP BY 1, 2"""

REDELIVERED_FILES_SQL = """WITH r AS (SELECT DISTINCT source_file, raw_record FROM landing_lines),
n AS (SELECT source_file, count(*) AS n_records FROM r GROUP BY 1),
f AS (SELECT source_file, min(loaded_at) AS first_loaded FROM landing_lines GROUP BY 1),
shared AS (SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS n_shared
           FROM r a JOIN r b ON a.raw_record = b.raw_record AND a.source_file < b.source_file GROUP BY 1, 2)
SELECT s.file_a, s.file_b, na.n_records, fa.first_loaded AS first_loaded_a, fb.first_loaded AS first_loaded_b
FROM shared s JOIN n na ON na.source_file = s.file_a JOIN n nb ON nb.source_file = s.file_b
JOIN f fa ON fa.source_file = s.file_a JOIN f fb ON fb.source_file = s.file_b
WHERE s.n_shared = na.n_records AND s.n_shared = nb.n_records"""

# ---------------------------------------------------------------- gold audits

_DIMENSION_BODY = f"""dims AS (
  SELECT 'dim_currency' AS dimension, sha1(lower(price_currency)) AS bk
  FROM (SELECT DISTINCT price_currency FROM landing WHERE price_currency IS NOT NULL)
  UNION ALL SELECT 'dim_event_type', sha1(lower(event_type)) FROM (SELECT DISTINCT event_type FROM landing)
  UNION ALL SELECT 'dim_event_status', sha1(lower(event_status)) FROM (SELECT DISTINCT event_status FROM landing)
  UNION ALL SELECT 'dim_event_genre', sha1(lower(event_genre) || ';' || lower(event_subgenre))
  FROM (SELECT DISTINCT event_genre, event_subgenre FROM landing)
  UNION ALL SELECT 'dim_venue', sha1(lower(venue_name) || ';' || CAST(coalesce(venue_capacity, 0) AS VARCHAR) || ';'
                                     || CAST(event_schedule AS VARCHAR))
  FROM (SELECT DISTINCT venue_name, venue_latitude, venue_longitude, venue_address, venue_capacity, event_schedule
        FROM landing)
  UNION ALL SELECT 'dim_performer',
    {_PERFORMER_KEY.format(n='performer_description', p='performer_popularity', h='performer_participation_history')}
  FROM cand)"""
_DIMENSION_KEYS = f"""{_CANDIDATES},
{_DIMENSION_BODY}"""

KEY_COLLISION_AUDIT_SQL = f"""WITH {_DIMENSION_KEYS}
SELECT dimension, bk, count(*) AS n_rows FROM dims WHERE bk IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

ORPHAN_FACT_KEYS_SQL = f"""WITH {_JOINED},
{_CANDIDATE_BODY},
{_DIMENSION_BODY},
fact AS ({_FACT_SELECT}),
stacked AS (
  SELECT 'dim_currency' AS fact_column, dim_currency AS bk, 'dim_currency' AS dimension FROM fact
  UNION ALL SELECT 'dim_event_genre', dim_event_genre, 'dim_event_genre' FROM fact
  UNION ALL SELECT 'dim_event_status', dim_event_status, 'dim_event_status' FROM fact
  UNION ALL SELECT 'dim_event_type', dim_event_type, 'dim_event_type' FROM fact
  UNION ALL SELECT 'dim_performer1', dim_performer1, 'dim_performer' FROM fact
  UNION ALL SELECT 'dim_performer2', dim_performer2, 'dim_performer' FROM fact
  UNION ALL SELECT 'dim_venue', dim_venue, 'dim_venue' FROM fact)
SELECT fact_column, bk, count(*) AS n_fact_rows FROM stacked s
WHERE bk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.dimension = s.dimension AND d.bk = s.bk)
GROUP BY 1, 2"""

SURROGATE_KEYS_SQL = f"""WITH {_LANDING_FIELDS},
v AS (SELECT DISTINCT venue_name, venue_latitude, venue_longitude, venue_address, venue_capacity, event_schedule
      FROM landing),
k AS (SELECT sha1(lower(venue_name) || ';' || CAST(coalesce(venue_capacity, 0) AS VARCHAR) || ';'
                  || CAST(event_schedule AS VARCHAR)) AS venue_bk, * FROM v)
SELECT row_number() OVER (ORDER BY venue_bk NULLS FIRST, venue_name NULLS FIRST, venue_latitude NULLS FIRST,
                                   venue_longitude NULLS FIRST, venue_address NULLS FIRST,
                                   venue_capacity NULLS FIRST, event_schedule NULLS FIRST) AS venue_sk,
       venue_bk, venue_name, venue_latitude, venue_longitude, venue_address, venue_capacity, event_schedule
FROM k"""

# ---------------------------------------------------------------- API pages

_ROOTS = """RECURSIVE chain AS (
  SELECT crawl_id, crawl_id AS root_id, 0 AS depth FROM crawl_runs
  UNION ALL
  SELECT c.crawl_id, r.resumed_from, c.depth + 1 FROM chain c JOIN crawl_runs r ON r.crawl_id = c.root_id
  WHERE r.resumed_from IN (SELECT crawl_id FROM crawl_runs) AND c.depth < 64),
roots AS (SELECT crawl_id, arg_max(root_id, depth) AS root_id FROM chain GROUP BY crawl_id),
chosen AS (SELECT * FROM (
    SELECT f.*, r.root_id,
           row_number() OVER (PARTITION BY r.root_id, f.start_param, f.page_no ORDER BY f.fetched_at, f.fetch_id) AS rn
    FROM feed_pages f JOIN roots r USING (crawl_id) WHERE f.http_status = 200) WHERE rn = 1),
pages AS (
  SELECT root_id AS crawl_id, (SELECT provider_key FROM crawl_runs c WHERE c.crawl_id = chosen.crawl_id) AS provider_key,
         start_param, CAST(CAST(start_param AS TIMESTAMP) AS DATE) AS pull_date, page_no,
         TRY_CAST(json_extract(body, '$.page.totalPages') AS BIGINT) AS total_pages,
         CAST(coalesce(json_array_length(body, '$._embedded.events'), 0) AS INTEGER) AS n_events, fetch_id, body
  FROM chosen),
usable AS (SELECT * FROM pages WHERE page_no = 0 OR page_no < total_pages),
events AS (
  SELECT crawl_id, pull_date, page_no, start_param, provider_key, CAST(pos AS INTEGER) AS pos,
         json_extract(body, '$._embedded.events[' || pos || ']') AS ev
  FROM (SELECT *, unnest(range(0, CAST(n_events AS BIGINT))) AS pos FROM usable))"""

PULL_DATES_SQL = """SELECT crawl_id, CAST(k AS INTEGER) AS day_offset,
       CAST(CAST(first_start_param AS TIMESTAMP) AS DATE) - CAST(k AS INTEGER) AS pull_date,
       strftime(CAST(CAST(first_start_param AS TIMESTAMP) AS DATE) - CAST(k AS INTEGER), '%Y-%m-%dT00:00:00Z')
         AS start_param
FROM (SELECT *, unnest(range(0, 30)) AS k FROM crawl_runs)"""

PAGED_SOURCE_SQL = f"""WITH {_ROOTS}
SELECT crawl_id, start_param, pull_date, page_no, total_pages, n_events, fetch_id FROM usable"""

PAGE_EVENTS_SQL = f"""WITH {_ROOTS}
SELECT crawl_id, pull_date, page_no, pos, json_extract_string(ev, '$.id') AS event_id,
       json_extract_string(ev, '$.name') AS event_name
FROM events"""

API_FIELD_INVENTORY_SQL = f"""WITH {_ROOTS},
numbered AS (SELECT row_number() OVER () AS event_no, ev FROM events),
inside AS (SELECT event_no, '' AS path, ev AS v FROM numbered
           UNION ALL SELECT event_no, CASE WHEN json_type(v) = 'ARRAY' THEN inside.path || '[]'
                                           WHEN inside.path = '' THEN e.key ELSE inside.path || '.' || e.key END, e.value
           FROM inside, json_each(v) e WHERE json_type(v) IN ('ARRAY', 'OBJECT'))
SELECT path, CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                  WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(v)) END AS type,
       count(*) AS n_values, count(DISTINCT event_no) AS n_events
FROM inside WHERE path <> '' GROUP BY ALL"""

EXTRACT_EVENT_SQL = f"""WITH {_ROOTS}
SELECT crawl_id, pull_date, page_no, pos, json_extract_string(ev, '$.id') AS id_event, start_param AS date_event_pull,
       json_extract_string(ev, '$.name') AS name,
       json_extract_string(ev, '$.classifications[0].segment.name') AS type,
       json_extract_string(ev, '$.dates.start.localDate') AS dates,
       json_extract_string(ev, '$.dates.status.code') AS status,
       json_extract_string(ev, '$.classifications[0].genre.name') AS genre,
       json_extract_string(ev, '$.classifications[0].subGenre.name') AS subgenre
FROM events"""

_LIMITED_EVENTS = f"""{_ROOTS},
limited AS (SELECT e.*, c.per_date_limit, c.max_records FROM events e JOIN crawl_runs c ON c.crawl_id = e.crawl_id)"""

CAP_PER_DATE_SQL = f"""WITH {_LIMITED_EVENTS}
SELECT crawl_id, pull_date, page_no, pos, event_id FROM (
  SELECT *, json_extract_string(ev, '$.id') AS event_id,
         row_number() OVER (PARTITION BY crawl_id, pull_date ORDER BY page_no, pos) AS rn FROM limited)
WHERE rn <= per_date_limit"""

CAP_TOTAL_SQL = f"""WITH {_LIMITED_EVENTS}
SELECT crawl_id, pull_date, page_no, pos, event_id FROM (
  SELECT *, json_extract_string(ev, '$.id') AS event_id,
         row_number() OVER (PARTITION BY crawl_id ORDER BY pull_date DESC, page_no, pos) AS rn FROM limited)
WHERE rn <= max_records"""

PAGE_COMPLETENESS_SQL = f"""WITH {_ROOTS},
per_date AS (SELECT crawl_id, start_param, CAST(coalesce(max(total_pages), 0) AS BIGINT) AS total_pages,
                    count(DISTINCT page_no) AS pages_present, list(DISTINCT page_no) AS present
             FROM usable GROUP BY 1, 2)
SELECT crawl_id, start_param, total_pages, pages_present,
       CAST(list_sort(list_filter(range(0, total_pages), lambda x: NOT list_contains(present, x))) AS INTEGER[])
         AS missing_pages,
       len(list_filter(range(0, total_pages), lambda x: NOT list_contains(present, x))) = 0 AS complete
FROM per_date"""

FETCH_ERROR_SUMMARY_SQL = """WITH ok AS (
  SELECT crawl_id, start_param, page_no, max(fetched_at) AS last_ok, count(*) AS n_ok
  FROM feed_pages WHERE http_status = 200 GROUP BY 1, 2, 3)
SELECT f.crawl_id, f.http_status, count(*) AS n_fetches,
       count(DISTINCT f.start_param || '|' || f.page_no) AS n_pages,
       count(DISTINCT CASE WHEN (f.http_status = 200 AND o.n_ok > 1)
                             OR (f.http_status <> 200 AND o.last_ok > f.fetched_at)
                           THEN f.start_param || '|' || f.page_no END) AS n_recovered
FROM feed_pages f LEFT JOIN ok o USING (crawl_id, start_param, page_no) GROUP BY 1, 2"""

CRAWL_RESUME_OVERLAP_SQL = """WITH first_ok AS (
  SELECT crawl_id, start_param, page_no, coalesce(json_extract_string(body, '$._embedded.events[*].id'), []) AS ids FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, start_param, page_no ORDER BY fetched_at, fetch_id) AS rn
    FROM feed_pages WHERE http_status = 200) WHERE rn = 1),
first_fetch AS (SELECT crawl_id, arg_min(start_param, (fetched_at, fetch_id)) AS first_start_param
                FROM feed_pages GROUP BY crawl_id),
pairs AS (SELECT r.crawl_id, count(*) AS n_overlap_pages,
                 count(*) FILTER (WHERE a.ids IS NOT DISTINCT FROM b.ids) AS n_same_events
          FROM crawl_runs r JOIN first_ok a ON a.crawl_id = r.crawl_id
          JOIN first_ok b ON b.crawl_id = r.resumed_from AND b.start_param = a.start_param AND b.page_no = a.page_no
          GROUP BY r.crawl_id)
SELECT r.crawl_id, r.resumed_from, coalesce(p.n_overlap_pages, 0) AS n_overlap_pages,
       coalesce(p.n_same_events, 0) AS n_same_events, f.first_start_param
FROM crawl_runs r LEFT JOIN pairs p USING (crawl_id) LEFT JOIN first_fetch f USING (crawl_id)
WHERE r.resumed_from IS NOT NULL"""

# ---------------------------------------------------------------- both landing layouts and the jobs

_ALL_RECORDS = """all_records AS (
  SELECT source_file, loaded_at, raw_record AS r FROM landing_lines
  UNION ALL
  SELECT filename, loaded_at, CAST(json_extract(raw_data, '$[' || i || ']') AS VARCHAR)
  FROM (SELECT *, unnest(range(0, CAST(json_array_length(raw_data) AS BIGINT))) AS i FROM landing_arrays))"""

_BOTH_LAYOUTS = f"""{_ALL_RECORDS},
{_landing_fields("all_records", "r", "source_file, 0 AS line_no, loaded_at")}"""

NIGHTLY_REFRESH_SQL = f"""WITH {_BOTH_LAYOUTS},
{_JOINED_BODY}
{_FACT_SELECT}"""

REFRESH_SILVER_SQL = f"""WITH {_BOTH_LAYOUTS}
SELECT 'event_information' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE ev_id IS NULL) AS n_null_id
FROM landing
UNION ALL SELECT 'venue_details', count(*), count(*) FILTER (WHERE ve_id IS NULL) FROM landing
UNION ALL SELECT 'ticket_sales', count(*), count(*) FILTER (WHERE ti_id IS NULL) FROM landing
UNION ALL SELECT 'artist_performer_details', count(*), count(*) FILTER (WHERE pe_id IS NULL) FROM landing"""

REFRESH_GOLD_SQL = f"""WITH {_BOTH_LAYOUTS},
{_CANDIDATE_BODY},
{_JOINED_BODY}
SELECT 'dim_currency' AS table_name, count(DISTINCT price_currency) AS n_rows FROM landing
UNION ALL SELECT 'dim_event_type', count(*) FROM (SELECT DISTINCT event_type FROM landing)
UNION ALL SELECT 'dim_event_status', count(*) FROM (SELECT DISTINCT event_status FROM landing)
UNION ALL SELECT 'dim_event_genre', count(*) FROM (SELECT DISTINCT event_genre, event_subgenre FROM landing)
UNION ALL SELECT 'dim_venue', count(*) FROM (SELECT DISTINCT venue_name, venue_latitude, venue_longitude,
                                              venue_address, venue_capacity, event_schedule FROM landing)
UNION ALL SELECT 'dim_performer', count(*) FROM cand
UNION ALL SELECT 'dim_date', count(*) FROM range(DATE '1900-01-01', DATE '2100-12-31', INTERVAL 1 DAY)
UNION ALL SELECT 'fact_event_details', count(*) FROM j"""

LANDING_TO_BRONZE_SQL = """SELECT filename, min(loaded_at) AS loaded_at, count(*) AS n_values, CAST(sum(n) AS BIGINT) AS n_records
FROM (SELECT source_file AS filename, loaded_at, 1 AS n FROM landing_lines
      UNION ALL SELECT filename, loaded_at, json_array_length(raw_data) FROM landing_arrays)
GROUP BY filename"""

_ROSTER_ROWS = f"""SELECT {_PERFORMER_KEY.format(n='performer_description', p='performer_popularity',
                                                 h='performer_participation_history')} AS performer_bk,
       performer_description, performer_popularity, performer_participation_history, effective_date, end_date
FROM performer_roster"""

_DELTA_ROWS = f"""SELECT {_PERFORMER_ROW} FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM performer_roster r
                  WHERE lower(r.performer_description) = lower(c.performer_description)
                    AND coalesce(r.performer_popularity, 0) = coalesce(c.performer_popularity, 0)
                    AND coalesce(r.performer_participation_history, 0) = coalesce(c.performer_participation_history, 0))"""

# A member without a name is always in the delta; the load adds it only if it isn't stored.
_ADDED_ROWS = f"""{_DELTA_ROWS}
  AND NOT EXISTS (SELECT 1 FROM performer_roster r
                  WHERE r.performer_description IS NOT DISTINCT FROM c.performer_description
                    AND r.performer_popularity IS NOT DISTINCT FROM c.performer_popularity
                    AND r.performer_participation_history IS NOT DISTINCT FROM c.performer_participation_history)"""

DIM_PERFORMER_APPEND_SQL = f"""WITH {_CANDIDATES}
{_ROSTER_ROWS}
UNION ALL
{_ADDED_ROWS}"""

DIM_PERFORMER_RERUN_SQL = f"""WITH {_BOTH_LAYOUTS},
{_CANDIDATE_BODY}
{_ROSTER_ROWS}
UNION ALL
{_ADDED_ROWS}"""

LANDING_VALIDATION_QUARANTINE_SQL = f"""WITH {_LANDING_FIELDS}
SELECT source_file, line_no, ev_id AS id_event, ev_pull_text AS date_event_pull,
       list_filter([CASE WHEN event_name IS NULL THEN 'event_name_null' END,
                    CASE WHEN event_date IS NULL THEN 'event_date_null' END,
                    CASE WHEN venue_name IS NULL THEN 'venue_name_null' END], lambda x: x IS NOT NULL) AS reasons
FROM landing WHERE event_name IS NULL OR event_date IS NULL OR venue_name IS NULL"""

FACT_STAR_VIEW_SQL = f"""WITH {_JOINED},
{_CANDIDATE_BODY},
fact AS ({_FACT_SELECT}),
cur AS (SELECT DISTINCT price_currency AS currency, sha1(lower(price_currency)) AS bk FROM landing
        WHERE price_currency IS NOT NULL),
typ AS (SELECT DISTINCT event_type, sha1(lower(event_type)) AS bk FROM landing),
sta AS (SELECT DISTINCT event_status, sha1(lower(event_status)) AS bk FROM landing),
gen AS (SELECT DISTINCT event_genre, event_subgenre, sha1(lower(event_genre) || ';' || lower(event_subgenre)) AS bk
        FROM landing),
ven AS (SELECT DISTINCT venue_name, venue_latitude, venue_longitude, venue_address, venue_capacity, event_schedule,
               sha1(lower(venue_name) || ';' || CAST(coalesce(venue_capacity, 0) AS VARCHAR) || ';'
                    || CAST(event_schedule AS VARCHAR)) AS bk FROM landing),
per AS (SELECT *, {_PERFORMER_KEY.format(n='performer_description', p='performer_popularity',
                                         h='performer_participation_history')} AS bk FROM cand),
r_cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bk ORDER BY currency) AS rn FROM cur
          WHERE bk IS NOT NULL) WHERE rn = 1),
r_typ AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bk ORDER BY event_type) AS rn FROM typ
          WHERE bk IS NOT NULL) WHERE rn = 1),
r_sta AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bk ORDER BY event_status) AS rn FROM sta
          WHERE bk IS NOT NULL) WHERE rn = 1),
r_gen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bk ORDER BY event_genre NULLS FIRST,
                                                      event_subgenre NULLS FIRST) AS rn FROM gen
          WHERE bk IS NOT NULL) WHERE rn = 1),
r_ven AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bk ORDER BY venue_name NULLS FIRST,
            venue_latitude NULLS FIRST, venue_longitude NULLS FIRST, venue_address NULLS FIRST,
            venue_capacity NULLS FIRST, event_schedule NULLS FIRST) AS rn FROM ven WHERE bk IS NOT NULL)
          WHERE rn = 1),
r_per AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bk ORDER BY performer_description NULLS FIRST,
            performer_popularity NULLS FIRST, performer_participation_history NULLS FIRST) AS rn FROM per
          WHERE bk IS NOT NULL) WHERE rn = 1)
SELECT r_cur.currency, r_typ.event_type, r_sta.event_status, r_gen.event_genre, r_gen.event_subgenre,
       r_ven.venue_name, r_ven.venue_address, p1.performer_description AS performer1,
       p2.performer_description AS performer2, f.dim_event_date, f.dim_date_event_pull, f.min_price, f.max_price
FROM fact f
LEFT JOIN r_cur ON r_cur.bk = f.dim_currency LEFT JOIN r_typ ON r_typ.bk = f.dim_event_type
LEFT JOIN r_sta ON r_sta.bk = f.dim_event_status LEFT JOIN r_gen ON r_gen.bk = f.dim_event_genre
LEFT JOIN r_ven ON r_ven.bk = f.dim_venue LEFT JOIN r_per p1 ON p1.bk = f.dim_performer1
LEFT JOIN r_per p2 ON p2.bk = f.dim_performer2"""

VENUE_SCD2_HISTORY_SQL = f"""WITH {_SNAP_COLUMNS},
n AS (SELECT {_NORM.format('venue_name')} AS venue, date_event_pull, venue_capacity, event_schedule, venue_address
      FROM s WHERE venue_name IS NOT NULL),
t AS (SELECT venue, date_event_pull, venue_capacity, event_schedule, venue_address, count(*) AS c FROM n
      GROUP BY ALL),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue, date_event_pull
                      ORDER BY c DESC, venue_capacity NULLS FIRST, event_schedule NULLS FIRST,
                               venue_address NULLS FIRST) AS rn FROM t) WHERE rn = 1),
lg AS (SELECT *, lag(date_event_pull) OVER w AS prev_pull, lag(venue_capacity) OVER w AS p_cap,
              lag(event_schedule) OVER w AS p_sched, lag(venue_address) OVER w AS p_addr
       FROM st WINDOW w AS (PARTITION BY venue ORDER BY date_event_pull)),
starts AS (SELECT * FROM lg WHERE prev_pull IS NULL OR venue_capacity IS DISTINCT FROM p_cap
           OR event_schedule IS DISTINCT FROM p_sched OR venue_address IS DISTINCT FROM p_addr)
SELECT venue, CAST(row_number() OVER w AS INTEGER) AS version, venue_capacity, event_schedule, venue_address,
       date_event_pull AS valid_from, lead(date_event_pull) OVER w AS valid_to,
       lead(date_event_pull) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY venue ORDER BY date_event_pull)"""

_VENUE_PATH = "$._embedded.venues[0]"
_HAS_VENUE = f"coalesce(len(json_keys(ev, '{_VENUE_PATH}')), 0) > 0"

EXTRACT_VENUE_SQL = f"""WITH {_ROOTS}
SELECT crawl_id, pull_date, page_no, pos, {_HAS_VENUE} AS has_venue,
       CASE WHEN {_HAS_VENUE} THEN json_extract_string(ev, '{_VENUE_PATH}.name') END AS name,
       CASE WHEN {_HAS_VENUE} THEN json_extract_string(ev, '{_VENUE_PATH}.location.latitude') END AS latitude,
       CASE WHEN {_HAS_VENUE} THEN json_extract_string(ev, '{_VENUE_PATH}.location.longitude') END AS longitude,
       CASE WHEN {_HAS_VENUE} THEN json_extract_string(ev, '{_VENUE_PATH}.address.line1') END AS address,
       CASE WHEN {_HAS_VENUE} THEN TRY_CAST(json_extract_string(ev, '{_VENUE_PATH}.capacity') AS BIGINT) END
         AS capacity,
       CASE WHEN {_HAS_VENUE} THEN TRY_CAST(json_extract_string(ev, '{_VENUE_PATH}.upcomingEvents.' || provider_key)
                                             AS BIGINT) END AS event_schedule
FROM events"""

_HAS_TICKETS = "json_exists(ev, '$.priceRanges')"

EXTRACT_TICKETS_SQL = f"""WITH {_ROOTS}
SELECT crawl_id, pull_date, page_no, pos, {_HAS_TICKETS} AS has_tickets,
       CASE WHEN {_HAS_TICKETS} THEN TRY_CAST(json_extract_string(ev, '$.priceRanges[0].min') AS DOUBLE) END
         AS min_price,
       CASE WHEN {_HAS_TICKETS} THEN TRY_CAST(json_extract_string(ev, '$.priceRanges[0].max') AS DOUBLE) END
         AS max_price,
       CASE WHEN {_HAS_TICKETS} THEN json_extract_string(ev, '$.priceRanges[0].currency') END AS currency,
       CASE WHEN {_HAS_TICKETS} THEN json_extract_string(ev, '$.sales.public.startDateTime') END AS sale_dates,
       CASE WHEN {_HAS_TICKETS} THEN json_extract_string(ev, '$.ticketLimit.info') END AS available_quantities
FROM events"""

EXTRACT_PERFORMERS_SQL = f"""WITH {_ROOTS},
a AS (SELECT *, unnest(range(0, CAST(coalesce(json_array_length(ev, '$._embedded.attractions'), 0) AS BIGINT)))
               AS slot FROM events)
SELECT crawl_id, pull_date, page_no, pos, CAST(slot AS INTEGER) AS slot, json_extract_string(ev, '$.id') AS id_event,
       json_extract_string(ev, '$._embedded.attractions[' || slot || '].name') AS name,
       json_extract_string(ev, '$._embedded.attractions[' || slot || '].classifications[0].genre.name') AS genre,
       TRY_CAST(json_extract_string(ev, '$._embedded.attractions[' || slot || '].upcomingEvents.' || provider_key)
                AS BIGINT) AS popularity,
       TRY_CAST(json_extract_string(ev, '$._embedded.attractions[' || slot || '].upcomingEvents.' || provider_key)
                AS BIGINT) AS event_participation_history
FROM a"""

_LANDING_SUMMARY = f"""json_extract_string(ev, '$.id') AS id_event, start_param AS date_event_pull,
       json_extract_string(ev, '$.name') AS event_name"""

LANDING_ROUNDTRIP_SQL = f"""WITH {_ROOTS}
SELECT {_LANDING_SUMMARY},
       CASE WHEN {_HAS_VENUE} THEN json_extract_string(ev, '{_VENUE_PATH}.name') END AS venue_name,
       CASE WHEN {_HAS_TICKETS} THEN TRY_CAST(json_extract_string(ev, '$.priceRanges[0].min') AS DOUBLE) END
         AS min_price,
       CASE WHEN {_HAS_TICKETS} THEN json_extract_string(ev, '$.priceRanges[0].currency') END AS currency,
       CAST(coalesce(json_array_length(ev, '$._embedded.attractions'), 0) AS INTEGER) AS n_performers,
       coalesce(json_extract_string(ev, '$._embedded.attractions[*].name'), []) AS performer_names
FROM events"""

CRAWL_TO_LANDING_SQL = f"""WITH {_LIMITED_EVENTS},
per_date AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, pull_date ORDER BY page_no, pos)
                                      AS rn FROM limited) WHERE rn <= per_date_limit),
total AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY pull_date DESC, page_no, pos)
                                   AS rt FROM per_date) WHERE rt <= max_records)
SELECT crawl_id, json_extract_string(ev, '$.id') AS id_event, start_param AS date_event_pull, page_no, pos,
       json_extract_string(ev, '$.name') AS event_name, {_HAS_VENUE} AS has_venue, {_HAS_TICKETS} AS has_tickets,
       CAST(coalesce(json_array_length(ev, '$._embedded.attractions'), 0) AS INTEGER) AS n_performers
FROM total"""

SEGMENT_PRICE_TREND_SQL = f"""SELECT strftime(dim_date_event_pull, '%Y-%m') AS month, lower(trim(event_type)) AS segment,
       count(*) AS n_fact_rows, count(min_price) AS n_priced, avg(min_price) AS avg_min_price,
       avg(max_price) AS avg_max_price
FROM ({FACT_STAR_VIEW_SQL}) GROUP BY 1, 2"""
