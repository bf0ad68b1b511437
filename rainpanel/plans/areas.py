"""Jobs that compare locations with their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainpanel.operators import gaps, regions, wet_events
from rainpanel.plans.climate import MONTHLY_SQL
from rainpanel.sources.tables import read_table


def fill_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing inside each location's record, estimated from the nearest location with them."""
    return gaps.fill_missing_days(read_table(spark, tables_dir, "daily_readings"))


def rain_regions(spark: SparkSession, tables_dir: str, n: int = regions.REGIONS) -> DataFrame:
    """The region of each location, out of ``n`` with alike rain through the year."""
    return regions.rain_regions(read_table(spark, tables_dir, "daily_readings"), n)


def regional_wet_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent, duration and strength of every event in which neighbouring areas were far too wet."""
    return wet_events.wet_events(read_table(spark, tables_dir, "daily_readings"))


# The latest position of each location with coordinates.
POSITIONS_SQL = """
current AS (
    SELECT * FROM daily_readings WHERE true
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY ingested_at DESC) = 1
),
positions AS (
    SELECT location_id, latitude, longitude FROM (
        SELECT * FROM current
        WHERE temp_max IS NOT NULL AND NOT isnan(temp_max) AND temp_min IS NOT NULL AND NOT isnan(temp_min)
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY obs_date DESC) = 1
    ) WHERE NOT isnan(latitude) AND NOT isnan(longitude)
)
"""

FILL_MISSING_DAYS_SQL = MONTHLY_SQL + "," + POSITIONS_SQL + """,
kept AS (SELECT d.*, temp_max, temp_min FROM days d JOIN current USING (location_id, obs_date)),
normals AS (
    SELECT location_id, month(obs_date) AS month, avg(precip_mm) AS p, avg(temp_max) AS hi, avg(temp_min) AS lo
    FROM kept GROUP BY ALL
),
missing AS (
    SELECT location_id, CAST(unnest(range(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date
    FROM kept GROUP BY location_id
    EXCEPT SELECT location_id, obs_date FROM kept
),
near AS (
    SELECT a.location_id, b.location_id AS donor_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM positions a JOIN positions b ON a.location_id <> b.location_id
),
offers AS (
    SELECT m.location_id, m.obs_date, donor_id, km, k.precip_mm, k.temp_max, k.temp_min,
           min(km) OVER (PARTITION BY m.location_id, m.obs_date) AS least_km
    FROM missing m JOIN near USING (location_id) JOIN kept k ON k.location_id = donor_id AND k.obs_date = m.obs_date
),
donors AS (
    SELECT * FROM offers WHERE km <= least_km + 0.001
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY donor_id) = 1
)
SELECT m.location_id, m.obs_date, donor_id, km AS distance_km,
       CASE WHEN u.p = 0 THEN o.p * 0 ELSE d.precip_mm * o.p / u.p END AS precip_mm,
       d.temp_max + o.hi - u.hi AS temp_max, d.temp_min + o.lo - u.lo AS temp_min
FROM missing m LEFT JOIN donors d USING (location_id, obs_date)
LEFT JOIN normals o ON o.location_id = m.location_id AND o.month = month(m.obs_date)
LEFT JOIN normals u ON u.location_id = d.donor_id AND u.month = month(m.obs_date)
"""

REGIONAL_WET_EVENTS_SQL = MONTHLY_SQL.replace("WITH days", "WITH RECURSIVE days") + "," + POSITIONS_SQL + """,
rains AS (
    SELECT location_id, m, CAST(floor(latitude) AS INTEGER) AS y, CAST(floor(longitude) AS INTEGER) AS x, rain,
           avg(rain) OVER (PARTITION BY location_id, month(m)) AS normal
    FROM monthly JOIN positions USING (location_id)
),
wet AS MATERIALIZED (
    SELECT m, y, x, sum(rain) AS rain, sum(normal) AS normal, row_number() OVER (ORDER BY m, y, x) AS id
    FROM rains GROUP BY m, y, x HAVING sum(rain) - 2 * sum(normal) > 1e-9
),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM wet a JOIN wet b
    ON (a.m = b.m AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1)
    OR (a.x = b.x AND a.y = b.y AND (a.m = b.m + INTERVAL 1 MONTH OR b.m = a.m + INTERVAL 1 MONTH))
),
reached AS (SELECT id, id AS other FROM wet UNION SELECT id, b FROM reached JOIN links ON other = a),
events AS (SELECT id, min(other) AS event FROM reached GROUP BY id),
located AS (
    SELECT event, count(DISTINCT location_id) AS n_locations
    FROM rains JOIN wet USING (m, y, x) JOIN events USING (id) GROUP BY event
)
SELECT first.m AS first_month, first.y AS latitude, first.x AS longitude, max(wet.m) AS last_month,
       count(DISTINCT (wet.y, wet.x)) AS n_cells, n_locations, sum(wet.rain) / sum(wet.normal) AS rain_ratio
FROM wet JOIN events USING (id) JOIN wet first ON first.id = event JOIN located USING (event)
GROUP BY ALL
"""
