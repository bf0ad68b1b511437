"""Jobs that set monthly rain against the ocean index and against other years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainpanel.operators import drought, monthly, outlook
from rainpanel.sources.tables import read_table


def rain_index_lag_correlation(spark: SparkSession, tables_dir: str, most_lag: int = 6) -> DataFrame:
    """How closely each location's monthly rain follows the index of up to ``most_lag`` months before."""
    return monthly.lag_correlation(read_table(spark, tables_dir, "daily_readings"),
                                   read_table(spark, tables_dir, "climate_index"), most_lag)


def nino_effect_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether it truly rains more under El Nino at each location."""
    return monthly.nino_effect(read_table(spark, tables_dir, "daily_readings"), read_table(spark, tables_dir, "climate_index"))


def analog_rain_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain to expect in the next six months, from the past years whose index ran most like now."""
    return outlook.rain_outlook(read_table(spark, tables_dir, "daily_readings"), read_table(spark, tables_dir, "climate_index"))


def standardized_precip_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drought and excess rain per location and month, on one scale for dry and wet places."""
    return drought.standardized_index(read_table(spark, tables_dir, "daily_readings"))


# Monthly rain per location and the index of each month.
MONTHLY_SQL = """
WITH days AS (
    SELECT location_id, obs_date, CAST(date_trunc('month', obs_date) AS DATE) AS m,
           CASE WHEN precip_mm IS NULL OR isnan(precip_mm) THEN 0.0 ELSE precip_mm END AS precip_mm
    FROM (
        SELECT * FROM daily_readings
        QUALIFY row_number() OVER (PARTITION BY location_id, obs_date ORDER BY ingested_at DESC) = 1
    ) WHERE temp_max IS NOT NULL AND NOT isnan(temp_max) AND temp_min IS NOT NULL AND NOT isnan(temp_min)
),
monthly AS (SELECT location_id, m, avg(precip_mm) AS rain FROM days GROUP BY ALL),
ocean AS (
    SELECT make_date(season_year, list_position(
               ['DJF', 'JFM', 'FMA', 'MAM', 'AMJ', 'MJJ', 'JJA', 'JAS', 'ASO', 'SON', 'OND', 'NDJ'], season), 1) AS m,
           avg(anomaly) AS v
    FROM climate_index WHERE anomaly IS NOT NULL AND NOT isnan(anomaly) GROUP BY ALL
)
"""

RAIN_INDEX_LAG_CORRELATION_SQL = MONTHLY_SQL + """,
departures AS (
    SELECT location_id, m, CASE WHEN count(*) OVER w > 1 THEN rain - avg(rain) OVER w END AS d
    FROM monthly WINDOW w AS (PARTITION BY location_id, month(m))
),
pairs AS (
    SELECT location_id, lag_months, CASE WHEN v IS NOT NULL THEN d END AS d, CASE WHEN d IS NOT NULL THEN v END AS v
    FROM departures CROSS JOIN (SELECT CAST(unnest(range(7)) AS INTEGER) AS lag_months)
    LEFT JOIN ocean ON ocean.m = departures.m - to_months(lag_months)
)
SELECT location_id, lag_months, count(d) AS n_months,
       CASE WHEN count(d) >= 3 AND var_pop(d) >= 1e-12 AND var_pop(v) >= 1e-12 THEN corr(d, v) END AS correlation
FROM pairs GROUP BY ALL
"""

# The effect with the index of 0 to 60 years earlier, from the days themselves.
NINO_EFFECT_TEST_SQL = MONTHLY_SQL + """,
effects AS (
    SELECT location_id, k, avg(precip_mm) FILTER (WHERE v >= 0.5 - 1e-9) - avg(precip_mm) FILTER (WHERE v < 0.5 - 1e-9) AS e
    FROM days CROSS JOIN (SELECT CAST(unnest(range(61)) AS INTEGER) AS k)
    JOIN ocean ON ocean.m = days.m - to_years(k)
    GROUP BY ALL
)
SELECT location_id, z.e AS effect, CAST(count(o.e) AS INTEGER) AS n_shifts,
       CAST(count(*) FILTER (WHERE o.e >= z.e - 1e-9) AS INTEGER) AS n_as_large,
       (1 + count(*) FILTER (WHERE o.e >= z.e - 1e-9)) / (1 + count(o.e)) AS p_value
FROM (SELECT location_id, e FROM effects WHERE k = 0 AND e IS NOT NULL) z
LEFT JOIN (SELECT location_id, e FROM effects WHERE k > 0) o USING (location_id)
GROUP BY location_id, z.e
"""

ANALOG_RAIN_OUTLOOK_SQL = MONTHLY_SQL + """,
latest AS (SELECT max(m) AS t FROM ocean),
distances AS (
    SELECT k, t, sqrt(avg((a.v - b.v) * (a.v - b.v))) AS distance
    FROM latest CROSS JOIN (SELECT CAST(unnest(range(1, 100)) AS INTEGER) AS k)
    JOIN ocean a ON a.m > t - INTERVAL 12 MONTH JOIN ocean b ON b.m = a.m - to_years(k)
    GROUP BY ALL
),
candidates AS (
    SELECT location_id, lead_months, CAST(t + to_months(lead_months) AS DATE) AS month_start, year(m) AS y, rain,
           row_number() OVER (PARTITION BY location_id, lead_months ORDER BY round(distance, 8), k) AS place
    FROM distances CROSS JOIN (SELECT CAST(unnest(range(1, 7)) AS INTEGER) AS lead_months)
    JOIN monthly ON m = t + to_months(lead_months) - to_years(k)
)
SELECT location_id, lead_months, month_start, list(CAST(y AS INTEGER) ORDER BY place) FILTER (WHERE place <= 3) AS analog_years,
       avg(rain) FILTER (WHERE place <= 3) AS expected_precip, avg(rain) AS normal_precip
FROM candidates GROUP BY ALL
"""
