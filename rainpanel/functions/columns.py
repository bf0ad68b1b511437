"""Scalar column expressions.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-month season centred on each calendar month, January first:
# January is DJF, February JFM, ..., December NDJ (same calendar year, no shift).
SEASON_LABELS = ["DJF", "JFM", "FMA", "MAM", "AMJ", "MJJ", "JJA", "JAS", "ASO", "SON", "OND", "NDJ"]

# Phase labels and the inclusive anomaly thresholds that separate them.
PHASE_EL_NINO = "El Nino"
PHASE_LA_NINA = "La Nina"
PHASE_NEUTRAL = "Neutral"
EL_NINO_AT_OR_ABOVE = 0.5
LA_NINA_AT_OR_BELOW = -0.5

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a double is null or NaN (both count as a missing reading)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def fill_missing(c: Column | str, value: float = 0.0) -> Column:
    """Replace a null or NaN double by ``value``."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(value)).otherwise(c)


def season_of_month(month: Column | str) -> Column:
    """Season label of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(s) for s in SEASON_LABELS]), _col(month))


def phase_of(anomaly: Column | str) -> Column:
    """El Nino at or above +0.5, La Nina at or below -0.5, Neutral otherwise.

    NaN compares greater than any number in Spark, so it is tested first and,
    like a null, falls through to Neutral.  Each value is labelled alone.
    """
    a = _col(anomaly)
    return (
        F.when(is_missing(a), F.lit(PHASE_NEUTRAL))
        .when(a >= EL_NINO_AT_OR_ABOVE, F.lit(PHASE_EL_NINO))
        .when(a <= LA_NINA_AT_OR_BELOW, F.lit(PHASE_LA_NINA))
        .otherwise(F.lit(PHASE_NEUTRAL))
    )


# Decimal type for exact sums and means of rain: independent of summation
# order, so a mean lying on a half always rounds the same way on any cluster.
EXACT_DECIMAL = "decimal(38,9)"


def exact(c: Column | str) -> Column:
    """The value as a decimal, for order-independent arithmetic."""
    return _col(c).cast(EXACT_DECIMAL)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: sum computed in decimals, returned as a double."""
    return F.sum(exact(c)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Aggregate: mean computed in decimals (round or cast it to double)."""
    return F.avg(exact(c))


def round2(c: Column | str) -> Column:
    """Round to 2 decimals, halves away from zero, as a double."""
    return F.round(_col(c), 2).cast("double")


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(d), "month")


def is_iso_date(s: Column | str) -> Column:
    """True when a string is a real calendar date written exactly YYYY-MM-DD."""
    s = _col(s)
    return (
        s.isNotNull()
        & s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.try_to_date(s, "yyyy-MM-dd").isNotNull()
    )


def city_from_file_name(file_name: Column | str) -> Column:
    """A landing file name without its leading ``wx_`` and trailing ``.json``,
    otherwise kept as written (case, blanks and accents)."""
    return F.regexp_replace(F.regexp_replace(_col(file_name), "^wx_", ""), r"\.json$", "")


def normal_name(name: Column | str) -> Column:
    """A place name without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(_col(name), r"^\s+|\s+$", ""))


def file_name_for_city(city: Column | str) -> Column:
    """Landing file name of a city: ``wx_`` + trimmed, lower-cased name + ``.json``."""
    return F.concat(F.lit("wx_"), normal_name(city), F.lit(".json"))


def utc_day(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_instant(day: dt.date | str) -> Column:
    """Timestamp literal for 00:00:00 UTC of ``day``, independent of the session zone."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def held_out(location_id: Column | str, obs_date: Column | str, every: int = 5) -> Column:
    """Stable hold-out flag: md5 of ``<location_id>|<YYYY-MM-DD>``, first 8 hex digits
    read as an integer and divisible by ``every``.  It depends only on the row's
    key, never on partitioning or the run."""
    key = F.concat(_col(location_id).cast("string"), F.lit("|"), F.date_format(_col(obs_date), "yyyy-MM-dd"))
    prefix = F.substring(F.md5(key), 1, 8)
    return (F.conv(prefix, 16, 10).cast("long") % every) == 0
