"""What changed in the labelled panel between two instants, for loaders that take only changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainpanel.functions import month_start, utc_instant
from rainpanel.operators.enrich import clean_days
from rainpanel.operators.labels import month_labels
from rainpanel.operators.versions import DAY_KEY, latest_versions

VALUES = ("precip_mm", "temp_max", "temp_min", "phase", "anomaly")


def panel_as_of(readings: DataFrame, lines: DataFrame, at: dt.date | str) -> DataFrame:
    """The clean days known at 00:00 UTC of ``at``, labelled by the newest index download of then.

    Labels are one row for each month, so they go to every task.
    """
    days = clean_days(latest_versions(readings, landed_before=utc_instant(at)))
    landed = lines.where(F.col("downloaded_at") < utc_instant(at))
    newest = landed.agg(F.max(F.struct("downloaded_at", "source_file"))["source_file"]).scalar()
    labels = month_labels(landed.where(F.col("source_file") == newest))
    return days.withColumn("month_start", month_start("obs_date")).join(
        F.broadcast(labels), "month_start", "left").select(*DAY_KEY, *VALUES)


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per day that ``after`` added, removed or changed, with its values in ``after``."""
    side = lambda panel, name: panel.select(*DAY_KEY, F.struct(*VALUES).alias(name))
    both = side(before, "old").join(side(after, "new"), list(DAY_KEY), "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*DAY_KEY, change.alias("change"), "new.*")
