"""Stream the daily log into the current table, the enriched panel and report partials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainpanel.operators import incremental
from rainpanel.operators.incremental import MonthlyPartial, PanelTables, apply_readings
from rainpanel.schemas import DAILY_READINGS, DAILY_READINGS_COLUMNS, ENRICHED_COLUMNS
from rainpanel.sources.published import months_in, read_months


def readings_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landed daily-log files of ``source_dir`` as a stream, oldest file first."""
    return (spark.readStream.schema(DAILY_READINGS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def start_panel_stream(spark: SparkSession, source_dir: str, tables: PanelTables, checkpoint: str,
                       index: DataFrame | None = None,
                       partials: dict[str, MonthlyPartial] | None = None,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``tables`` from the stream.  Without ``index`` only the
    current table is kept; with it, the enriched panel and ``partials`` too.
    ``available_now`` processes what has landed and stops."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_readings(batch, tables, index, partials)

    writer = (readings_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source_dir: str, tables: PanelTables, checkpoint: str,
                        **options) -> None:
    """Process everything landed so far, then stop (a restart resumes later)."""
    query = start_panel_stream(spark, source_dir, tables, checkpoint, **options)
    query.awaitTermination()


def current_readings(spark: SparkSession, tables: PanelTables) -> DataFrame:
    """The current table: newest landed version of each location-day."""
    return read_months(spark, tables.current).select(*DAILY_READINGS_COLUMNS)


# Report partials kept by the streamed reports, and their final form.
PHASE_COUNTS = {"phase_counts": incremental.phase_count_partial}
ANNUAL_TOTALS = {"annual_totals": incremental.annual_total_partial}
PRECIP_STATS = {"precip_stats": incremental.precip_stats_partial}
RAIN_VALUES = {"rain_values": incremental.rain_value_partial}


def phase_counts(spark: SparkSession, tables: PanelTables) -> DataFrame:
    return incremental.fold_phase_counts(read_months(spark, tables.partial("phase_counts")))


def annual_totals(spark: SparkSession, tables: PanelTables) -> DataFrame:
    return incremental.fold_annual_totals(read_months(spark, tables.partial("annual_totals")))


def location_precip_stats(spark: SparkSession, tables: PanelTables) -> DataFrame:
    return incremental.fold_precip_stats(read_months(spark, tables.partial("precip_stats")))


def days_above_location_mean(spark: SparkSession, tables: PanelTables) -> DataFrame:
    return incremental.fold_days_above_mean(read_months(spark, tables.partial("rain_values")))


def latest_status(spark: SparkSession, tables: PanelTables) -> DataFrame:
    """Status of every location on the newest date of the maintained panel.

    The newest date lies in the newest month, so only that one is read, however long the panel
    grows; months without days are not listed.
    """
    panel = read_months(spark, tables.enriched, sorted(months_in(spark, tables.enriched))[-1:])
    newest = panel.agg(F.max("obs_date")).first()[0]
    latest = panel.select(*ENRICHED_COLUMNS).where(F.col("obs_date") == F.lit(newest))
    return latest.select("location_id", "city", "obs_date", "phase", "anomaly")
