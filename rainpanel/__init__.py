"""rainpanel: daily weather and ocean-index analytics on Spark.

The library turns raw weather-service answers and a seasonal ocean-temperature
index into a clean daily panel (one row per location and day), labels every
day El Nino, La Nina or Neutral, stores it in partitioned Parquet tables and
answers rainfall questions over it with DataFrame plans that Catalyst
optimises.  Sub-packages:

* ``functions``  column expressions shared by every job (seasons, phases, rounding)
* ``sources``    readers and writers: input tables, JSON documents, CSV, Parquet layouts
* ``operators``  DataFrame -> DataFrame transformations (versions, enrichment, reports)
* ``plans``      runnable jobs that read a folder of tables and return a DataFrame
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
