"""Parse the whitespace-aligned index text, one line per row.

A distributed scan has no notion of "the first line", so headers are told
apart by content: a line whose tokens hold no number is a header and yields
nothing, as does a blank line.  Every other line yields one row, either typed
(status ``ok``) or set aside as ``malformed`` with its file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Token shapes: an integer, and a decimal number (integers included).
INTEGER_TOKEN = r"^[+-]?[0-9]+$"
DECIMAL_TOKEN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

PARSED_COLUMNS = ["source_file", "line_no", "season", "season_year", "mean_temp", "anomaly", "status"]


def tokens(value: str = "value"):
    """Pieces of a line between runs of white space (blanks, tabs, carriage returns)."""
    return F.regexp_extract_all(F.col(value), F.lit(r"\S+"), 0)


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """Typed season rows from raw lines; keeps every other input column."""
    tk = tokens()
    with_tokens = lines.withColumn("_tk", tk).withColumn("_n", F.size("_tk"))
    has_number = F.exists("_tk", lambda t: t.rlike(DECIMAL_TOKEN))
    data_lines = with_tokens.where((F.col("_n") > 0) & has_number)

    t1, t2, t3, t4 = (F.get(F.col("_tk"), i) for i in range(4))
    year = t2.try_cast("int")
    mean_temp = t3.try_cast("double")
    anomaly = t4.try_cast("double")
    ok = (
        F.col("_n").between(3, 4)
        & t2.rlike(INTEGER_TOKEN) & year.isNotNull()
        & t3.rlike(DECIMAL_TOKEN) & mean_temp.isNotNull()
        & ((F.col("_n") == 3) | (t4.rlike(DECIMAL_TOKEN) & anomaly.isNotNull()))
    )
    parsed = data_lines.withColumn("_ok", ok)
    return parsed.withColumns({
        "season": F.when(F.col("_ok"), t1),
        "season_year": F.when(F.col("_ok"), year),
        "mean_temp": F.when(F.col("_ok"), mean_temp),
        "anomaly": F.when(F.col("_ok") & (F.col("_n") == 4), anomaly),
        "status": F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("malformed")),
    }).drop("_tk", "_n", "_ok")
