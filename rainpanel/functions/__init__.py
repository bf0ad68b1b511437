"""Column expressions shared by the jobs; all run inside the JVM."""

from rainpanel.functions.columns import (
    EL_NINO_AT_OR_ABOVE,
    PHASE_EL_NINO,
    PHASE_LA_NINA,
    PHASE_NEUTRAL,
    SEASON_LABELS,
    EXACT_DECIMAL,
    city_from_file_name,
    exact,
    exact_mean,
    exact_sum,
    file_name_for_city,
    fill_missing,
    held_out,
    is_missing,
    is_iso_date,
    month_start,
    normal_name,
    phase_of,
    round2,
    season_of_month,
    utc_day,
    utc_instant,
)

__all__ = [
    "EL_NINO_AT_OR_ABOVE", "PHASE_EL_NINO", "PHASE_LA_NINA", "PHASE_NEUTRAL", "SEASON_LABELS",
    "EXACT_DECIMAL", "city_from_file_name", "exact", "exact_mean", "exact_sum", "file_name_for_city", "fill_missing", "held_out", "is_missing",
    "is_iso_date", "month_start", "normal_name", "phase_of", "round2", "season_of_month", "utc_day",
    "utc_instant",
]
