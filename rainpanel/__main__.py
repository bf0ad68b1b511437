"""Run one job from the command line.

    python -m rainpanel list
    python -m rainpanel run location_phase_stats /data/weather --out /lake/reports/phase_stats
    spark-submit --py-files rainpanel.zip -m rainpanel run coverage /data/weather --show 5

``run`` builds (or joins) the session, runs the job over the tables folder and
either writes the result as Parquet to ``--out`` (replacing it) or shows rows.
"""

from __future__ import annotations

import argparse
import sys

from rainpanel.plans import areas, climate, fetch, incremental, index, ingest, labels, model, panel, quality, refresh, storage

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (panel, ["known_phase_days", "slice_days", "period_days", "coverage", "location_precip_stats",
                 "location_phase_stats", "location_period_mean", "annual_totals", "wettest_year",
                 "nino_above_global_mean", "days_above_location_mean", "nino_vs_rest",
                 "phase_counts", "location_mean", "period_mean", "monthly_phase_climatology",
                 "period_vs_normal", "phase_rain_share", "approx_precip_quantiles", "wettest_days",
                 "preview_rows", "ranked_location_report", "top_days_per_year", "moving_average",
                 "year_to_date_precip", "phase_transitions", "phase_episodes", "latest_status",
                 "latest_status_per_location", "phase_episode_summary", "dry_spells",
                 "phase_rain_anomaly"]),
        (quality, ["profile_columns", "revision_counts", "approx_days_per_location", "season_keys",
                   "reconcile_staged_days"]),
        (index, ["parse_index_text", "build_climate_index", "index_revisions"]),
        (ingest, ["quarantine_bad_documents", "build_daily_weather", "land_weather_documents",
                  "run_ingest"]),
        (storage, ["build_enriched", "write_optimized_table", "write_snapshot",
                   "upsert_current_readings", "stored_panel_report"]),
        (model, ["training_set", "train_eval_split", "train_precip_model", "evaluate_precip_model",
                 "model_weights", "training_info", "predict_scenarios", "train_precip_model_lbfgs",
                 "cross_validate_years"]),
        (incremental, ["incremental_enrich_restart"]),
        (refresh, ["refresh_panel"]),
        (labels, ["relabel_after_index_update", "index_coverage_gaps", "export_panel_changes"]),
        (fetch, ["plan_backfill_requests"]),
        (climate, ["rain_index_lag_correlation", "nino_effect_test", "analog_rain_outlook",
                   "standardized_precip_index"]),
        (areas, ["fill_missing_days", "rain_regions", "regional_wet_events"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rainpanel", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here, replacing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rainpanel-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
