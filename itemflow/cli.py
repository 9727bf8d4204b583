"""Command-line entry: run one job and keep its result.

    spark-submit itemflow/cli.py policy_export --tables /data/tables --result /out/result
    python -m itemflow policy_export --database db --table car_policies --output /exports/p

``--tables`` names the folder of Parquet tables; ``--result`` (optional) saves the returned
rows as Parquet.  The catalog-driven export takes ``--database``, ``--table`` and ``--output``
like a scheduled job that reads a catalog table.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from itemflow.plans import changes, claims, items, orders, policies, snapshots, steps, trips
from itemflow.streaming import changes as stream_changes
from itemflow.streaming import items as stream_items
from itemflow.streaming import trips as stream_trips

JOBS = {
    "policy_export": policies.policy_export,
    "policy_export_numeric_order": policies.policy_export_numeric_order,
    "table_dump": policies.table_dump,
    "policy_preview": policies.policy_preview,
    "policy_key_check": policies.policy_key_check,
    "policy_pack_items": policies.policy_pack_items,
    "policy_segment_json_export": policies.policy_segment_json_export,
    "claim_model": claims.claim_model,
    "policy_item_ingest": items.policy_item_ingest,
    "ingest_quality_summary": items.ingest_quality_summary,
    "item_scan": items.item_scan,
    "item_make_struct": items.item_make_struct,
    "item_match_catalog": items.item_match_catalog,
    "item_conversion_failures": items.item_conversion_failures,
    "item_csv_export": items.item_csv_export,
    "schema_crawl": items.schema_crawl,
    "sampled_schema_discovery": items.sampled_schema_discovery,
    "schema_version_history": items.schema_version_history,
    "schema_drift_update": items.schema_drift_update,
    "item_export_upsert": items.item_export_upsert,
    "export_diff": items.export_diff,
    "policy_change_merge": changes.policy_change_merge,
    "change_log_compact": changes.change_log_compact,
    "policy_snapshot_as_of": changes.policy_snapshot_as_of,
    "policy_changes_between": changes.policy_changes_between,
    "change_feed_validate": changes.change_feed_validate,
    "change_schema_crawl": changes.change_schema_crawl,
    "change_feed_lag": changes.change_feed_lag,
    "trip_load": trips.trip_load,
    "trip_schema_check": trips.trip_schema_check,
    "trip_conversion_failures": trips.trip_conversion_failures,
    "trip_key_check": trips.trip_key_check,
    "field_profile_approx": trips.field_profile_approx,
    "trip_ordered_export": trips.trip_ordered_export,
    "trip_json_export_by_zone": trips.trip_json_export_by_zone,
    "trip_incremental_load": trips.trip_incremental_load,
    "order_item_export": orders.order_item_export,
    "order_item_partitioned_export": orders.order_item_partitioned_export,
    "order_item_key_check": orders.order_item_key_check,
    "snapshot_refresh": snapshots.snapshot_refresh,
    "change_stream_validate": stream_changes.change_stream_validate,
    "policy_change_stream_merge": stream_changes.policy_change_stream_merge,
    "streaming_schema_crawl": stream_items.streaming_schema_crawl,
    "policy_item_stream_ingest": stream_items.policy_item_stream_ingest,
    "trip_stream_load": stream_trips.trip_stream_load,
    "catalog_scan": steps.catalog_scan,
    "item_field_types": steps.item_field_types,
    "policy_export_columns": steps.policy_export_columns,
    "young_cars": steps.young_cars,
    "trip_mapping": steps.trip_mapping,
    "trip_times": steps.trip_times,
    "policies_by_age": steps.policies_by_age,
    "policy_csv_round_trip": steps.policy_csv_round_trip,
    "policy_catalog_append": steps.policy_catalog_append,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="itemflow", description="Run one itemflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", help="folder of <name>.parquet tables")
    parser.add_argument("--result", help="folder to save the returned rows as Parquet")
    parser.add_argument("--database", help="catalog database (catalog-driven export)")
    parser.add_argument("--table", help="catalog table (catalog-driven export)")
    parser.add_argument("--output", help="folder for the files of an export")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"itemflow-{args.job}").getOrCreate()
    if args.job == "policy_export" and args.database:
        if not (args.table and args.output):
            raise SystemExit("--database needs --table and --output")
        policies.export_young_cars(spark, args.database, args.table, args.output)
        return 0
    if not args.tables:
        raise SystemExit("--tables is required")
    job = JOBS[args.job]
    if args.output and "output_path" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} takes no --output")
    result = job(spark, args.tables, **({"output_path": args.output} if args.output else {}))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
