import glob
import os

from itemflow import cli
from itemflow.sources.tables import bind_tables


def test_cli_runs_a_job_and_saves_its_rows(spark, tables, scratch):
    out = os.path.join(scratch, "result")
    assert cli.main(["policy_key_check", "--tables", tables, "--result", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(tables, "car_policies.parquet")).count()


def test_cli_catalog_export(spark, tables, scratch):
    db = bind_tables(spark, tables, ["car_policies"])
    out = os.path.join(scratch, "export")
    cli.main(["policy_export", "--database", db, "--table", "car_policies", "--output", out], spark=spark)
    assert len(glob.glob(os.path.join(out, "*.csv"))) == 1


def test_cli_lists_every_job():
    assert "trip_load" in cli.JOBS and "change_feed_lag" in cli.JOBS
