import os

from itemflow.runtime import data_files, list_names, new_run_dir, path_exists, work_root


def test_work_root_follows_the_session(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(work_root(spark))


def test_file_listing_skips_hidden_entries(spark, scratch):
    os.makedirs(os.path.join(scratch, "d", "_spark_metadata"))
    os.makedirs(os.path.join(scratch, "d", "k=1"))
    for name in ("d/a.parquet", "d/_SUCCESS", "d/.a.crc", "d/k=1/b.parquet", "d/_spark_metadata/0"):
        open(os.path.join(scratch, name), "w").close()
    found = [os.path.relpath(f.replace("file:", ""), scratch) for f in data_files(spark, os.path.join(scratch, "d"))]
    assert found == ["d/a.parquet", "d/k=1/b.parquet"]
    assert list_names(spark, os.path.join(scratch, "missing")) == []
    assert path_exists(spark, os.path.join(scratch, "d", "a.parquet"))


def test_file_listing_skips_deeply_hidden_folders(spark, scratch):
    os.makedirs(os.path.join(scratch, "r", "_tmp", "x", "y"))
    open(os.path.join(scratch, "r", "_tmp", "x", "y", "c.parquet"), "w").close()
    open(os.path.join(scratch, "r", "ok.parquet"), "w").close()
    found = [os.path.basename(f) for f in data_files(spark, os.path.join(scratch, "r"))]
    assert found == ["ok.parquet"]
