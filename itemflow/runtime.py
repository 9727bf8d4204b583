"""Where jobs keep their output, and small file-system helpers.

Every job that writes files writes them under a *work root*: the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that must be a shared file system
(HDFS, object store); a machine-local folder would be lost with its executor.  Without the
setting, jobs write beside the tables of the session's warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, from ``spark.checkpoint.dir``.

    The context's checkpoint folder (used by ``DataFrame.checkpoint``) is pointed at the same
    place when only the session carries the setting.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_jobs")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder under the work root for one run of one job."""
    return f"{work_root(spark)}/itemflow/{label}-{uuid.uuid4().hex[:12]}"


def run_token() -> str:
    """Short unique token for naming catalog objects of one run."""
    return uuid.uuid4().hex[:10]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str, suffix: str = "", pattern: str = "*") -> list[str]:
    """Full paths of data files under ``path``, recursively, skipping ``_``/``.`` entries.

    ``pattern`` applies to the names directly under ``path``, of files and of folders of part files.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    root = str(fs.makeQualified(p).toUri().getPath()).rstrip("/")
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        rel = str(st.getPath().toUri().getPath())[len(root):].lstrip("/")
        if any(part.startswith(("_", ".")) for part in rel.split("/")):
            continue
        if rel.endswith(suffix) and fnmatch(rel.split("/")[0], pattern):
            out.append(str(st.getPath()))
    return sorted(out)


def files_written(spark: SparkSession, path: str, write: Callable[[], None]) -> list[str]:
    """Run ``write`` and return the data files that it added under ``path``."""
    before = set(data_files(spark, path))
    write()
    return sorted(set(data_files(spark, path)) - before)


def mark_owner(spark: SparkSession, folder: str, owner: str) -> None:
    """Record ``owner`` as the only writer of ``folder``; fail if another one is recorded."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, owner).hex
    others = [n for n in list_names(spark, f"{folder}/_owner") if n != name]
    if others:
        raise ValueError(f"{folder} is written by another stream; {owner} would repeat its batch numbers")
    fs, p = _fs(spark, f"{folder}/_owner/{name}")
    fs.mkdirs(p)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, so that several steps share one result."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
