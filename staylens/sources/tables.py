"""Where tables live: the raw input folder and the managed output store.

Raw tables are Parquet datasets named after the table (``<root>/<name>.parquet``).
Derived tables are written under a store root, one dataset per table; the
default root is a folder inside the session's ``spark.sql.warehouse.dir``,
which on a cluster is the shared warehouse location.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "listings",
    "listings_summary",
    "calendar_days",
    "reviews",
    "neighbourhoods",
    "neighbourhood_geojson",
    "landed_files",
    "ingest_ledger",
)


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


class RawTables:
    """Reader for raw input tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return _join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)


def warehouse_root(spark: SparkSession, sub: str = "staylens") -> str:
    """Default store root: a folder inside the session's warehouse directory."""
    return _join(spark.conf.get("spark.sql.warehouse.dir"), sub)


class TableStore:
    """Managed output tables, kept as Parquet.

    ``write`` stores a new version of a table in a folder of its own and returns
    it read back, so callers continue from stored data instead of re-running the
    lineage. Readers get the newest complete version; results returned earlier
    stay readable, and jobs that write the same table do not disturb each other.
    Old versions remain until the owner of the store removes them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or warehouse_root(spark)

    def path(self, name: str) -> str:
        return _join(self.root, name)

    def _new_version(self, name: str) -> str:
        return self.path(f"{name}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = self._new_version(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_observed(
        self, df: DataFrame, name: str, metrics: dict[str, Column]
    ) -> tuple[DataFrame, dict]:
        """Write like ``write`` and compute ``metrics`` (aggregate columns)
        during the same pass, without reading the written data again."""
        obs = Observation(f"{name}-{uuid.uuid4().hex}")
        observed = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
        out = self.write(observed, name)
        return out, obs.get

    def location(self, name: str) -> str:
        """Folder of the newest complete version; the table's own folder for
        tables that are appended to and have no versions."""
        fs, path = self._file_system(f"{name}/version-*/_SUCCESS")
        done = [str(s.getPath().getParent()) for s in fs.globStatus(path) or []]
        return max(done, default=self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def exists(self, name: str) -> bool:
        fs, path = self._file_system(name)
        return fs.exists(path)

    def _file_system(self, name: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(conf), path

    def write_report(self, df: DataFrame, name: str) -> int:
        """Write a new version of a report as CSV files with headers; returns
        the number of rows written."""
        obs = Observation(f"report-{name}-{uuid.uuid4().hex}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.option("header", True).csv(self._new_version(f"reports/{name}"))
        return obs.get["rows"]

    def scratch(self, prefix: str) -> str:
        """A fresh folder name for intermediate results of one run."""
        return self.path(f"_scratch/{prefix}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make sure ``df.checkpoint()`` has a shared folder to write to.

    The cluster's ``spark.checkpoint.dir`` is used when set; only when it is
    unset is a folder in the warehouse (or ``fallback``) configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback or warehouse_root(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the data is written to the shared checkpoint folder,
    so a lost executor does not force recomputing the whole lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
