"""Tables kept in the shared folder: an appendable result store and versioned tables.

Without a table format on the class path, two plain-Parquet patterns give the
guarantees the jobs need:

* ``ResultStoreTable``: a read-only base (for example an exported store) plus
  an append folder.  Each append is one Spark write job, so readers see
  whole appends only.
* ``write_version`` / ``read_current``: a table replaced by writing a new
  ``v-<n>`` folder; a version counts only once Spark's commit has written its
  ``_SUCCESS`` marker, and readers take the newest committed version, so they
  see the old or the new table and never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_DDL = (
    "namespace string, query_type string, "
    "box_a struct<lat_min:double,lat_max:double,lon_min:double,lon_max:double>, "
    "box_b struct<lat_min:double,lat_max:double,lon_min:double,lon_max:double>, "
    "confidence_min double, bins int, response string, computed_at timestamp, expires_at timestamp"
)
STORE_COLUMNS = ("namespace", "query_type", "box_a", "box_b", "confidence_min", "bins", "response", "computed_at", "expires_at")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class ResultStoreTable:
    """A result store: optional base rows plus appended Parquet rows at ``path``."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def read(self) -> DataFrame:
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*STORE_COLUMNS))
        if path_exists(self.spark, f"{self.path}/_SUCCESS") or any(
            n.endswith(".parquet") for n in list_children(self.spark, self.path)
        ):
            parts.append(self.spark.read.schema(STORE_DDL).parquet(self.path).select(*STORE_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], STORE_DDL)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> None:
        rows.select(*STORE_COLUMNS).write.mode("append").parquet(self.path)


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in list_children(spark, table_dir):
        if name.startswith("v-") and name[2:].isdigit() and path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of the table at ``table_dir``; return its folder."""
    spark = df.sparkSession
    existing = [int(n[2:]) for n in list_children(spark, table_dir) if n.startswith("v-") and n[2:].isdigit()]
    n = (max(existing) + 1) if existing else 1
    folder = f"{table_dir.rstrip('/')}/v-{n:06d}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = _versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/v-{versions[-1]:06d}")
