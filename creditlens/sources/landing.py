"""Stored monthly tables: landing, export and quarantine.

A table is a folder of versions, each with one directory per month
(``version=V/report_month=YYYY-MM-DD``).  A write always makes a new version
and never touches an older one, so results that still read a table stay
valid while its months are replaced.  A version counts once it holds the
committer's ``_SUCCESS`` marker: a job stopped at any point leaves nothing
that is read, and is simply rerun.  For each month, the newest version that
holds it is the stored one.  A version also holds a folder for each month that
it replaces by no rows.

A table may keep several runs of a job side by side, each as a table of its own
(``TABLE/run=R``).
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.columns import month_end
from creditlens.functions.lineage import shared_folder

# Timestamps keep their microseconds in exported text.
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def output_root(spark: SparkSession, base_dir: str) -> str:
    """Folder for tables derived from ``base_dir``, below the shared folder of ``spark.checkpoint.dir``.

    The source folder is part of the name, so stores built from different
    inputs never mix.
    """
    tag = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/creditlens/{tag}"


def table_dir(base_dir: str, name: str) -> str:
    """Folder of a source table: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``, in order."""
    fs, p = _fs(spark, path)
    found = [x for x in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(x.getPath().getName() for x in found if x.isDirectory() and x.getPath().getName().startswith(prefix))


def complete(spark: SparkSession, path: str) -> bool:
    """Whether the write to ``path`` was committed."""
    fs, p = _fs(spark, path + "/_SUCCESS")
    return bool(fs.exists(p))


def new_name(kind: str) -> str:
    """A folder name that sorts after all earlier ones of its kind."""
    return f"{kind}={time.time_ns():020d}-{uuid4().hex[:8]}"


def stored_months(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Path of each stored month, by its date."""
    versions = [f"{table_path}/{x}" for x in folders(spark, table_path, "version=")]
    return {x.partition("=")[2]: f"{v}/{x}" for v in versions if complete(spark, v) for x in folders(spark, v, "report_month=")}


def read_months(spark: SparkSession, months: dict[str, str], schema: T.StructType) -> DataFrame:
    """Rows of stored months (date -> path) with ``report_month`` as the last column."""
    whole = T.StructType([*[f for f in schema.fields if f.name != "report_month"], T.StructField("report_month", T.DateType())])
    if not months:
        return spark.createDataFrame([], whole)
    versions: dict[str, list[str]] = {}
    for path in months.values():
        versions.setdefault(path.rpartition("/")[0], []).append(path)
    out = None
    for version, paths in versions.items():
        part = spark.read.schema(whole).option("basePath", version).parquet(*paths)
        out = part if out is None else out.unionByName(part)
    return out


def write_months(rows: DataFrame, table_path: str, months: Iterable[str]) -> None:
    """Store ``months`` (dates as text) as a new version; a month without ``rows`` (``report_month``) becomes empty."""
    version = f"{table_path}/{new_name('version')}"
    for month in months:
        fs, path = _fs(rows.sparkSession, f"{version}/report_month={month}")
        fs.mkdirs(path)
    rows.write.mode("append").partitionBy("report_month").parquet(version)


def write_month(spark: SparkSession, base_dir: str, table: str, rows: DataFrame, month, replace: bool = False) -> DataFrame:
    """Store one month of a table unless it is already stored (or ``replace``); return the stored month."""
    path, day = f"{output_root(spark, base_dir)}/{table}", month_end(month).isoformat()
    if replace or day not in stored_months(spark, path):
        write_months(rows.withColumn("report_month", F.lit(month_end(month))), path, [day])
    held = stored_months(spark, path)
    return read_months(spark, {day: held[day]} if day in held else {}, rows.schema)


def csv_options() -> dict:
    """How months are exported: headed files, fields quoted where needed, nulls as empty fields, outer white space kept."""
    return {"header": True, "nullValue": "", "escape": '"', "timestampNTZFormat": CSV_TIMESTAMP,
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True}


def current_csv(spark: SparkSession, base_dir: str, name: str, month) -> str | None:
    """Folder of the month's latest complete export."""
    path, day = f"{output_root(spark, base_dir)}/{name}", f"report_month={month_end(month).isoformat()}"
    done = [f"{path}/{x}/{day}" for x in folders(spark, path, "version=") if complete(spark, f"{path}/{x}/{day}")]
    return done[-1] if done else None


def write_csv(spark: SparkSession, base_dir: str, name: str, rows: DataFrame, month) -> DataFrame:
    """Write one month of ``rows`` to a new version folder of headed CSV files and read it back with its types.

    ``current/report_month=M`` holds the path of the month's latest export, for users without Spark.
    """
    root, day = f"{output_root(spark, base_dir)}/{name}", f"report_month={month_end(month).isoformat()}"
    path, options = f"{root}/{new_name('version')}/{day}", csv_options()
    rows.write.options(**options, emptyValue='""').csv(path)
    fs, pointer = _fs(spark, f"{root}/current/{day}")
    out = fs.create(pointer, True)
    out.write(bytearray(path.encode()))
    out.close()
    return spark.read.schema(rows.schema).options(**options).csv(path)
