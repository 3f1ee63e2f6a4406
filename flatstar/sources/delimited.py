"""Delimited-text sinks and sources, and publishing a set of tables together.

CSV options follow the exchange format of the star: UTF-8, a header row,
';' between fields, '"' quoting with doubled inner quotes where a value holds
';', '"' or a line break, and NULL and '' both written as an empty field.
Spark writes a folder of part files per table, in parallel.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}

MARKERS = "_published"


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    fs.create(hpath, False).close()


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out_dir: str,
    fmt: str = "csv",
    run_id: str | None = None,
) -> dict[str, str]:
    """Write every table to `<out_dir>/<run_id>/<table>`, then publish the run.

    Tables go to a fresh run folder, never over earlier output. Only after all
    writes succeed is an empty marker `<out_dir>/_published/<run_id>` created;
    readers take the newest marked run, so a failed or stopped run leaves the
    last good set in place and a half-written set is never visible.
    """
    run_id = run_id or new_run_id()
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{run_id}/{name}"
        if fmt == "csv":
            write_delimited(df, path)
        else:
            df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    _touch(spark, f"{out_dir.rstrip('/')}/{MARKERS}/{run_id}")
    return paths


def written(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Publish `tables` as Parquet under `out_dir` and read them back."""
    return {name: spark.read.parquet(path) for name, path in publish_tables(spark, tables, out_dir, "parquet").items()}


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The newest published run id under `out_dir`, or None."""
    fs, hpath, jvm = _fs(spark, f"{out_dir.rstrip('/')}/{MARKERS}")
    if not fs.exists(hpath):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath))
    return names[-1] if names else None


def published_path(spark: SparkSession, out_dir: str, table: str) -> str | None:
    run = latest_run(spark, out_dir)
    return None if run is None else f"{out_dir.rstrip('/')}/{run}/{table}"
