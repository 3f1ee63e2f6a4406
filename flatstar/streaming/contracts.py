"""Streaming over export cell rows: first-version tracking, monthly value, late rows, ingest.

The source is a folder of Parquet files with the cell-table schema, arriving
over time; each trigger reads up to `files_per_trigger` new files. State is
kept by Structured Streaming in its checkpoint, and outputs go through
idempotent batch sinks, so a restart from the checkpoint neither loses nor
double-counts rows.

Each contract's first version is the state of a streaming aggregation, so no
row leaves the JVM. A row carries the time of the micro-batch that read it; a
contract is put out only in the batch that its first version came with. The
state has a row for every contract ever seen, so it lies in RocksDB on the
executors' disks and not in their memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions import as_null, code_of
from flatstar.operators import first_per_key
from flatstar.plans.stage import typed
from flatstar.streaming.sink import BatchSink

MONEY = "decimal(28,2)"

VALUE_SCHEMA = "idcontrato string, row_seq long, replaces boolean, month date, price decimal(18,2)"
TOTAL_SCHEMA = f"month date, contracts long, priced long, value {MONEY}, updated boolean"


def read_arrivals(spark: SparkSession, source_dir: str, schema, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def first_versions_seen(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Contracts whose first version came with this micro-batch: idcontrato, row_seq, replaces and `columns`.

    The first version is the row with the lowest row_seq. `replaces` marks
    contracts that an earlier batch had put out with a higher one.
    """
    now = F.current_timestamp()  # the same in all of a micro-batch, also when that is run again
    cells = rows.select(as_null("idcontrato").alias("idcontrato"), "row_seq", F.struct(now.alias("seen"), *(c.alias(name) for name, c in columns.items())).alias("row"))
    state = cells.filter("idcontrato is not null").groupBy("idcontrato").agg(
        F.min("row_seq").alias("row_seq"), F.min_by("row", "row_seq").alias("row"), F.min("row.seen").alias("since")
    )
    return state.filter(F.col("row.seen") == now).select("idcontrato", "row_seq", (F.col("since") != now).alias("replaces"), "row.*").drop("seen")


_STATE = "spark.sql.streaming.stateStore."
_STATE_ON_DISK = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}rocksdb.boundedMemoryUsage": "true",  # one limit for all partitions of an executor
    f"{_STATE}rocksdb.trackTotalNumberOfRows": "false",  # counting would look up each row once more
}


def _run_with_state(updates: DataFrame, checkpoint: str, each: Callable[[DataFrame, int], None]) -> None:
    """Give `each` the updates of every micro-batch until all files are read, with the state on disk.

    A query takes these settings from the session when it starts. A checkpoint
    begun with another kind of state store goes on with that one.
    """
    conf = updates.sparkSession.conf
    before = {name: conf.get(name, None) for name in _STATE_ON_DISK}
    for name, value in _STATE_ON_DISK.items():
        conf.set(name, value)
    try:
        query = updates.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()


def _totals(sink: BatchSink, batch_id: int) -> DataFrame:
    """Monthly totals after a batch: those before it, and what its contracts add or replace."""
    fresh = sink.read_latest("firsts", VALUE_SCHEMA, before=batch_id + 1).withColumn("n", F.lit(1))
    changes = fresh
    replaced = fresh.filter("replaces").select("idcontrato")
    if not replaced.isEmpty():  # only then are earlier outputs read again
        earlier = sink.read("firsts", VALUE_SCHEMA, upto=batch_id - 1).join(replaced, "idcontrato", "left_semi")
        changes = fresh.unionByName(first_per_key(earlier, ["idcontrato"], ["row_seq"]).withColumn("n", F.lit(-1)))
    changes = changes.filter("month is not null").select(
        "month", F.col("n").cast("long").alias("contracts"), F.when(F.col("price").isNotNull(), F.col("n")).otherwise(0).cast("long").alias("priced"),
        (F.coalesce("price", F.lit(0)) * F.col("n")).cast(MONEY).alias("value"), F.lit(True).alias("updated"),
    )
    before = sink.read_latest("totals", TOTAL_SCHEMA, before=batch_id).withColumn("updated", F.lit(False))
    return before.unionByName(changes).groupBy("month").agg(
        F.sum("contracts").alias("contracts"), F.sum("priced").alias("priced"), F.sum("value").cast(MONEY).alias("value"), F.max("updated").alias("updated")
    )


def monthly_value(totals: DataFrame) -> DataFrame:
    """Months that have contracts, with their number and value (NULL if none has a price)."""
    value = F.when(F.col("priced") > 0, F.col("value"))
    return totals.filter("contracts > 0").select("month", "contracts", value.alias("total_value"))


def run_monthly_value(
    spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Keep monthly contract value up to date as files arrive; returns the final month rows.

    After each batch the totals of all months are written; `updated` marks the
    months that the batch changed.
    """
    sink = BatchSink(spark, out_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, "firsts", batch_id)
        sink.write(_totals(sink, batch_id), "totals", batch_id)

    columns = {"month": F.trunc(typed("dataPublicacao"), "month"), "price": typed("precoContratual")}
    _run_with_state(first_versions_seen(read_arrivals(spark, source_dir, schema, files_per_trigger), columns), checkpoint, each)
    last = max(sink.committed("totals"), default=-1)
    return monthly_value(sink.read_latest("totals", TOTAL_SCHEMA, before=last + 1))


LATE_COUNTS = "month date, rows long, late_rows long"
LATE_PAIRS = "month date, idcontrato string"


def late_rows(rows: DataFrame) -> DataFrame:
    """Each row's publication month and whether it came in a file of a later month (2024)."""
    file_month = F.regexp_extract("source_file", r"adjudicacoes_(\d{4})-(\d{2})_", 2).cast("int")
    pub = typed("dataPublicacao")
    dated = rows.select(F.trunc(pub, "month").alias("month"), pub.alias("_d"), file_month.alias("_fm"), "idcontrato")
    dated = dated.filter(F.col("_d").isNotNull())
    late = (F.year("_d") == 2024) & (F.col("_fm") > F.month("_d")) | (F.year("_d") < 2024)
    return dated.select("month", "idcontrato", late.alias("late"))


def late_from_outputs(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    totals = counts.groupBy("month").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )
    contracts = pairs.groupBy("month").agg(F.count_distinct("idcontrato").alias("late_contracts"))
    return totals.join(contracts, "month", "left").select(
        "month", "rows", "late_rows", F.coalesce("late_contracts", F.lit(0)).cast("bigint").alias("late_contracts")
    )


def run_late_arrivals(
    spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Per publication month: rows, rows that arrived in a later month's file, and their contracts."""
    sink = BatchSink(spark, out_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("month").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows")
        )
        sink.write(counts, "counts", batch_id)
        sink.write(batch.filter("late").select("month", "idcontrato").distinct(), "late_pairs", batch_id)

    query = (
        late_rows(read_arrivals(spark, source_dir, schema, files_per_trigger))
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return late_from_outputs(sink.read("counts", LATE_COUNTS), sink.read("late_pairs", LATE_PAIRS))


INGEST_SCHEMA = (
    "idcontrato string, row_seq long, source_file string, ingested_at timestamp, buyer_code string, "
    "cpv_code string, dataPublicacao date, precoContratual decimal(18,2)"
)


def run_star_ingest(
    spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Append each contract's first version to a contract table as rows arrive.

    With arrivals in file order each contract is appended once. Should an
    earlier row of a contract arrive after a later one, its row is appended
    too and the reader keeps the lowest row_seq, so the table never depends
    on arrival order.
    """
    sink = BatchSink(spark, out_dir)
    columns = {
        "source_file": F.col("source_file"),
        "ingested_at": F.col("ingested_at"),
        "buyer_code": code_of(as_null("adjudicante")),
        "cpv_code": code_of(as_null("cpv")),
        "dataPublicacao": typed("dataPublicacao"),
        "precoContratual": typed("precoContratual"),
    }
    firsts = first_versions_seen(read_arrivals(spark, source_dir, schema, files_per_trigger), columns)
    _run_with_state(firsts, checkpoint, lambda batch, batch_id: sink.write(batch, "contracts", batch_id))
    return ingested_contracts(sink)


def ingested_contracts(sink: BatchSink) -> DataFrame:
    """One row per contract; rows are only compared if some batch replaced a contract of an earlier one."""
    written = sink.read("contracts", f"{INGEST_SCHEMA}, replaces boolean")
    rows = written.drop("replaces")
    if written.filter(~F.col("replaces").eqNullSafe(False)).isEmpty():
        return rows
    return first_per_key(rows, ["idcontrato"], ["row_seq"])
