"""Streaming parse of a text export arriving as lines, with open records carried over.

Lines arrive in line order. Each micro-batch joins the lines carried from the
previous batch (the unfinished last record of a file, whose quoted field has
not closed yet) with its own lines, splits them into records with the batch
reader's boundary rule, parses the records that closed, and carries the
still-open ones forward. Accepted and rejected records go to separate,
idempotent batch outputs. At the end of the input an open record is parsed
as the batch reader would parse it, so the final result equals the batch
reader's for any batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.sources.text_export import accepted, assemble_records, assign_records, parse_fields, rejected
from flatstar.streaming.sink import BatchSink
from flatstar.schema import SOURCE_FIELDS

LINE_SCHEMA = "file_name string, line_no long, line string"
ACCEPTED_SCHEMA = "file_name string, line_no long, " + ", ".join(f"{c} string" for c in SOURCE_FIELDS)
REJECTED_SCHEMA = "file_name string, line_no long, field_count int, reason string, record string"


def _parsed(lines: DataFrame) -> DataFrame:
    """Records of lines that start at record boundaries; `closed` ones are parsed, the text of open ones is left out."""
    records = assemble_records(assign_records(lines))
    return parse_fields(records.withColumn("record", F.when(F.col("closed"), F.col("record"))))


def run_lines_parse(
    spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Parse arriving lines; returns the final (accepted, rejected) record tables."""
    sink = BatchSink(spark, out_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        carried = sink.read_latest("carry", LINE_SCHEMA, before=batch_id)
        lines = batch.select("file_name", "line_no", "line").unionByName(carried)
        parsed = _parsed(lines).cache()
        body = parsed.filter(F.col("closed") & (F.col("line_no") > 1) & (F.col("record") != ""))
        sink.write(accepted(body), "accepted", batch_id)
        sink.write(rejected(body), "rejected", batch_id)
        # An open record is the last of its file, so all lines from its first one on belong to it.
        still_open = parsed.filter(~F.col("closed")).select("file_name", F.col("line_no").alias("since"))
        carry = lines.join(F.broadcast(still_open), "file_name").filter(F.col("line_no") >= F.col("since"))
        sink.write(carry.drop("since"), "carry", batch_id)
        parsed.unpersist()

    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return final_records(sink)


def final_records(sink: BatchSink) -> tuple[DataFrame, DataFrame]:
    """All committed records, plus the records still open at the end of the input."""
    ids = list(sink.committed("carry"))
    last = max(ids) + 1 if ids else 0
    tail = parse_fields(
        assemble_records(assign_records(sink.read_latest("carry", LINE_SCHEMA, before=last)))
        .drop("closed")
        .filter((F.col("line_no") > 1) & (F.col("record") != ""))
    )
    good = sink.read("accepted", ACCEPTED_SCHEMA).unionByName(accepted(tail))
    bad = sink.read("rejected", REJECTED_SCHEMA).unionByName(rejected(tail))
    return good, bad
