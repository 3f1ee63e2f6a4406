"""Folders of text files as a table of numbered lines.

Spark splits large files into blocks that different tasks read. A line's
number is its position in its block plus the lines of the file's earlier
blocks, so no file is read by one task and reruns give the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.session import materialize


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8", glob: str = "*") -> DataFrame:
    """(file_name, line_no, line) of the files in the folder `path` whose names match `glob`, lines numbered from 1.

    `encoding` is UTF-8 or a single-byte character set such as ISO-8859-1. A
    byte order mark at a file's start is dropped. Files are named without their folder.
    """
    if encoding.upper().replace("-", "").startswith(("UTF16", "UTF32")):
        raise ValueError(f"{encoding} text can't be split at line breaks; convert it to UTF-8 first")
    block = [F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block")]
    text = F.decode(F.col("value").cast("binary"), encoding) if encoding.upper() != "UTF-8" else F.col("value")
    # Rows of a block follow each other in one task, so their generated ids do too.
    read = materialize(spark.read.option("pathGlobFilter", glob).text(path).select(*block, F.monotonically_increasing_id().alias("at"), text.alias("line")))
    blocks = read.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    number = F.col("before") + F.col("at") - F.col("first") + 1
    line = F.when(number == 1, F.regexp_replace("line", "^﻿", "")).otherwise(F.col("line"))
    return read.join(blocks, ["file_name", "block"]).select("file_name", number.alias("line_no"), line.alias("line"))
