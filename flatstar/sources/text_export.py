"""Reader for tab-separated text exports stored one physical line per row.

The input is a table of lines (file_name, line_no, line). A field that begins
with '"' is quoted: '""' inside stands for '"', and tabs and newlines inside
are data, so one record can span several lines. The reader works in three
distributed steps:

1. Record boundaries. Each line is read both ways: beginning outside quotes
   and beginning inside a quoted field. What holds is found by chaining the
   lines of a chunk of CHUNK_LINES lines, and then the chunks of a file, so no
   file is ever processed by a single task and no group exceeds a chunk.
2. Record assembly. Lines are grouped by (file, first line of their record)
   and joined with newlines; a group is one record, a handful of lines.
3. Field parsing with JVM-side regular expressions: split at tabs outside
   quotes, unquote, and flag quoted fields that never close or whose closing
   quote is followed by anything other than a tab or the end of the record.

A '"' inside a field that does not begin with one is plain text, and so is
whatever follows a closing quote up to the next tab.

A record is accepted when it has exactly the expected number of fields and no
malformed quoted field; every other non-blank record is returned as a
rejection with its reason, so no line vanishes uncounted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions import as_null
from flatstar.schema import SOURCE_FIELDS

CHUNK_LINES = 1 << 13

# Possessive groups, so that long fields neither backtrack nor fill the stack.
_QUOTED = r'"(?:[^"]++|"")*+'  # without the closing quote
_WELL_QUOTED = _QUOTED + r'"\z'
_CLOSED = rf'(?:{_QUOTED}"[^\t]*+|(?!")[^\t]*+)'  # a field that ends at the next tab
_FIELD = rf'({_CLOSED}(?=\t)|{_QUOTED}\z)\t?+'
_ENDS_QUOTED = rf'^(?:{_CLOSED}\t)*+{_QUOTED}\z'


def _quoted_before(df: DataFrame, parts: list[str], order: str) -> DataFrame:
    """Add `if_out` and `if_in`: whether a row begins inside quotes, if its part began outside or inside.

    `opens` and `stays` say whether a row ends inside quotes when it begins
    outside or inside. Rows where both agree fix the state; rows where only
    `opens` holds swap it.
    """
    before = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.coalesce(F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(before), F.lit(0))
    df = df.withColumn("_swaps", swaps)
    fixed = F.when(F.col("opens") == F.col("stays"), F.col("opens").cast("int") + F.col("_swaps"))
    df = df.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before))
    state = lambda first: (F.coalesce("_fixed", F.lit(first)) + F.col("_swaps")) % 2 == 1
    return df.withColumns({"if_out": state(0), "if_in": state(1)}).drop("_swaps", "_fixed")


def _quoted_after(quoted: Column) -> Column:
    return F.when(quoted, F.col("stays")).otherwise(F.col("opens"))


def assign_records(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add `record_line`, the line_no of the first line of each line's record, and `closes_record`.

    Assumes each file's lines begin at a record boundary.
    """
    chunk = [file_col, "_chunk"]
    plain = F.instr("line", '"') == 0
    read = lines.withColumns({
        "_chunk": F.floor(F.col("line_no") / CHUNK_LINES),
        "opens": ~plain & F.col("line").rlike(_ENDS_QUOTED),
        "stays": plain | F.concat(F.lit('"'), "line").rlike(_ENDS_QUOTED),
    })
    read = _quoted_before(read, chunk, "line_no")
    so_far = Window.partitionBy(*chunk).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    starts = {f"start_{x}": F.max(F.when(~F.col(f"if_{x}"), F.col("line_no"))).over(so_far) for x in ("out", "in")}
    read = read.withColumns(starts)
    chunks = read.groupBy(*chunk).agg(
        F.max_by(_quoted_after(F.col("if_out")), "line_no").alias("opens"),
        F.max_by(_quoted_after(F.col("if_in")), "line_no").alias("stays"),
        F.max("start_out").alias("start_out"),
        F.max("start_in").alias("start_in"),
    )
    earlier = Window.partitionBy(file_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("if_out"), F.col("start_in")).otherwise(F.col("start_out"))
    chunks = _quoted_before(chunks, [file_col], "_chunk").select(
        *chunk, F.col("if_out").alias("_quoted"), F.max(start).over(earlier).alias("_carried")
    )
    quoted = F.when(F.col("_quoted"), F.col("if_in")).otherwise(F.col("if_out"))
    own = F.when(F.col("_quoted"), F.col("start_in")).otherwise(F.col("start_out"))
    return read.join(chunks, chunk).select(
        *lines.columns, F.coalesce(own, "_carried").alias("record_line"), (~_quoted_after(quoted)).alias("closes_record")
    )


def assemble_records(assigned: DataFrame, file_col: str = "file_name") -> DataFrame:
    """One row per record: file, first line, text (lines joined by '\\n') and whether it closed.

    A line that starts and closes its own record is a record by itself and is
    not moved; only the lines of multi-line records are grouped.
    """
    single = (F.col("record_line") == F.col("line_no")) & F.col("closes_record")
    alone = assigned.filter(single).select(
        file_col, "line_no", F.col("line").alias("record"), F.col("closes_record").alias("closed")
    )
    spanning = assigned.filter(~single).groupBy(file_col, "record_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line", "closes_record"))).alias("_parts")
    )
    joined = spanning.select(
        file_col,
        F.col("record_line").alias("line_no"),
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("record"),
        F.element_at("_parts", -1)["closes_record"].alias("closed"),
    )
    return alone.unionByName(joined)


def parse_fields(records: DataFrame, width: int = len(SOURCE_FIELDS)) -> DataFrame:
    """Split each record into fields and classify it.

    Adds `fields` (unquoted text), `field_count`, `bad_quote` and `reason`
    (NULL when accepted, else 'bad_quote', 'short' or 'long').
    """
    # Records without a quote split on every tab; the others are read field by
    # field, each up to its tab.
    raw = F.when(F.instr(F.col("record"), '"') == 0, F.split(F.col("record"), "\t", -1)).otherwise(
        F.regexp_extract_all(F.concat("record", F.lit("\t")), F.lit(_FIELD), F.lit(1))
    )
    parsed = records.withColumn("_raw", raw)
    bad = F.exists("_raw", lambda f: f.startswith('"') & ~f.rlike("^" + _WELL_QUOTED))
    unquote = F.transform(
        "_raw",
        lambda f: F.when(
            f.startswith('"') & f.rlike("^" + _WELL_QUOTED),
            F.regexp_replace(F.substring(f, 2, F.greatest(F.length(f) - 2, F.lit(0))), '""', '"'),
        ).otherwise(f),
    )
    count = F.size("_raw")
    reason = (
        F.when(bad, F.lit("bad_quote"))
        .when(count < width, F.lit("short"))
        .when(count > width, F.lit("long"))
    )
    return parsed.select(
        *records.columns,
        unquote.alias("fields"),
        count.cast("int").alias("field_count"),
        bad.alias("bad_quote"),
        reason.alias("reason"),
    ).drop("_raw")


def read_records(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """All non-blank, non-header records of a line table, parsed and classified."""
    records = assemble_records(assign_records(lines))
    body = records.filter((F.col("line_no") > header_lines) & (F.col("record") != ""))
    return parse_fields(body)


def accepted(records: DataFrame, field_names: list[str] = SOURCE_FIELDS) -> DataFrame:
    """Accepted records as columns, missing-value tokens as NULL, other text untrimmed."""
    ok = records.filter(F.col("reason").isNull())
    return ok.select(
        "file_name",
        "line_no",
        *[as_null(F.col("fields")[i]).alias(name) for i, name in enumerate(field_names)],
    )


def rejected(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "field_count", "reason", "record")
