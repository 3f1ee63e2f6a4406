"""Reader for spreadsheet workbooks (Office Open XML, .xlsx) without an Excel library.

Workbooks are read with Spark's binaryFile source, one file per row, and
decoded inside the tasks, so many workbooks are read in parallel. Only the
first sheet is read; row 1 is the header. A workbook is a zip archive and
cannot be split, so one task decodes it, but row by row: a sheet is never held
in memory as a whole.

Every cell comes back as text. Numbers have no exponent and no rounding noise,
dates are yyyy-MM-dd, with HH:mm:ss after them if the cell has a time. A sheet
may leave out cells, and the positions of rows and cells; a missing cell is NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

#: Built-in number formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)}
#: Parts of a format code that stand for themselves: quoted and escaped text, colours and conditions.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')

#: Rows that are handed to Spark at once.
_BATCH = 4096


def _column(position: str) -> int:
    n = 0
    for letter in re.match(r"[A-Z]+", position).group(0):
        n = n * 26 + ord(letter) - 64
    return n - 1


def _text(node) -> str:
    """Text of a string item, whole or in formatted runs; readings of characters are left out."""
    runs = [node, *node.findall(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))


def number_text(value: str) -> str:
    """A stored number as plain digits, in the shortest form that means the same."""
    text = f"{Decimal(repr(float(value))):f}"
    return text.removesuffix(".0")


def date_text(value: str, since_1904: bool = False) -> str:
    """A date cell's number of days as text. The format counts a 29 February 1900, which never was."""
    days = float(value)
    start = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30 if days >= 60 else 31)
    try:
        moment = start + dt.timedelta(seconds=round(days * 86_400))
    except OverflowError:  # no date that a calendar has
        return number_text(value)
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(sep=" ")


class Workbook:
    """The first sheet of a workbook and what is needed to read its cells."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self.names = set(self.zip.namelist())
        book = self._parsed("xl/workbook.xml")
        settings = book.find(f"{_MAIN}workbookPr")
        self.since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        first = book.find(f"{_MAIN}sheets/{_MAIN}sheet").get(_RELATION_ID)
        target = next(r.get("Target") for r in self._parsed("xl/_rels/workbook.xml.rels") if r.get("Id") == first)
        self.sheet = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        self.strings = [_text(item) for item in self._parsed("xl/sharedStrings.xml") if item.tag == f"{_MAIN}si"]
        self.dates = self._date_styles()

    def _parsed(self, name: str):
        return ET.fromstring(self.zip.read(name)) if name in self.names else ET.Element("none")

    def _date_styles(self) -> set[int]:
        """Numbers of the cell styles that show dates."""
        styles = self._parsed("xl/styles.xml")
        formats = {int(f.get("numFmtId")): _LITERAL.sub("", f.get("formatCode")) for f in styles.iter(f"{_MAIN}numFmt")}
        shown = _DATE_FORMATS | {i for i, code in formats.items() if re.search("[ymdhs]", code, re.I)}
        return {i for i, style in enumerate(styles.iterfind(f"{_MAIN}cellXfs/{_MAIN}xf")) if int(style.get("numFmtId", 0)) in shown}

    def _value(self, cell) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            return _text(cell.find(f"{_MAIN}is"))
        value = cell.findtext(f"{_MAIN}v")
        if kind == "s" and value:
            return self.strings[int(value)]
        if kind == "n" and value:
            return date_text(value, self.since_1904) if int(cell.get("s", 0)) in self.dates else number_text(value)
        if kind == "d" and value:  # a date written out; a time of midnight says nothing
            return re.sub(r"T00:00(:00(\.0+)?)?Z?$", "", value).replace("T", " ")
        return value

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Number and cells by column of each row."""
        number, parent = 0, None
        with self.zip.open(self.sheet) as sheet:
            for event, node in ET.iterparse(sheet, events=("start", "end")):
                if node.tag == f"{_MAIN}sheetData":
                    parent = node
                if event != "end" or node.tag != f"{_MAIN}row":
                    continue
                number = int(node.get("r", number + 1))
                cells, column = {}, -1
                for cell in node.iterfind(f"{_MAIN}c"):
                    position = cell.get("r")
                    column = _column(position) if position else column + 1
                    value = self._value(cell)
                    if value is not None:
                        cells[column] = value
                yield number, cells
                parent.clear()


def _records(path: str, content: bytes, fields: list[str]) -> Iterator[tuple]:
    header: dict[str, int] | None = None
    for number, cells in Workbook(content).rows():
        if header is None:
            header = {name: column for column, name in reversed(cells.items())}
        else:
            yield (path, number, *(cells.get(header.get(f, -1)) for f in fields))


def read_workbooks(spark: SparkSession, path: str, fields: list[str], glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under `path`, columns named by `fields`.

    Header cells name the columns; a field missing from a workbook's header is
    NULL. Adds `workbook` (file path) and `row_no` (1-based sheet row).
    """
    columns = ["workbook", "row_no", *fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for file_path, content in zip(files["path"], files["content"]):
                rows = []
                for record in _records(file_path, bytes(content), fields):
                    rows.append(record)
                    if len(rows) == _BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select("path", "content").mapInPandas(decode, "workbook string, row_no long, " + ", ".join(f"`{f}` string" for f in fields))
