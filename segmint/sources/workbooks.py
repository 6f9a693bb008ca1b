"""Customer workbooks (.xlsx) to typed rows, decoded where Spark holds the files.

A workbook is a zip archive of XML parts: the list of sheets, a part for each sheet,
cell styles and shared strings. Sheets are read as streams, so a task holds the strings
of one workbook and a bounded number of rows, however long the sheet is.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.schema import CLEAN_COLUMNS, RAW_FIELD_TYPES

#: Columns of a customer sheet and their types.
CUSTOMER_TYPES = {"ID": "bigint", "Education": "string", "Marital_Status": "string"} | RAW_FIELD_TYPES
CUSTOMER_COLUMNS = {name: CUSTOMER_TYPES[name] for name in CLEAN_COLUMNS}

#: Built-in number formats that show a date, from the file format's standard.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: Rows handed to Spark together.
ROWS_AT_A_TIME = 5000

_NOT_SHOWN = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


class UnreadableWorkbook(Exception):
    """The file is no workbook, is damaged, or lacks the sheet asked for."""


def _name(element: ElementTree.Element) -> str:
    """Tag without its namespace."""
    return element.tag.rpartition("}")[2]


def _text(element: ElementTree.Element) -> str:
    """Text of a string item: its own or that of its formatted runs, without phonetic hints."""
    parts = []
    for child in element:
        if _name(child) == "t":
            parts.append(child.text or "")
        elif _name(child) == "r":
            parts += [run.text or "" for run in child if _name(run) == "t"]
    return "".join(parts)


def _finished(stream: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """The elements `tag` of a part one after the other, each forgotten before the next."""
    events = ElementTree.iterparse(stream, events=("start", "end"))
    parents = []
    for event, element in events:
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if _name(element) == tag:
            yield element
            if parents:
                parents[-1].remove(element)


class Workbook:
    """One opened workbook."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self.folder = "xl"
        for link in _finished(self.zip.open("_rels/.rels"), "Relationship"):
            if link.get("Type", "").endswith("/officeDocument"):
                self.main = link.get("Target").lstrip("/")
                self.folder = posixpath.dirname(self.main)
        links = self._links()
        self.sheets: dict[str, str] = {}
        self.start = dt.datetime(1899, 12, 30)
        for element in ElementTree.parse(self.zip.open(self.main)).iter():
            if _name(element) == "workbookPr" and element.get("date1904") in ("1", "true"):
                self.start = dt.datetime(1904, 1, 1)
            elif _name(element) == "sheet":
                link = next(value for key, value in element.items() if key.endswith("}id"))
                self.sheets[element.get("name")] = links[link][1]
        parts = dict(links.values())
        self.strings = [_text(item) for item in self._parts_of("si", parts.get("sharedStrings"))]
        self.date_styles = self._date_styles(parts.get("styles"))

    def _links(self) -> dict[str, tuple[str, str]]:
        """Link id to (kind, part)."""
        path = posixpath.join(self.folder, "_rels", posixpath.basename(self.main) + ".rels")
        return {
            link.get("Id"): (link.get("Type").rpartition("/")[2], posixpath.normpath(posixpath.join("/", self.folder, link.get("Target"))).lstrip("/"))
            for link in _finished(self.zip.open(path), "Relationship")
        }

    def _parts_of(self, tag: str, part: str | None) -> Iterator[ElementTree.Element]:
        return _finished(self.zip.open(part), tag) if part else iter(())

    def _date_styles(self, part: str | None) -> set[str]:
        """Cell styles that show a number as a date."""
        if not part:
            return set()
        dates, styles = set(DATE_FORMATS), set()
        for element in ElementTree.parse(self.zip.open(part)).iter():
            if _name(element) == "numFmt" and re.search("[ymdhs]", _NOT_SHOWN.sub("", element.get("formatCode", "")).lower()):
                dates.add(int(element.get("numFmtId")))
            elif _name(element) == "cellXfs":
                styles = {str(i) for i, style in enumerate(element) if int(style.get("numFmtId", 0)) in dates}
        return styles

    def _value(self, cell: ElementTree.Element) -> str | None:
        """A cell as text; dates in ISO form; errors and empty cells are null."""
        kind, value = cell.get("t", "n"), None
        for child in cell:
            if _name(child) == "is":
                return _text(child)
            if _name(child) == "v":
                value = child.text
        if value is None or kind == "e":
            return None
        if kind == "s":
            return self.strings[int(value)]
        if kind == "n" and cell.get("s") in self.date_styles:
            moment = self.start + dt.timedelta(seconds=round(float(value) * 86400))
            return str(moment if moment.time() != dt.time() else moment.date())
        return value

    def rows(self, sheet: str | None) -> Iterator[tuple[int, dict[int, str]]]:
        """(row number, {column: text}) of the named sheet, or of the first; rows without a value are skipped."""
        if sheet is not None and sheet not in self.sheets:
            raise UnreadableWorkbook(f"no sheet {sheet!r}")
        part = self.sheets[sheet] if sheet is not None else next(iter(self.sheets.values()))
        # Reading the part once before any row is passed on keeps half a damaged sheet out of the table.
        expat.ParserCreate().ParseFile(self.zip.open(part))
        number = 0
        for row in _finished(self.zip.open(part), "row"):
            number = int(row.get("r", number + 1))
            values, at = {}, -1
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                at = column_number(letters) if letters else at + 1
                value = self._value(cell)
                if value is not None:
                    values[at] = value
            if values:
                yield number, values


def column_number(letters: str) -> int:
    """A is 0, Z is 25, AA is 26."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number - 1


def customer_rows(content: bytes | None, sheet: str | None, columns: list[str]) -> Iterator[tuple]:
    """(row number, problem, a text for each of `columns`) of a workbook; just a problem if it can't be read.

    The first row with values names the columns; of equal names the first counts.
    """
    places = None
    try:
        for number, values in Workbook(content or b"").rows(sheet):
            if places is None:
                names = {name.strip(): at for at, name in sorted(values.items(), reverse=True)}
                places = [names.get(column) for column in columns]
            else:
                yield number, None, *(values.get(at) for at in places)
    except UnreadableWorkbook as problem:
        yield None, str(problem), *([None] * len(columns))
    except (zipfile.BadZipFile, zlib.error, expat.ExpatError, ElementTree.ParseError, EOFError, LookupError, ValueError, TypeError, AttributeError, StopIteration, OverflowError) as problem:
        yield None, f"not a readable workbook ({type(problem).__name__})", *([None] * len(columns))


def _typed(name: str, kind: str) -> Column:
    """Text to a column's type; numbers may have been stored as text or with decimals."""
    text = F.col(name)
    if kind == "string":
        return text
    value = text.try_cast(kind)
    if kind != "double":
        whole = text.try_cast("double")
        value = F.coalesce(value, F.when(whole == F.floor(whole), whole.try_cast(kind)))
    return value.alias(name)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, sheet_name, content) of the .xlsx files of a folder; the first sheet of each is meant."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.lit(None).cast("string").alias("sheet_name"), "content")


def decode_workbooks(files: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Rows of the workbooks in `files` (file_name, sheet_name, content) as one typed table.

    `sheet_name` says which sheet to read, null the workbook's first. The columns are
    file_name, sheet_name, row_number, problem and those of `types`, by default a
    customer's. Columns are found by the header's names in any order; a missing one is
    null and others are left out. Error cells, and text where a number belongs, are null;
    empty text stays. A workbook that can't be read, or lacks the sheet, has one row that
    only states the `problem`.
    """
    types = types or CUSTOMER_COLUMNS
    names = ["file_name", "sheet_name", "row_number", "problem", *types]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            columns = list(zip(*held))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "row_number" else pa.string()) for n, c in zip(names, columns)], names)

        held = []
        for batch in batches:
            for file_name, sheet, content in zip(*batch.columns):
                for row in customer_rows(content.as_py(), sheet.as_py(), list(types)):
                    held.append((file_name.as_py(), sheet.as_py(), *row))
                    if len(held) == ROWS_AT_A_TIME:
                        yield passed_on()
                        held.clear()
        if held:
            yield passed_on()

    texts = ", ".join(f"`{name}` string" for name in types)
    rows = files.select("file_name", "sheet_name", "content").mapInArrow(decode, f"file_name string, sheet_name string, row_number long, problem string, {texts}")
    return rows.select("file_name", "sheet_name", "row_number", "problem", *[_typed(name, kind) for name, kind in types.items()])
