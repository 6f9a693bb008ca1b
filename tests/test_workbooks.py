"""Workbooks built by hand: sheet order, string forms, dates, gaps, errors and damaged files."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from segmint.plans.import_jobs import import_workbooks_job
from segmint.sources import workbooks

RELATION = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def workbook(sheets: dict[str, str], strings: str = "", settings: str = "", reverse: bool = False) -> bytes:
    """A workbook of the given sheet rows; `reverse` stores the sheets in another order than the workbook lists them."""
    parts = {name: f"sheet{len(sheets) - i if reverse else i + 1}.xml" for i, name in enumerate(sheets)}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("_rels/.rels", f'<Relationships><Relationship Id="a" Type="{RELATION}/officeDocument" Target="/xl/workbook.xml"/></Relationships>')
        listed = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="s{i}"/>' for i, name in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELATION}">{settings}<sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="s{i}" Type="{RELATION}/worksheet" Target="worksheets/{part}"/>' for i, part in enumerate(parts.values()))
        links += f'<Relationship Id="t" Type="{RELATION}/sharedStrings" Target="/xl/sharedStrings.xml"/><Relationship Id="u" Type="{RELATION}/styles" Target="styles.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')
        formats = '<numFmts><numFmt numFmtId="170" formatCode="0 &quot;days&quot;"/><numFmt numFmtId="171" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
        styles = "".join(f'<xf numFmtId="{i}"/>' for i in (0, 14, 170, 171))
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}">{formats}<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>{styles}</cellXfs></styleSheet>')
        for name, rows in sheets.items():
            z.writestr(f"xl/worksheets/{parts[name]}", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Education</t></is></c><c r="D1" t="s"><v>1</v></c><c r="AA1" t="inlineStr"><is><t>Income</t></is></c></row>'
STRINGS = "<si><t>ID</t></si><si><r><t>Dt_</t></r><r><rPr><b/></rPr><t>Customer</t></r><rPh><t>ignored</t></rPh></si><si><t> PhD é </t></si>"


@pytest.fixture(scope="module")
def decoded(spark):
    rows = (
        HEADER
        + '<row r="2"><c r="A2"><v>7</v></c><c r="B2"><v>1</v></c><c r="C2" t="s"><v>2</v></c><c r="D2" s="1"><v>43131</v></c><c r="AA2"><v>1.5E3</v></c></row>'
        + '<row r="5"><c r="A5" t="inlineStr"><is><t>8</t></is></c><c r="C5" t="inlineStr"><is><t></t></is></c><c r="D5" s="3"><v>43131.5</v></c><c r="AA5" t="e"><v>#N/A</v></c></row>'
        + '<row r="6"><c r="A6"/></row>'
        + '<row><c><v>9.0</v></c><c/><c t="str"><v>Basic</v></c><c s="2"><v>43131</v></c><c r="AA7" t="inlineStr"><is><t>much</t></is></c></row>'
    )
    other = '<row r="1"><c r="A1" t="inlineStr"><is><t>Note</t></is></c></row><row r="2"><c r="A2"><v>1</v></c></row>'
    good = workbook({"Kunden": rows, "März": other}, STRINGS, reverse=True)
    files = [
        ("first", None, good), ("named", "März", good), ("missing", "Archive", good), ("cut", None, good[:900]), ("text", None, b"ID;Income\n1;2"),
        ("null", None, None), ("half", None, workbook({"a": HEADER + "<row><c>"}, STRINGS)), ("empty", None, workbook({"a": ""})),
        ("1904", None, workbook({"a": HEADER + '<row r="2"><c r="D2" s="1"><v>0</v></c></row>'}, STRINGS, '<workbookPr date1904="1"/>')),
    ]
    table = workbooks.decode_workbooks(spark.createDataFrame(files, "file_name string, sheet_name string, content binary"))
    found = {}
    for row in table.collect():
        found.setdefault(row.file_name, []).append(row)
    return found


def test_cells_are_typed_and_found_by_name(decoded):
    rows = [(r.row_number, r.ID, r.Education, r.Dt_Customer, r.Income, r.Recency) for r in decoded["first"]]
    assert rows == [(2, 7, " PhD é ", "2018-01-31", 1500.0, None), (5, 8, "", "2018-01-31 12:00:00", None, None), (7, 9, "Basic", "43131", None, None)]
    assert decoded["1904"][0].Dt_Customer == "1904-01-01"


def test_a_named_sheet_is_read_instead_of_the_first(decoded):
    assert [(r.row_number, r.ID, r.problem) for r in decoded["named"]] == [(2, None, None)]


def test_unreadable_workbooks_state_their_problem_once(decoded):
    assert "empty" not in decoded
    for name in ("missing", "cut", "text", "null", "half"):
        (row,) = decoded[name]
        assert row.problem and row.row_number is None
    assert "Archive" in decoded["missing"][0].problem


def test_a_folder_of_workbooks(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook({"s": HEADER + '<row r="2"><c r="A2"><v>1</v></c></row>'}, STRINGS))
    (tmp_path / "notes.txt").write_text("not imported")
    assert [(r.file_name, r.ID) for r in workbooks.decode_workbooks(workbooks.workbook_files(spark, str(tmp_path))).collect()] == [("a.xlsx", 1)]


def test_the_job_imports_every_customer(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    customers = import_workbooks_job(spark, tables)
    files = spark.read.parquet(f"{tables}/customer_workbooks.parquet")
    counts = customers.agg(F.count("*").alias("rows"), F.count("ID").alias("ids"), F.count("Income").alias("incomes"), F.countDistinct("file_name").alias("files")).first()
    assert counts.files > 0.85 * files.count()
    assert counts.ids > 0.95 * counts.rows and counts.incomes > 0.9 * counts.rows
    dates = customers.select(F.col("Dt_Customer").try_cast("date").alias("d")).agg(F.avg(F.col("d").isNotNull().cast("int")), F.min("d"), F.max("d")).first()
    assert dates[0] > 0.85 and dates[1] >= dt.date(2013, 1, 1) and dates[2] < dt.date(2027, 1, 1)
