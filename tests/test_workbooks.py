"""Workbook ingest on workbooks the test writes itself, and on the uploaded workbooks."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopsight.schema import WORKBOOK_FILE
from shopsight.sources import workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    return chr(ord("A") + i)


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def make_workbook(sheets: dict[str, list[list]]) -> bytes:
    """A minimal .xlsx with inline strings; rows are lists of cell values (None = empty)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = list(sheets)
        book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {REL}><sheets>{book}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(names))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, n in enumerate(names):
            rows = []
            for r, values in enumerate(sheets[n], start=1):
                cells = "".join(_cell(f"{_col(c)}{r}", v) for c, v in enumerate(values))
                rows.append(f'<row r="{r}">{cells}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{''.join(rows)}</sheetData></worksheet>")
    return buf.getvalue()


HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


@pytest.fixture(scope="module")
def made_up_files(spark):
    # Invented workbooks: number and text codes, a serial date and a text date,
    # a swapped column order with an extra column, a blank row, and a file cut
    # short so it cannot be opened.
    first = make_workbook(
        {
            "Year 2022-2023": [
                HEADER,
                [2000000001, 55205, "MUG, RED", 6, 44896.5729166667, 4.11, 22655.0, "Germany"],
                ["C2000000002", "12034a", ' "BIG" LAMP ', -1, "2023-01-02 08:00:00", 2.255, 22655.0, "germany "],
                [None, None, None, None, None, None, None, None],
                [2000000003, "SHIP", None, 1, 44927.0, 0, None, None],
            ],
            "Year 2023-2024": [
                ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Customer ID", "Price", "Country", "Notes"],
                [2000000010, 10002, "CANDLE", 12, 45261.25, 13057.0, 1.5, "France", "late"],
            ],
            "Other": [HEADER, [1, 2, 3, 4, 5, 6, 7, 8]],
        }
    )
    broken = first[: len(first) // 3]
    rows = [
        ("in/a.xlsx", dt.datetime(2024, 12, 10, 3, 0), first),
        ("in/b_partial.xlsx", dt.datetime(2024, 12, 10, 2, 0), broken),
    ]
    return spark.createDataFrame(rows, WORKBOOK_FILE)


def test_made_up_workbook_rows(spark, made_up_files, scratch_dir):
    lines = workbooks.ingest(made_up_files, scratch_dir)
    got = {(r["sheet"], r["row_number"]): r.asDict() for r in lines.collect()}
    assert set(got) == {("Year 2022-2023", 2), ("Year 2022-2023", 3), ("Year 2022-2023", 5), ("Year 2023-2024", 2)}
    a = got[("Year 2022-2023", 2)]
    assert a["invoice"] == "2000000001" and a["stock_code"] == "55205"
    assert a["description"] == "MUG, RED" and a["customer_id"] == 22655
    assert a["invoice_ts"] == dt.datetime(2022, 12, 1, 13, 45)
    assert a["price"] == Decimal("4.1100")
    b = got[("Year 2022-2023", 3)]
    assert b["invoice"] == "C2000000002" and b["stock_code"] == "12034a"
    assert b["description"] == ' "BIG" LAMP ' and b["country"] == "germany "
    assert b["invoice_ts"] == dt.datetime(2023, 1, 2, 8, 0) and b["price"] == Decimal("2.2550")
    c = got[("Year 2022-2023", 5)]
    assert c["customer_id"] is None and c["description"] is None and c["price"] == Decimal("0.0000")
    d = got[("Year 2023-2024", 2)]
    assert (d["customer_id"], d["price"], d["country"]) == (13057, Decimal("1.5000"), "France")
    assert d["invoice_ts"] == dt.datetime(2023, 12, 1, 6, 0)
    bad = spark.read.parquet(f"{scratch_dir}/workbook_quarantine").collect()
    assert [r["file_name"] for r in bad] == ["in/b_partial.xlsx"]


def test_incremental_runs_take_each_file_once(spark, made_up_files, scratch_dir):
    one = made_up_files.where(F.col("file_name") == "in/a.xlsx")
    # A run that wrote its lines but stopped before recording its files.
    parsed = workbooks.parse_files(one)
    workbooks.lines_of(parsed).write.parquet(f"{scratch_dir}/lines/run=stopped")
    assert workbooks.stored_lines(spark, scratch_dir).count() == 0
    first = workbooks.ingest_new(one, scratch_dir).count()
    assert first == 4
    again = workbooks.ingest_new(made_up_files, scratch_dir).count()
    assert again == 4
    assert workbooks.ingest_new(made_up_files, scratch_dir).count() == 4
    assert workbooks.stored_quarantine(spark, scratch_dir).count() == 1


def test_uploaded_workbooks(spark):
    lines = workbooks.ingest_workbooks(spark, data_dir("sf0.01"))
    assert lines.count() > 0
    assert lines.where(F.col("invoice").isNull() | F.col("invoice_ts").isNull() | F.col("price").isNull()).count() == 0
    assert lines.where(F.col("invoice").contains(".") | F.col("stock_code").contains(".0")).count() == 0
    keys = lines.groupBy("file_name", "sheet", "row_number").count().where("count > 1").count()
    assert keys == 0
    sheets = {r[0] for r in lines.select("sheet").distinct().collect()}
    assert sheets == {"Year 2022-2023", "Year 2023-2024"}
    late = lines.where(F.col("sheet") == "Year 2023-2024").agg(F.min("invoice_ts")).first()[0]
    assert late >= dt.datetime(2023, 12, 1)
