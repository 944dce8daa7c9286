"""Reading the cells of .xlsx workbooks inside Spark tasks.

Self-contained (standard library and pandas only), so Spark ships these
functions to the Python workers by value.
"""

from __future__ import annotations

import datetime as dt
import io
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa

SHEETS = ("Year 2022-2023", "Year 2023-2024")
HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EPOCH = dt.datetime(1899, 12, 30)
_CENT4 = Decimal("0.0001")

COLUMNS = [
    "file_name",
    "sheet",
    "row_number",
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "error",
]


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_NS}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in ET.iterparse(f):
            if el.tag == f"{_NS}si":
                out.append(_text(el))
                el.clear()
    return out


def _sheet_paths(z: zipfile.ZipFile) -> dict[str, str]:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    paths = {}
    for sheet in book.iter(f"{_NS}sheet"):
        target = targets.get(sheet.get(f"{_REL_NS}id"), "")
        target = target.lstrip("/")
        paths[sheet.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
    return paths


def _column(ref: str) -> str:
    return "".join(ch for ch in ref if ch.isalpha())


def _cells(row, strings: list[str]) -> dict[str, tuple[str, str]]:
    """Column letter -> (kind, raw text) for the non-empty cells of a row."""
    out = {}
    for c in row.iter(f"{_NS}c"):
        kind = c.get("t", "n")
        if kind == "inlineStr":
            is_el = c.find(f"{_NS}is")
            value = _text(is_el) if is_el is not None else None
            kind = "s"
        else:
            v = c.find(f"{_NS}v")
            value = v.text if v is not None else None
            if kind == "s" and value is not None:
                value = strings[int(value)]
            elif kind == "str":
                kind = "s"
        if value is None or (kind == "s" and value == ""):
            continue
        out[_column(c.get("r", ""))] = (kind, value)
    return out


def _code(cell):
    if cell is None:
        return None
    kind, value = cell
    if kind == "s":
        return value
    try:
        number = Decimal(value)
    except InvalidOperation:
        return value
    if number == number.to_integral_value():
        return str(int(number))
    return value


def _integer(cell):
    if cell is None:
        return None
    try:
        number = Decimal(cell[1].strip())
    except InvalidOperation:
        return None
    return int(number.to_integral_value(rounding=ROUND_HALF_UP))


def _timestamp(cell):
    if cell is None:
        return None
    kind, value = cell
    if kind == "s":
        try:
            return dt.datetime.strptime(value.strip(), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    try:
        days = Decimal(value)
    except InvalidOperation:
        return None
    seconds = int((days * 86400).to_integral_value(rounding=ROUND_HALF_UP))
    return _EPOCH + dt.timedelta(seconds=seconds)


def _price(cell):
    if cell is None:
        return None
    try:
        return Decimal(cell[1].strip()).quantize(_CENT4, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _text_value(cell):
    return None if cell is None else cell[1]


def parse_workbook(name: str, content: bytes) -> Iterator[dict]:
    """Yield one dict per non-blank data row of the yearly sheets of one workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    paths = _sheet_paths(z)
    for sheet in SHEETS:
        if sheet not in paths:
            continue
        header: dict[str, str] | None = None
        with z.open(paths[sheet]) as f:
            for _, el in ET.iterparse(f):
                if el.tag != f"{_NS}row":
                    continue
                number = int(el.get("r"))
                cells = _cells(el, strings)
                el.clear()
                if header is None:
                    header = {col: HEADERS[v[1].strip()] for col, v in cells.items() if v[1].strip() in HEADERS}
                    continue
                if not cells:
                    continue
                by_name = {header[col]: v for col, v in cells.items() if col in header}
                yield {
                    "file_name": name,
                    "sheet": sheet,
                    "row_number": number,
                    "invoice": _code(by_name.get("invoice")),
                    "stock_code": _code(by_name.get("stock_code")),
                    "description": _text_value(by_name.get("description")),
                    "quantity": _integer(by_name.get("quantity")),
                    "invoice_ts": _timestamp(by_name.get("invoice_ts")),
                    "price": _price(by_name.get("price")),
                    "customer_id": _integer(by_name.get("customer_id")),
                    "country": _text_value(by_name.get("country")),
                    "error": None,
                }


ARROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("sheet", pa.string()),
        ("row_number", pa.int32()),
        ("invoice", pa.string()),
        ("stock_code", pa.string()),
        ("description", pa.string()),
        ("quantity", pa.int64()),
        ("invoice_ts", pa.timestamp("us")),
        ("price", pa.decimal128(18, 4)),
        ("customer_id", pa.int64()),
        ("country", pa.string()),
        ("error", pa.string()),
    ]
)


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of (file_name, content) in, one batch of parsed lines per file out."""
    for batch in batches:
        names = batch.column("file_name").to_pylist()
        contents = batch.column("content").to_pylist()
        for name, content in zip(names, contents):
            try:
                rows = list(parse_workbook(name, bytes(content)))
            except Exception as exc:
                # Any failure to open or read the file quarantines the whole file.
                rows = [{"file_name": name, "error": f"{type(exc).__name__}: {exc}"}]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
