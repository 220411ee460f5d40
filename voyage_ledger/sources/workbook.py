"""Tracker workbooks (.xlsx) to rows of cached cell values.

Files are listed and loaded by Spark's `binaryFile` source and decoded on the
executors with `mapInPandas`, one workbook per task, so no workbook passes
through the driver.  The output has the shape of the tracker table
(workbook, sheet, row_no, cells) and feeds the same sheet extraction.

Decoding reads the Office Open XML parts directly: the sheet list and its
relationships, the shared-string table, and each sheet's rows, taking cached
values (formula results), not formulas.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS_SCHEMA = "workbook string, sheet string, row_no long, cells array<string>"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _number_text(v: str) -> str:
    try:
        x = float(v)
    except ValueError:
        return v
    return str(int(x)) if x.is_integer() and abs(x) < 1e15 else repr(x)


def decode_workbook(name: str, content: bytes) -> list[tuple[str, str, int, list[str | None]]]:
    """(workbook, sheet, row_no, cells) for every stored row of every sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", _NS)]
    rels = {}
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).findall("rel:Relationship", _NS):
            target = rel.get("Target")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            rels[rel.get("Id")] = path
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    out = []
    for sheet in book.findall("m:sheets/m:sheet", _NS):
        title = sheet.get("name")
        path = rels.get(sheet.get(f"{{{_NS['r']}}}id"))
        if not path or path not in names:
            continue
        data = ET.fromstring(zf.read(path)).find("m:sheetData", _NS)
        if data is None:
            continue
        next_row = 1
        for row in data.findall("m:row", _NS):
            row_no = int(row.get("r")) if row.get("r") else next_row
            next_row = row_no + 1
            values: dict[int, str | None] = {}
            next_col = 1
            for c in row.findall("m:c", _NS):
                col = _column_index(c.get("r")) if c.get("r") else next_col
                next_col = col + 1
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    values[col] = shared[int(v.text)]
                elif kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    values[col] = _text(is_) if is_ is not None else None
                elif kind == "b" and v is not None:
                    values[col] = "TRUE" if v.text == "1" else "FALSE"
                elif v is not None and v.text is not None:
                    values[col] = v.text if kind in ("str", "e") else _number_text(v.text)
            width = max(values) if values else 0
            out.append((name, title, row_no, [values.get(i) for i in range(1, width + 1)]))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows.extend(decode_workbook(posixpath.basename(path), bytes(content)))
        yield pd.DataFrame(rows, columns=["workbook", "sheet", "row_no", "cells"])


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every stored row of every sheet of the workbooks under `path`."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    # One workbook per partition keeps task memory to a single file.
    n = max(1, files.select(F.count(F.lit(1))).first()[0])
    return files.repartition(n, "path").mapInPandas(_decode_batches, CELLS_SCHEMA)
