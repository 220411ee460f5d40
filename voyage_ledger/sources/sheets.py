"""Tracker sheets as tables.

A tracker sheet arrives as rows of cached cell values (workbook, sheet,
row_no, cells).  The header is the first row that carries every marker
label; the columns after it are addressed by label, not by position, because
the commercial team reorders and repeats columns freely.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger.functions.text import _WHITESPACE


def normalized_cells(cells: Column) -> Column:
    return F.transform(cells, lambda x: F.lower(F.btrim(F.coalesce(x, F.lit("")), F.lit(_WHITESPACE))))


def _norm_label(label: str) -> str:
    return label.strip(_WHITESPACE).lower()


def sheet_headers(tracker_rows: DataFrame, sheet: str, markers: Sequence[str],
                  labels: Sequence[str]) -> DataFrame:
    """One row per workbook whose `sheet` has a header: the header row number
    and, for each label, the 1-based column of its last occurrence (NULL when
    the header lacks it).  Columns: workbook, header_row, pos_0 .. pos_n."""
    rows = tracker_rows.filter(F.col("sheet") == sheet)
    norm = normalized_cells(F.col("cells"))
    has_all = F.lit(True)
    for m in markers:
        has_all = has_all & F.array_contains(norm, _norm_label(m))
    headers = (
        rows.filter(has_all)
        .groupBy("workbook")
        .agg(F.min("row_no").alias("header_row"), F.min_by("cells", "row_no").alias("header_cells"))
    )
    hnorm = normalized_cells(F.col("header_cells"))
    cols = [F.col("workbook"), F.col("header_row")]
    for i, label in enumerate(labels):
        found = F.array_position(F.reverse(hnorm), _norm_label(label))
        cols.append(F.when(found > 0, F.size(hnorm) - found + 1).cast("int").alias(f"pos_{i}"))
    return headers.select(*cols)


def sheet_table(tracker_rows: DataFrame, sheet: str, markers: Sequence[str],
                labels: Mapping[str, str]) -> DataFrame:
    """Data rows of a sheet, one column per wanted label (renamed by
    `labels`, label → column), values untouched.

    Data rows are those after the header row with at least one non-blank
    cell.  A label absent from the header, or a row too short to reach its
    column, gives NULL.  Workbooks without a header contribute nothing; see
    `sheets_without_header`.
    """
    label_list = list(labels)
    headers = sheet_headers(tracker_rows, sheet, markers, label_list)
    rows = tracker_rows.filter(F.col("sheet") == sheet).select("workbook", "row_no", "cells")
    non_blank = F.exists("cells", lambda x: x.isNotNull() & (F.btrim(x, F.lit(_WHITESPACE)) != ""))
    joined = rows.join(headers, "workbook").filter((F.col("row_no") > F.col("header_row")) & non_blank)
    out = [F.col("workbook"), F.col("row_no")]
    for i, label in enumerate(label_list):
        pos = F.col(f"pos_{i}")
        out.append(F.when(pos.isNotNull(), F.get(F.col("cells"), pos - 1)).alias(labels[label]))
    return joined.select(*out)


def sheets_without_header(tracker_rows: DataFrame, sheet: str, markers: Sequence[str]) -> DataFrame:
    """Workbooks holding `sheet` but no row carrying every marker label."""
    headers = sheet_headers(tracker_rows, sheet, markers, [])
    return (
        tracker_rows.filter(F.col("sheet") == sheet)
        .select("workbook").distinct()
        .join(headers, "workbook", "left_anti")
        .select("workbook", F.lit(sheet).alias("sheet"), F.lit("no header row").alias("reason"))
    )


def extract_sheet_table(tracker_rows: DataFrame, sheet: str, markers: Sequence[str],
                        labels: Sequence[str]) -> DataFrame:
    """Long form of `sheet_table`: one row per data row and wanted label
    (workbook, row_no, label, value), the label as given."""
    wide = sheet_table(tracker_rows, sheet, markers, {lab: f"v_{i}" for i, lab in enumerate(labels)})
    pairs = F.array(*[
        F.struct(F.lit(lab).alias("label"), F.col(f"v_{i}").alias("value")) for i, lab in enumerate(labels)
    ])
    return wide.select("workbook", "row_no", F.inline(pairs))
