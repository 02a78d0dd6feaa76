"""Workbooks read back cell by cell against the report rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import golden
import pytest
from rollcall.sinks.workbook import column_letter, read_sheet, safe_part, write_cohort_workbooks


def test_column_letters():
    assert [column_letter(i) for i in (0, 25, 26, 31, 701, 702)] == ["A", "Z", "AA", "AF", "ZZ", "AAA"]


def test_workbooks_go_to_any_store_or_not_at_all(spark, scratch):
    rows = spark.createDataFrame([("a/b", 1), ("a_b", 2), ("c", 3)], "class_name string, n long")

    def layout(key, pdf):
        if key["class_name"] == "c" and len(pdf) > 1:
            raise ValueError("made up for the test")
        return safe_part(key["class_name"]), "ß.xlsx", "S", "T", ["n"], [[int(n)] for n in pdf["n"]]

    schema = "class_name string, file_name string, students long"
    with pytest.raises(Exception, match="made up for the test"):
        write_cohort_workbooks(rows.union(rows), ["class_name"], f"file://{scratch}/out", layout, schema)
    assert os.listdir(f"{scratch}/out") == []
    manifest = write_cohort_workbooks(rows, ["class_name"], f"file://{scratch}/out", layout, schema)
    assert sorted(r.class_name for r in manifest.collect()) == ["a/b", "a_b", "c"]
    found = {p: read_sheet(p)[2] for p in glob.glob(f"{scratch}/out/*/*.xlsx")}
    assert sorted(found.values()) == [["1"], ["2"], ["3"]] and found[f"{scratch}/out/c/ß.xlsx"] == ["3"]
    assert sorted(os.listdir(f"{scratch}/out")) == ["a_b", "c"]
