"""Reports compared with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import pytest

import oracle
from rollcall.operators import  ingest
from rollcall.plans import catalog


def test_report_order(spark, sf001):
    rows = catalog.timesheet(spark, sf001).select("day", "name").collect()
    keys = [(-r.day.toordinal(), r.name.encode()) for r in rows]
    assert keys == sorted(keys)
    names = [(r.name.encode(), r.student_id) for r in catalog.presence_board(spark, sf001).collect()]
    assert names == sorted(names)
    inv = [(r.created_at, r.card_id) for r in catalog.card_inventory(spark, sf001).collect()]
    assert inv == sorted(inv, reverse=True)
