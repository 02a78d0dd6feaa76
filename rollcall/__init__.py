"""Card-tap attendance analytics on Spark DataFrames.

Readers at school gates post signed taps.  This package verifies and ingests
them (batch or streaming), resolves them to cards and students, and computes
presence boards, absentee lists, timesheets, monthly attendance grids, recaps,
device liveness, table maintenance merges and per-cohort spreadsheet exports.

Every operator is a pure function from DataFrames to a DataFrame, so it composes
with ``DataFrame.transform`` and stays inside Catalyst's optimiser.
"""

from rollcall.policy import Policy

__all__ = ["Policy"]
