"""Writers of report files (one spreadsheet per cohort) that run on the executors."""
