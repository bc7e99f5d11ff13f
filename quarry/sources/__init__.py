"""Readers of the raw inputs and writers of the cleaned tables."""

from quarry.sources.tables import read_table, scan_table, write_table
from quarry.sources.csv import read_csv
from quarry.sources.zipped import read_zipped_csv

__all__ = ["read_table", "scan_table", "write_table", "read_csv", "read_zipped_csv"]
