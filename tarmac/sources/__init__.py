"""Readers of the input tables and writers of report files."""

from tarmac.sources.reports import read_report_csv, write_report_csv
from tarmac.sources.tables import (
    FlightTables,
    load_tables,
    read_airlines,
    read_airports,
    read_flights,
    read_schedule,
    read_table,
    scan_first_n,
)

__all__ = [
    "FlightTables",
    "load_tables",
    "read_airlines",
    "read_airports",
    "read_flights",
    "read_report_csv",
    "read_schedule",
    "read_table",
    "scan_first_n",
    "write_report_csv",
]
