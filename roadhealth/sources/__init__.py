"""Sources and sinks: raw CSV files, project tables and the Parquet silver layer."""
from roadhealth.sources.files import (
    file_listing,
    missing_files,
    missing_months,
    present_files,
    request_grid,
    select_requested_files,
    tag_files,
)
from roadhealth.sources.parquet import (
    parquet_scan,
    parquet_sink,
    parquet_union_scan,
    partitioned_sink,
)
from roadhealth.sources.tables import read_table

__all__ = [
    "file_listing",
    "missing_files",
    "missing_months",
    "parquet_scan",
    "parquet_sink",
    "parquet_union_scan",
    "partitioned_sink",
    "present_files",
    "read_table",
    "request_grid",
    "select_requested_files",
    "tag_files",
]
