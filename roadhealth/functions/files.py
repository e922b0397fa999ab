"""Names of the monthly admission files.

Each monthly hospital-admission extract is a file named ``ETLSIH.ST_<UF>_<year>_<month>_t.csv`` with the
month not zero-padded. The state, year and month of a row are those of its file name, which is also
what decides the row's silver partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The file-name pattern of the monthly admission extracts; groups are state, year and month.
ADMISSION_FILE_PATTERN = r"ETLSIH\.ST_([A-Za-z]{2})_([0-9]{4})_([0-9]{1,2})_t\.csv"

_ANCHORED = r"(?:^|[/=])" + ADMISSION_FILE_PATTERN + r"(?:$|/)"


def admission_file_name(uf: Column, year: Column, month: Column) -> Column:
    """The expected file name of a (state, year, month), month unpadded."""
    return F.format_string("ETLSIH.ST_%s_%d_%d_t.csv", uf, year.cast("int"), month.cast("int"))


def _part(col: Column, group: int) -> Column:
    value = F.regexp_extract(col, _ANCHORED, group)
    return F.when(value != "", value)


def file_state(col: Column) -> Column:
    """The state in an admission file name or path, or null if the name does not follow the pattern."""
    return _part(col, 1)


def file_year(col: Column) -> Column:
    """The year in an admission file name or path, as a long."""
    return _part(col, 2).cast("long")


def file_month(col: Column) -> Column:
    """The month in an admission file name or path, as a long."""
    return _part(col, 3).cast("long")


def file_name_of_path(path: Column) -> Column:
    """The admission file name inside a path; for a path that holds none, its last segment."""
    matched = F.regexp_extract(path, "(" + ADMISSION_FILE_PATTERN + ")", 1)
    return F.when(matched != "", matched).otherwise(F.regexp_extract(path, r"([^/]+)$", 1))
