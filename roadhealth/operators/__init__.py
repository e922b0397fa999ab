"""Relational building blocks shared by the loaders and reports."""
from roadhealth.operators.filters import (
    filter_diagnosis,
    filter_municipalities,
    filter_years,
    parse_codes,
    rename_columns,
    require_columns,
    select_columns,
)
from roadhealth.operators.joins import bounded_broadcast, broadcast_if, fits_broadcast, widen_series

__all__ = [
    "bounded_broadcast",
    "broadcast_if",
    "filter_diagnosis",
    "filter_municipalities",
    "filter_years",
    "fits_broadcast",
    "parse_codes",
    "rename_columns",
    "require_columns",
    "select_columns",
    "widen_series",
]
