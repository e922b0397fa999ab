"""The secondary-diagnosis rule for land-transport accidents.

ICD-10 chapter XX codes V01-V89 are land-transport accidents; V90-V99 are water and air transport.
The rule is a case-sensitive prefix test on the value as given: 'V23' and a bare 'V' pass; 'v23',
' V23', 'V95' and null do not.
"""

from __future__ import annotations

from pyspark.sql import Column


def land_transport(col: Column, prefix: str = "V", excluded_prefix: str = "V9") -> Column:
    """True when the code starts with ``prefix`` and not with ``excluded_prefix``; null for null."""
    return col.startswith(prefix) & ~col.startswith(excluded_prefix)
