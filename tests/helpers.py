"""Builders for small input frames."""

from __future__ import annotations

import datetime as dt


from roadhealth.schemas import RAW_ADMISSIONS

UTC = dt.timezone.utc


def admission_rows(spark, rows: list[dict]):
    """Raw admission rows; columns not given are null."""
    names = [f.name for f in RAW_ADMISSIONS.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_ADMISSIONS)


def write_admission_csv(folder: str, name: str, columns: list[str], rows: list[dict]) -> None:
    """Write a monthly admission CSV file with the given header; values are looked up by lower-case name."""
    import os

    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(",".join(columns) + "\n")
        for r in rows:
            f.write(",".join("" if r.get(c.lower()) is None else str(r[c.lower()]) for c in columns) + "\n")
