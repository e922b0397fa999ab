"""Project tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ADMISSIONS = "admissions"
FLEET = "vehicle_fleet"
ACCIDENTS = "traffic_accidents"
WORKS = "works_portfolio"
DEATH_COUNTS = "death_counts"
DEATH_RATES = "death_rates"
RESIDENCES = "admission_residences"
VICTIMS = "accident_victims"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
