"""Road-safety and public-health analytics on Spark.

Loads hospital admissions, vehicle fleets, traffic accidents, public-works portfolios and
transport-death series into a Parquet silver layer, reconciles their municipality codes and produces
yearly reports of admission, casualty and motorisation rates and their growth, for a few cities or a
whole country.
"""

from roadhealth.config import DEFAULT, NATIONWIDE, JobConfig

__all__ = ["DEFAULT", "NATIONWIDE", "JobConfig"]
