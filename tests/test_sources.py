"""Reading raw files and writing the silver layer."""

import os

from pyspark.sql import functions as F

import pytest
from pyspark.sql import types as T
from roadhealth.sources import (
    missing_months,
    parquet_scan,
    parquet_union_scan,
    partitioned_sink,
)
from roadhealth.schemas import SILVER_ADMISSIONS


def test_parquet_union_scan_aligns_names_and_types(spark, scratch):
    a = os.path.join(scratch, "a.parquet")
    b = os.path.join(scratch, "b.parquet")
    spark.createDataFrame([(1, "x")], "a bigint, b string").write.parquet(a)
    spark.createDataFrame([("y", 2.5)], "c string, a double").write.parquet(b)
    df = parquet_union_scan(spark, [a, b])
    assert df.dtypes == [("a", "double"), ("b", "string"), ("c", "string")]
    assert sorted(tuple(r) for r in df.collect()) == [(1.0, "x", None), (2.5, None, "y")]


def _silver_rows(spark, states):
    """Made-up silver admission rows, one per listed state."""
    names = [f.name for f in SILVER_ADMISSIONS.fields]
    rows = [tuple({"int_MUNCOD": 1, "ANO_CMPT": 2019, "uf": uf}.get(n) for n in names) for uf in states]
    return spark.createDataFrame(rows, SILVER_ADMISSIONS)


def test_partitioned_sink_replaces_requested_states_whole(spark, scratch):
    path = os.path.join(scratch, "silver")
    written = partitioned_sink(_silver_rows(spark, ["RJ", "SP", "SP"]), path, "uf", replace=["RJ", "SP"])
    assert written == {"RJ", "SP"}
    # Reload RJ with no rows: RJ must end up empty, SP untouched.
    empty = _silver_rows(spark, ["RJ"]).where(F.lit(False))
    partitioned_sink(empty, path, "uf", replace=["RJ"], rebalance=False)
    table = parquet_scan(spark, path, SILVER_ADMISSIONS)
    assert sorted(r.uf for r in table.collect()) == ["SP", "SP"]
    # Rerunning gives the same table.
    partitioned_sink(empty, path, "uf", replace=["RJ"])
    assert parquet_scan(spark, path, SILVER_ADMISSIONS).count() == 2


def test_absent_silver_table_reads_as_no_rows(spark, scratch):
    assert parquet_scan(spark, os.path.join(scratch, "nothing"), SILVER_ADMISSIONS).count() == 0


def test_only_a_missing_table_reads_as_empty(spark, scratch):
    from roadhealth.sources.parquet import parquet_scan

    schema = T.StructType([T.StructField("k", T.LongType())])
    assert parquet_scan(spark, f"{scratch}/absent", schema).count() == 0
    with pytest.raises(Exception, match="unreadable"):
        parquet_scan(spark, "unreadable://store/table", schema)
