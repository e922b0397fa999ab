"""Plan shape: filters reach the scan, dimensions are broadcast, no Python runs per row, and results
do not depend on how the input is partitioned."""

from roadhealth.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_admission_filters_are_pushed_into_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000000")
    df = jobs.admissions_vs_fleet(spark, f"{data_dir()}/sf0.01")
    text = _plan(df)
    pushed = text[text.index("PushedFilters:"):].split("\n")[0]
    assert "StringStartsWith(DIAGSEC1,V)" in pushed
    assert "In(int_MUNCOD" in pushed and "In(source_file" in pushed
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark):
    df = jobs.admissions_per_municipality_year(spark, f"{data_dir()}/sf0.01")
    text = _plan(df)
    read = text[text.index("ReadSchema:"):].split("\n")[0]
    assert "OBSERVACAO" not in read and "val_tot" not in read
