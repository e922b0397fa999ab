"""Scalar functions and row operators on small frames with odd values."""

import math

from pyspark.sql import functions as F

from roadhealth.functions import (
    file_month,
    file_state,
    file_year,
    float_code_to_key,
    float_year_to_text,
    land_transport,
    percent_ratio,
    safe_ratio,
)
from roadhealth.operators import filter_municipalities, filter_years, widen_series


def test_percent_ratio_zero_and_null_rules(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (-1, 0), (0, 0), (None, 1), (1, None)], "a int, b int")
    got = [r[0] for r in df.select(percent_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [50.0, math.inf, -math.inf, None, None, None]
    got = [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.5, math.inf, -math.inf, None, None, None]


def test_code_keys_from_every_numeric_form(spark):
    df = spark.createDataFrame([(3304557, 3304557.0, "3304557.0", "3304557")], "a bigint, b double, c string, d string")
    row = df.select(*[float_code_to_key(F.col(c)) for c in "abcd"]).first()
    assert list(row) == ["330455"] * 4


def test_year_text(spark):
    df = spark.createDataFrame([(2019.0,), (2019.0,), (None,)], "y double")
    assert [r[0] for r in df.select(float_year_to_text(F.col("y"))).collect()] == ["2019", "2019", None]
    df = spark.createDataFrame([(2019,)], "y bigint")
    assert df.select(float_year_to_text(F.col("y"))).first()[0] == "2019"


def test_diagnosis_rule(spark):
    codes = ["V01", "V899", "V", "V90", "V99", "W01", "v01", None, " V23"]
    df = spark.createDataFrame([(c,) for c in codes], "d string")
    kept = [r.d for r in df.where(land_transport(F.col("d"))).collect()]
    assert kept == ["V01", "V899", "V"]


def test_file_name_parts(spark):
    df = spark.createDataFrame(
        [("ETLSIH.ST_SP_2019_3_t.csv",), ("raw/ETLSIH/source_file=ETLSIH.ST_RJ_2020_12_t.csv/part-0.csv",), ("other.csv",)],
        "f string",
    )
    rows = df.select(file_state(F.col("f")), file_year(F.col("f")), file_month(F.col("f"))).collect()
    assert [tuple(r) for r in rows] == [("SP", 2019, 3), ("RJ", 2020, 12), (None, None, None)]


def test_filter_municipalities_numeric_forms(spark):
    as_double = spark.createDataFrame([(3304557.0,), (3304557.0,), (1100015.0,), (None,), (3304557.5,)], "c double")
    assert filter_municipalities(as_double, "c", [3304557, "5300108"]).count() == 2
    as_text = spark.createDataFrame([("3304557",), ("3304557.0",), ("1100015",), (None,), ("x",)], "c string")
    assert filter_municipalities(as_text, "c", [3304557.0]).count() == 2
    as_long = spark.createDataFrame([(3304557,), (1100015,), (None,)], "c bigint")
    assert filter_municipalities(as_long, "c", ["3304557"]).count() == 1


def test_filter_years(spark):
    df = spark.createDataFrame([(2009,), (2010,), (2020,), (2021,), (None,)], "y bigint")
    assert sorted(r.y for r in filter_years(df, "y", range(2010, 2021)).collect()) == [2010, 2020]


def test_widen_series_holes_and_repeats(spark):
    base = spark.createDataFrame([(1, 2010, 5), (2, 2010, 6)], "cod int, periodo int, valor int")
    side = spark.createDataFrame(
        [(1, 2010, 7), (1, 2010, 8), (3, 2010, 9)], "cod int, periodo int, valor int"
    )
    out = widen_series(base, [("s", side)], ["cod", "periodo"])
    rows = sorted((r.cod, r.s) for r in out.collect())
    assert rows == [(1, 7), (1, 8), (2, None)]


def test_join_gives_the_same_rows_on_both_sides_of_the_broadcast_bound(spark):
    from roadhealth.operators import bounded_broadcast

    fact = spark.createDataFrame([("330455", 2019, "a"), ("330455", 2019, "b"), ("999999", 2019, "c")], "cod_sih string, ano int, n string")
    dim = spark.createDataFrame([("330455", 2019, 10)], "cod_sih string, ano int, v int")
    for bound in (0, 10):
        out = fact.join(bounded_broadcast(dim, bound), ["cod_sih", "ano"]).drop("ano")
        assert out.columns == ["cod_sih", "n", "v"]
        assert sorted(r.n for r in out.collect()) == ["a", "b"]
