"""Jobs that bring all sources together, on hand-computed rows made up for the tests."""

import os

import pytest
from pyspark.sql import types as T

from roadhealth.plans import municipalities, trends

FLEET = "codigo_ibge long, municipio string, UF string, ano long, Populacao long, TOTAL_VEICULOS long"
ACCIDENTS = "codigo_ibge long, municipio string, UF string, ano long, total_mortes long, total_feridos long"
WORKS = "codigo_ibge double, municipio string, UF string, ano_fim_obra double"
DEATHS = "cod long, nome string, periodo long, valor long, serie string"


@pytest.fixture(scope="module")
def sources(spark):
    admissions = [(330455, "Rio", 2019)] * 2 + [(330455, "RIO", 2020), (None, "Rio", 2019), (110001, None, 2014)]
    fleet = [(3304557, "RIO", "RJ", 2019, 100, 50)] * 2 + [(3304557, "RIO", "RJ", None, 1, 1)]
    accidents = [(3304557, "Rio ", "RJ", 2018, 3, None), (5300108, "Brasília", "DF", 2019, 0, 7)]
    works = [(5300108.0, "Brasilia", "GO", 2021.0)] * 2 + [(None, "Rio", "RJ", 2019.0)]
    deaths = [(3304557, None, 2019, 4, "total"), (3304557, None, 2019, 9, "total"), (3304557, None, 2019, 99, "homens")]
    return {
        "admissions": spark.createDataFrame(admissions, "int_MUNCOD long, int_MUNNOME string, ANO_CMPT long"),
        "fleet": spark.createDataFrame(fleet, FLEET),
        "accidents": spark.createDataFrame(accidents, ACCIDENTS),
        "works": spark.createDataFrame(works, WORKS),
        "death_counts": spark.createDataFrame(deaths, DEATHS),
        "death_rates": spark.createDataFrame([], DEATHS),
    }


def test_registry_takes_the_most_frequent_spelling(sources):
    rows = {r.cod_sih: tuple(r)[1:] for r in municipalities.municipality_registry(**sources).collect()}
    # RIO stands in four rows of Rio de Janeiro, Rio in two; Brasilia in two rows, Brasília in one.
    assert rows == {"330455": ("RIO", "RJ", 3), "530010": ("Brasilia", "GO", 2), "110001": (None, None, 0)}


def test_registry_breaks_ties_by_code_point(spark, sources):
    fleet = spark.createDataFrame([(1000001, n, "SP", 2019, 1, 1) for n in ("b", "a", "É", "B")], FLEET)
    empty = {k: df.limit(0) for k, df in sources.items()}
    assert municipalities.municipality_registry(**{**empty, "fleet": fleet}).first().municipio == "B"


def test_panel_keeps_every_key_of_every_source(sources):
    registry = municipalities.municipality_registry(**sources)
    own = {k: v for k, v in sources.items() if k not in ("admissions", "death_rates")}
    panel = municipalities.municipality_year_panel(sources["admissions"], registry=registry, **own)
    rows = {(r.cod_sih, r.ano): tuple(r)[4:] for r in panel.collect()}
    assert rows == {
        ("330455", 2018): (0, 0, None, None, 3, None, None),
        ("330455", 2019): (2, 0, 100, 50, None, None, 9),
        ("330455", 2020): (1, 0, None, None, None, None, None),
        ("530010", 2019): (0, 0, None, None, 0, 7, None),
        ("530010", 2021): (0, 2, None, None, None, None, None),
    }


def test_correlations_skip_missing_and_infinite_changes(spark):
    fleet = [(3304557, 2018 + i, x, 0.5) for i, x in enumerate([0.1, 0.2, 0.3, None, float("inf")])]
    admissions = [("330455", 2018 + i, y) for i, y in enumerate([1.0, 2.0, 3.0, 4.0, 5.0])]
    casualties = [(3304557, 2018, -0.1), (3304557, 2019, -0.3), (5300108, 2018, 9.0)]
    found = trends.growth_correlations(
        spark.createDataFrame(fleet, "codigo_ibge long, ano long, vehicles_change double, population_change double"),
        spark.createDataFrame([("330455", "2018", 3)], "cod_sih string, ano string, TOTAL_OBRAS long"),
        spark.createDataFrame(admissions, "cod_sih string, ano long, PERCENTUAL_AUMENTO_INTERNACOES double"),
        spark.createDataFrame(casualties, "codigo_ibge long, ano long, PERCENTUAL_AUMENTO_ACIDENTES double"),
    )
    rows = {(r.fator, r.resposta.removeprefix("PERCENTUAL_AUMENTO_")): (r.n, None if r.correlacao is None else round(r.correlacao, 9)) for r in found.collect()}
    assert rows == {
        ("vehicles_change", "INTERNACOES"): (3, 1.0), ("vehicles_change", "ACIDENTES"): (2, -1.0),
        ("population_change", "INTERNACOES"): (5, None), ("population_change", "ACIDENTES"): (2, None),
        ("TOTAL_OBRAS", "INTERNACOES"): (1, None), ("TOTAL_OBRAS", "ACIDENTES"): (1, None),
    }


def test_alerts_compare_with_earlier_years_only(spark):
    counts = {2015: 10, 2016: 12, 2017: 14, 2019: 16, 2020: 40}  # the file of 2018 never arrived
    rows = [("SP", y, 1, y in counts, counts.get(y, 0)) for y in range(2015, 2021)]
    per_month = spark.createDataFrame(rows, "uf string, ano long, mes long, file_present boolean, n_rows long")
    found = {r.ano: tuple(r)[4:] for r in trends.monthly_admission_alerts(per_month).collect()}
    assert sorted(found) == sorted(counts)
    assert found[2017] == (2, None, None, None)
    assert found[2019] == (3, 12.0, pytest.approx(12 + 1.96 * 2), True)
    assert found[2020] == (4, 13.0, pytest.approx(13 + 1.96 * (20 / 3) ** 0.5), True)
