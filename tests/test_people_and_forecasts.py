"""Reports on people, hospitals, works and future months, on hand-computed rows made up for the tests."""

from pyspark.sql import functions as F

from roadhealth.config import NATIONWIDE
from roadhealth.plans import forecasts, jobs, people, works_impact
from tests.conftest import data_dir


def _rows(df) -> set[tuple]:
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()}


def test_admissions_count_where_patients_live_and_where_they_are_treated(spark):
    admissions = spark.createDataFrame(
        [(1, 330455, 2019), (1, 330455, 2019), (2, 330455, 2019), (3, None, 2019), (4, 330455, 2019)],
        "n_aih long, int_MUNCOD long, ANO_CMPT long",
    )
    homes = spark.createDataFrame([(1, 330455), (2, 530010), (3, 530010), (9, 110001)], "n_aih long, res_MUNCOD long")
    fleet = spark.createDataFrame([(3304557, 2019, 100), (3304557, 2019, 50), (5300108, 2019, 0)], "codigo_ibge long, ano long, Populacao long")
    assert _rows(people.admission_rates_by_residence(admissions, homes, fleet)) == {
        ("330455", 2019, 2, 0, 4, 100, 2.0),
        ("530010", 2019, 2, 1, 0, 0, None),
    }


def test_road_users_stand_beside_their_own_vehicles(spark):
    victims = [(1, 2019, "Motociclista", 1, 2)] * 2 + [(1, 2019, "MOTOCICLISTA ", 0, 1), (1, 2019, "Não informado", None, 4)]
    fleet = spark.createDataFrame(
        [(1, 2019, 100, 50, 20, 5, 0)] * 2,
        "codigo_ibge long, ano long, TOTAL_VEICULOS long, AUTOMOVEL long, MOTOCICLETA long, CAMINHAO long, ONIBUS long",
    )
    victims = spark.createDataFrame(victims, "codigo_ibge long, ano long, tipo_vitima string, total_mortes long, total_feridos long")
    assert _rows(people.casualties_by_road_user(victims, fleet)) == {
        (1, 2019, "motociclista", 1, 3, 4, 1.0, 20, 0.2, 20.0),
        (1, 2019, "outros", None, 4, None, None, None, None, None),
    }


def test_hospitals_are_judged_by_like_patients(spark):
    rows = [
        ("a", "20", "F", "g", "Sim"), ("a", "20", "f ", "g", None), ("b", "20", "F", "g", "Não"),
        (None, "20", "F", "g", " SIM"), ("b", None, None, None, "Não"), ("c", None, None, None, "Não"),
    ]
    admissions = spark.createDataFrame(
        rows, "CNES string, def_idade_pub string, def_sexo string, def_diag_princ_grupo string, def_morte string"
    )
    assert _rows(people.hospital_deaths_vs_expected(admissions)) == {
        ("a", 2, 1, 1.0, 1.0), ("b", 2, 0, 0.5, 0.0), ("c", 1, 0, 0.0, None),
    }


def test_works_are_compared_with_the_nearest_idle_municipality(spark):
    # Codes 2 and 3 are equally far from 1 in population; 4 is nearer, but finished a work a year later.
    inhabitants = {1: 100, 2: 110, 3: 90, 4: 100}
    casualties = {(1, 2018): 10, (1, 2020): 20, (1, 2022): 10, (2, 2018): 11, (2, 2020): 11, (3, 2018): 9, (3, 2020): 90, (4, 2018): 1, (4, 2020): 1}
    fleet = spark.createDataFrame([(c, y, inhabitants[c]) for c, y in casualties] * 2, "codigo_ibge long, ano long, Populacao long")
    accidents = spark.createDataFrame([(c, y, n, 0) for (c, y), n in casualties.items()], "codigo_ibge long, ano long, total_mortes long, total_feridos long")
    works = [("w1", 1.0, 2019.0), ("w1", 1.0, 2019.0), ("w2", 1.0, 2019.0), ("w3", 4.0, 2020.0), ("w4", 1.0, 2021.0), ("w5", None, 2019.0)]
    works = spark.createDataFrame(works, "id_obra string, codigo_ibge double, ano_fim_obra double")
    assert _rows(works_impact.works_effect_on_casualties(works, accidents, fleet)) == {
        (1, 2019, 2, 10.0, 2, 0.0, 10.0),
        (1, 2021, 1, -10.0, None, None, None),
    }


def test_recent_months_are_completed_by_the_delays_of_earlier_ones(spark):
    # (month of admission, month of processing, admissions); the last two cannot be placed.
    counts = [(1, 1, 2), (1, 2, 2), (2, 2, 3), (12, 12, 5), (13, 12, 1), (6, 5, 1)]
    rows = [(2020, m, f"ETLSIH.ST_SP_2020_{p}_t.csv") for m, p, n in counts for _ in range(n)]
    admissions = spark.createDataFrame(rows, "ano_internacao long, mes_internacao long, source_file string")
    found = {r.mes: (r.processadas, round(r.estimadas, 9)) for r in forecasts.admissions_nowcast(admissions, 2020, 2020).collect()}
    assert found == {m: (0, 0.0) for m in range(1, 13)} | {1: (4, 4.0), 2: (3, 3.0), 12: (5, 7.0)}


def test_forecast_beats_last_year_on_a_year_it_has_not_seen(spark):
    cfg = NATIONWIDE.with_(admission_years=tuple(range(2015, 2023)))
    seen = jobs.admissions_per_month(spark, f"{data_dir()}/sf0.01", cfg).toPandas()
    past = spark.createDataFrame(seen[seen.ano < 2022])
    found = forecasts.admissions_forecast(past).toPandas()
    assert len(found) == 12 * seen[(seen.ano < 2022) & seen.file_present].uf.nunique()
    assert not found.isna().any().any()
    assert ((found.minimo >= 0) & (found.minimo <= found.previsto) & (found.previsto <= found.maximo)).all()
    present = seen[seen.file_present]
    both = present[present.ano == 2022].merge(present[present.ano == 2021], on=["uf", "mes"], suffixes=("", "_before"))
    both = both.merge(found, on=["uf", "mes"])
    assert (both.n_rows - both.previsto).abs().sum() < (both.n_rows - both.n_rows_before).abs().sum()
    assert both.n_rows.between(both.minimo, both.maximo).mean() >= 0.8


def test_forecast_covers_states_with_a_single_old_file(spark):
    per_month = spark.createDataFrame(
        [("SP", 2015, 3, True, 0), ("RJ", 2021, 1, False, 0)], "uf string, ano long, mes long, file_present boolean, n_rows long"
    )
    found = forecasts.admissions_forecast(per_month).where(F.col("uf") == "SP").collect()
    assert sorted(r.mes for r in found) == list(range(1, 13))
    assert {tuple(r)[3:] for r in found} == {(0.0, 0.0, 1.0)}
