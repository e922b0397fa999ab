"""Upserts of corrected admissions and the admission data-quality checks, on rows built here.

All admission rows below are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadhealth.plans import quality, versions
from roadhealth.plans import jobs
from tests.conftest import data_dir
from tests.helpers import UTC, admission_rows


def _t(y, m, d=1):
    return dt.datetime(y, m, d, tzinfo=UTC)


def test_newer_file_wins_whatever_the_upsert_order(spark, scratch):
    old = {"n_aih": 7, "source_file": "ETLSIH.ST_SP_2019_3_t.csv", "file_mtime": _t(2019, 4, 10), "val_tot": 1.0}
    new = {"n_aih": 7, "source_file": "ETLSIH.ST_SP_2019_5_t.csv", "file_mtime": _t(2019, 6, 10), "val_tot": 2.0}
    # A file for an earlier month that landed later still loses to the later month.
    late = {"n_aih": 7, "source_file": "ETLSIH.ST_SP_2019_4_t.csv", "file_mtime": _t(2021, 1, 1), "val_tot": 3.0}
    other = {"n_aih": 8, "source_file": "ETLSIH.ST_SP_2019_3_t.csv", "file_mtime": _t(2019, 4, 10), "val_tot": 4.0}
    path = os.path.join(scratch, "latest")
    versions.upsert_latest_versions(admission_rows(spark, [new]), path)
    versions.upsert_latest_versions(admission_rows(spark, [old, other]), path)
    versions.upsert_latest_versions(admission_rows(spark, [late]), path)
    versions.upsert_latest_versions(admission_rows(spark, [late]), path)
    got = {r.n_aih: (r.source_file, r.val_tot, r.n_versions) for r in versions.read_latest_versions(spark, path).collect()}
    assert got == {
        7: ("ETLSIH.ST_SP_2019_5_t.csv", 2.0, 3),
        8: ("ETLSIH.ST_SP_2019_3_t.csv", 4.0, 1),
    }


def test_quarantine_reasons_in_order(spark):
    f = "ETLSIH.ST_RJ_2019_3_t.csv"
    good = {"n_aih": 1, "source_file": f, "int_MUNCOD": 330455, "ANO_CMPT": 2019, "MES_CMPT": "03", "idade": 40}
    rows = [
        good,
        dict(good, n_aih=2, int_MUNCOD=None, ANO_CMPT=2018),
        dict(good, n_aih=3, ANO_CMPT=2018, MES_CMPT="x"),
        dict(good, n_aih=4, MES_CMPT=" 4 "),
        dict(good, n_aih=5, MES_CMPT="3.0"),
        dict(good, n_aih=6, idade=999),
        dict(good, n_aih=7, idade=None, MES_CMPT=" 3"),
        dict(good, n_aih=8, idade=-1),
    ]
    clean, held = quality.split_quarantine(admission_rows(spark, rows))
    assert sorted((r.n_aih, r.reason) for r in held.collect()) == [
        (2, "no_municipality"), (3, "year_mismatch"), (4, "month_mismatch"),
        (5, "month_mismatch"), (6, "bad_age"), (8, "bad_age"),
    ]
    assert sorted(r.n_aih for r in clean.collect()) == [1, 7]


def test_duplicates_are_exact(spark):
    f = "ETLSIH.ST_RJ_2019_3_t.csv"
    a = {"n_aih": 1, "source_file": f, "OBSERVACAO": None, "val_tot": 1.0}
    b = dict(a, OBSERVACAO="")  # differs from a only by null versus empty text
    rows = [a, a, a, b, dict(a, n_aih=2), dict(a, n_aih=2, val_tot=2.0)]
    out = quality.duplicate_admission_rows(admission_rows(spark, rows))
    assert [(r.n_aih, r.source_file, r.copies) for r in out.collect()] == [(1, f, 3)]


def test_state_mismatch_trims_and_upper_cases(spark):
    f = "ETLSIH.ST_RJ_2019_3_t.csv"
    rows = [
        {"n_aih": 1, "source_file": f, "int_sigla_uf": " rj "},
        {"n_aih": 2, "source_file": f, "int_sigla_uf": "SP"},
        {"n_aih": 3, "source_file": f, "int_sigla_uf": None},
    ]
    out = quality.admission_state_mismatch(admission_rows(spark, rows))
    assert sorted((r.n_aih, r.file_uf) for r in out.collect()) == [(2, "RJ"), (3, "RJ")]


def test_approximate_distinct_within_five_percent(spark):
    folder = f"{data_dir()}/sf0.1"
    approx = {(r.uf, r.ano): r.distinct_aih for r in jobs.approx_distinct_admissions(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/admissions.parquet")
    exact = {
        (r.uf, r.ano): r.n
        for r in raw.where(F.col("n_aih").isNotNull())
        .select(
            F.regexp_extract("source_file", r"^ETLSIH\.ST_([A-Z]{2})_", 1).alias("uf"),
            F.regexp_extract("source_file", r"_([0-9]{4})_", 1).cast("long").alias("ano"),
            "n_aih",
        )
        .groupBy("uf", "ano")
        .agg(F.count_distinct("n_aih").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_time_rules_do_not_depend_on_the_session_time_zone(spark):
    folder = f"{data_dir()}/sf0.01"

    def run():
        late = {(r.source_file, r.days_late) for r in jobs.late_files(spark, folder).collect()}
        reload_count = jobs.reload_admission_states(spark, folder).count()
        return late, reload_count

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert in_utc == elsewhere
