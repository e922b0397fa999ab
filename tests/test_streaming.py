"""The streaming admission load: files landing late, a stop and a restart, no loss or repetition.

All admission rows below are made up for the test.
"""

import os

from roadhealth.config import NATIONWIDE
from roadhealth.streaming import (
    incremental_load_admissions,
    read_yearly_counts,
    stream_load_admissions,
    stream_yearly_counts,
)
from tests.helpers import UTC, admission_rows

import datetime as dt


def _rows(spark, n_aih, file, diag="V01", year=2019):
    return admission_rows(
        spark,
        [{
            "n_aih": n_aih, "source_file": file, "file_mtime": dt.datetime(2020, 1, 1, tzinfo=UTC),
            "int_MUNCOD": 330455, "int_MUNNOME": "Rio", "ANO_CMPT": year, "MES_CMPT": "1", "DIAGSEC1": diag,
        }],
    )


def test_incremental_runs_load_each_file_once(spark, scratch):
    landing, silver, ckpt = (os.path.join(scratch, p) for p in ("landing", "silver", "ckpt"))
    source = f"{landing}/*"
    _rows(spark, 1, "ETLSIH.ST_RJ_2019_1_t.csv").write.parquet(f"{landing}/a")
    _rows(spark, 2, "ETLSIH.ST_RJ_2019_2_t.csv", diag="W01").write.parquet(f"{landing}/b")
    incremental_load_admissions(spark, source, silver, ckpt, NATIONWIDE)
    incremental_load_admissions(spark, source, silver, ckpt, NATIONWIDE)
    # A file for an old month lands years late.
    _rows(spark, 3, "ETLSIH.ST_SP_2015_1_t.csv", year=2015).write.parquet(f"{landing}/c")
    query = stream_load_admissions(spark, source, silver, ckpt, NATIONWIDE, interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    incremental_load_admissions(spark, source, silver, ckpt, NATIONWIDE)
    got = sorted((r.uf, r.ANO_CMPT, r.DIAGSEC1) for r in spark.read.parquet(silver).collect())
    assert got == [("RJ", 2019, "V01"), ("SP", 2015, "V01")]


def test_running_counts_follow_late_files(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "counts", "ckpt"))
    source = f"{landing}/*"
    _rows(spark, 1, "ETLSIH.ST_RJ_2019_1_t.csv").write.parquet(f"{landing}/a")
    stream_yearly_counts(spark, source, out, ckpt, NATIONWIDE, available_now=True).awaitTermination()
    _rows(spark, 2, "ETLSIH.ST_RJ_2019_2_t.csv").write.parquet(f"{landing}/b")
    _rows(spark, 3, "ETLSIH.ST_RJ_2016_2_t.csv", year=2016).write.parquet(f"{landing}/c")
    stream_yearly_counts(spark, source, out, ckpt, NATIONWIDE, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in read_yearly_counts(spark, out).collect())
    assert got == [("330455", 2016, "Rio", 1), ("330455", 2019, "Rio", 2)]


def test_csv_stream_binds_columns_by_each_header_and_survives_a_restart(spark, scratch):
    import time

    from roadhealth.schemas import ADMISSION_COLUMN_NAMES
    from roadhealth.streaming import read_streamed_admissions, stream_load_admission_csv
    from tests.helpers import write_admission_csv

    landing, silver, ckpt = (os.path.join(scratch, p) for p in ("landing", "silver", "ckpt"))
    os.makedirs(landing)
    columns = ["n_aih"] + list(ADMISSION_COLUMN_NAMES)
    blank = {c.lower(): None for c in columns}

    def row(n, mun, diag):
        return dict(blank, n_aih=n, int_muncod=mun, int_munnome="X", ano_cmpt=2019, mes_cmpt="1", diagsec1=diag)

    write_admission_csv(landing, "ETLSIH.ST_RJ_2019_1_t.csv", columns, [row(1, 330455, "V01"), row(2, 330455, "W01")])
    # This file lists its columns in reverse order and upper case.
    write_admission_csv(landing, "ETLSIH.ST_SP_2019_1_t.csv", [c.upper() for c in reversed(columns)], [row(3, 355030, "V10")])
    query = stream_load_admission_csv(
        spark, landing, silver, ckpt, NATIONWIDE, interval="0 seconds", max_files_per_trigger=1
    )
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    write_admission_csv(landing, "ETLSIH.ST_SP_2015_2_t.csv", columns, [row(4, 355030, "V20")])
    for _ in range(2):
        stream_load_admission_csv(spark, landing, silver, ckpt, NATIONWIDE, available_now=True).awaitTermination()
    got = sorted((r.uf, r.int_MUNCOD, r.DIAGSEC1) for r in read_streamed_admissions(spark, silver).collect())
    assert got == [("RJ", 330455, "V01"), ("SP", 355030, "V10"), ("SP", 355030, "V20")]
    # A new checkpoint reads every file again; rows are neither lost nor repeated.
    write_admission_csv(landing, "ETLSIH.ST_RJ_2019_3_t.csv", columns, [row(5, 330455, "V30")])
    stream_load_admission_csv(spark, landing, silver, f"{ckpt}-new", NATIONWIDE, available_now=True).awaitTermination()
    got = sorted((r.uf, r.DIAGSEC1) for r in read_streamed_admissions(spark, silver).collect())
    assert got == [("RJ", "V01"), ("RJ", "V30"), ("SP", "V10"), ("SP", "V20")]
