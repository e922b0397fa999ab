"""The command line runs a job over a folder of tables and writes its result."""

import os

from roadhealth.__main__ import main
from roadhealth.plans import jobs
from tests.compare import normalise
from tests.conftest import data_dir


def test_job_command_writes_the_job_result(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    out = os.path.join(scratch, "rates")
    main(["job", "motorisation_rate", "--tables", folder, "--out", out])
    written = spark.read.parquet(out)
    expected = jobs.motorisation_rate(spark, folder)
    assert written.columns == expected.columns
    assert normalise(tuple(r) for r in written.collect()) == normalise(tuple(r) for r in expected.collect())
