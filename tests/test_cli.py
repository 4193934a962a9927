"""The command-line runner finds every job and runs one."""

import os

from storeledger import cli


def test_runs_a_job_and_writes(spark, root, scratch):
    out = os.path.join(scratch, "top")
    cli.main(["top_customers", os.path.join(root, "sf0.001"), "--out", out, "--param", "k=2"])
    assert spark.read.parquet(out).count() == 2
