"""The command-line entry point."""

import os
import tempfile

from touchline.__main__ import available_jobs, main
from touchline.sources.storage import shared_folder


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"campaign_mart", "refresh_dashboard", "streaming_campaign_mart", "visitors_daily"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job_and_writes_its_result(spark, odd_dir):
    out = os.path.join(shared_folder(spark), "tests", "cli-" + os.path.basename(tempfile.mkdtemp()))
    assert main(["visitors_daily", odd_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 31
