"""The command line lists jobs and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import ROOT, data_dir


def test_list_names_every_job():
    from aromalytics.jobs import JOBS

    out = subprocess.run([sys.executable, "-m", "aromalytics", "list"], cwd=ROOT, capture_output=True, text=True,
                         check=True, timeout=120).stdout
    assert {line.split()[0] for line in out.splitlines() if line.strip()} == set(JOBS)


def test_run_one_job(scratch):
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--conf spark.ui.enabled=false pyspark-shell")
    result = subprocess.run(
        [sys.executable, "-m", "aromalytics", "run", "top_growth_keywords", "--data", data_dir("sf0.001"),
         "--master", "local[2]", "--show", "5", "--out", os.path.join(scratch, "cli_out")],
        cwd=ROOT, capture_output=True, text=True, timeout=600, env=env)
    assert result.returncode == 0, result.stderr[-2000:]
    assert "keyword_term" in result.stdout and "written to" in result.stdout
