"""The command-line refresh runs end to end, each time in a Spark process of its own."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from oracle import data_dir


@pytest.fixture(scope="module")
def root():
    return tempfile.mkdtemp(prefix="dimloom-cli-")


def refresh(root, run_date):
    """Run the command; for each target the rows stored afterwards and those inserted."""
    env = dict(
        os.environ,
        PYTHONPATH=str(Path(__file__).resolve().parents[1]),
        PYSPARK_SUBMIT_ARGS="--conf spark.ui.enabled=false pyspark-shell",
    )
    result = subprocess.run(
        [sys.executable, "-m", "dimloom", "refresh", "--sources", data_dir("sf0.001"), "--database", "cli_test",
         "--root", root, "--run-date", run_date],
        capture_output=True, text=True, env=env, timeout=600, cwd=tempfile.mkdtemp(prefix="dimloom-cli-"),
    )
    assert result.returncode == 0, result.stderr[-2000:]
    cells = [[c.strip() for c in line.split("|")] for line in result.stdout.splitlines() if line.startswith("|")]
    return {row[1]: (int(row[2]), int(row[3])) for row in cells if row[1].startswith(("dim_", "fact_"))}


def test_refresh_goes_on_from_the_stored_warehouse(root):
    first = refresh(root, "2024-05-01")
    assert set(first) == {"dim_employee", "dim_department", "dim_job", "dim_location", "dim_date",
                          "fact_employee_work", "fact_payroll"}
    # a new process has a new catalog, yet must find and keep the earlier rows
    assert refresh(root, "2024-07-05") == {target: (rows, 0) for target, (rows, _) in first.items()}
