"""The command-line entry point runs a job and writes its result."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_writes_job_result(data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/workload"
    tables = f"{data_dir}/sf0.001"
    subprocess.run(
        [sys.executable, "-m", "teamload", "lead_workload", tables, "--master", "local[2]", "--out", out],
        cwd=ROOT, check=True, capture_output=True, timeout=600,
    )
    result = pq.read_table(out)
    users = pq.read_table(f"{tables}/users.parquet").to_pydict()
    assert result.column_names == ["chef_id", "company_id", "charge"]
    assert result.num_rows == sum(1 for r in users["role"] if r == "CHEF")
