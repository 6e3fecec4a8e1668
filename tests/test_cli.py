import subprocess
import sys
from pathlib import Path

import pytest

from weir.__main__ import main
from weir.jobs import table_jobs

REPO = str(Path(__file__).resolve().parents[1])


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in table_jobs())


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "/nowhere"])


def test_run_writes_a_result(sf0001, tmp_path):
    out = tmp_path / "fpga"
    subprocess.run(
        [sys.executable, "-m", "weir", "run", "fpga_occupancy", sf0001, "--out", str(out), "--format", "csv"],
        cwd=REPO, check=True, timeout=300, capture_output=True,
    )
    lines = "".join(p.read_text() for p in out.glob("part-*.csv")).splitlines()
    assert "FPGA,count" in lines
    assert len([line for line in lines if line and line != "FPGA,count"]) == 16
