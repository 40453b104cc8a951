"""The job catalog and the command line."""

import inspect

from carebase.__main__ import main
from carebase.catalog import JOBS


REQUIRED = {"find_patients_by_name": {"name"}}


def test_every_job_takes_spark_and_a_folder():
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "base_dir"], name
        required = {p.name for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty}
        assert required == {"spark", "base_dir"} | REQUIRED.get(name, set()), name


def test_command_line_runs_a_report(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "top")
    assert main(["run", "top_departments", "--input", sf0001, "--output", out, "--param", "k=5"]) == 0
    from carebase.sources.sinks import read_latest
    assert read_latest(spark, out, "top_departments").count() == 5
    assert main(["list"]) == 0
    assert "top_departments(k)" in capsys.readouterr().out
