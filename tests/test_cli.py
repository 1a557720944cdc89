"""Test the command-line interface."""

import pytest

from shopmill.cli import main
from shopmill.jobs import JOBS


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_rerunning_saved_report_leaves_stale_directory(
    spark, supplied_dir, tmp_path, capsys
):
    for _ in range(2):
        main(["run", "top_customers_per_nation", supplied_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 75

    capsys.readouterr()
    main(["stale", str(tmp_path / "result")])
    (stale_dir,) = capsys.readouterr().out.splitlines()
    assert stale_dir.startswith(f"{tmp_path}/_unused/result/replaced-")


@pytest.mark.usefixtures("spark")
def test_job_writes_its_tables_to_output_directory(supplied_dir, tmp_path, capsys):
    main(["run", "account_history", supplied_dir, str(tmp_path)])
    capsys.readouterr()
    main(["show", str(tmp_path / "history")])
    assert "valid_from" in capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_job_help_includes_docstring_summary(name, capsys):
    with pytest.raises(SystemExit):
        main(["run", name, "--help"])
    assert JOBS[name].__doc__.splitlines()[0] in capsys.readouterr().out


def test_options_are_passed_to_job(spark, supplied_dir, tmp_path):
    command = ["run", "arrival_lateness_profile", supplied_dir, str(tmp_path)]
    main([*command, "--wait-minutes", "5", "90"])
    result = spark.read.parquet(str(tmp_path / "result"))
    assert sorted(row.wait_minutes for row in result.collect()) == [5, 90]
