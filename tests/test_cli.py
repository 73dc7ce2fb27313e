"""Tests for the CLI, run against the shared test SparkSession."""

from pathlib import Path

import pytest

from tests import made_up
from txnrisk.cli import jobs, main
from txnrisk.plans import study
from txnrisk.storage.batches import read_latest


def test_every_job_is_listed_and_described_in_the_readme(capsys):
    main(["list"])
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert listed_jobs == list(jobs()) and "roc_auc" in listed_jobs
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_run_saves_job_result(spark, small_tables, tmp_path):
    main(
        [
            "run",
            "split_counts",
            "--tables",
            small_tables,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


def test_rejects_output_option_for_job_that_writes_no_output(small_tables):
    with pytest.raises(SystemExit):
        main(["run", "roc_auc", "--tables", small_tables, "--output", "unused"])


@pytest.mark.parametrize(
    ("command", "shown"), [("load", "export.csv"), ("watch", "2025-03-03")]
)
def test_load_and_watch_ingest_input_directory(spark, tmp_path, capsys, command, shown):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "export.csv").write_text(
        f'"{made_up.HEADER}"\n"{made_up.make_csv_line()}"\n'
    )
    main([command, str(input_dir), "--wrapped", "--output", str(tmp_path / "output")])
    assert shown in capsys.readouterr().out


def write_semicolon_csv(directory) -> str:
    lines = [
        made_up.HEADER,
        *(
            made_up.make_csv_line(**row)
            for row in made_up.generate_learnable_payments(300)
        ),
    ]
    (directory / "export.csv").write_text("\n".join(lines).replace(",", ";"))
    return str(directory / "export.csv")


def test_report_accepts_delimiter_and_min_info_gain(spark, tmp_path):
    csv_path = write_semicolon_csv(tmp_path)
    output_dir = f"{tmp_path}/reports"
    main(
        [
            "report",
            csv_path,
            "--output",
            output_dir,
            "--sep",
            ";",
            "--min-info-gain",
            "5",
        ]
    )
    assert (
        sum(row.value for row in read_latest(spark, f"{output_dir}/split").collect())
        == 300
    )
    assert [
        row.value for row in read_latest(spark, f"{output_dir}/importance").collect()
    ] == [0] * 4


def test_study_saves_auxiliary_tables(spark, tmp_path, monkeypatch):
    required_runs = {name: study.RUNS[name] for name in ("auc_tvs1_rf", "auc_tvs_lr")}
    monkeypatch.setattr(study, "RUNS", required_runs)
    monkeypatch.setattr(
        study, "FAMILIES", [search.family for search, _ in required_runs.values()]
    )
    main(
        [
            "study",
            write_semicolon_csv(tmp_path),
            "--sep",
            ";",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("saved/*")
    }
    assert row_counts == {
        "test_aucs": 2,
        "validations": 1,
        "split": 2,
        "importance": 4,
        "confusion": 6,
    }
