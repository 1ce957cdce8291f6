import re
from functools import wraps
from pathlib import Path
from unittest.mock import Mock

import pytest

from starcast import cli
from starcast.plans import facts_sql
from starcast.sources.csv_feeds import CsvOptions
from starcast.storage.tables import read_output
from tests.support import assert_same_rows, run_sql


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {"review_model_study", "score_request_stream"} <= set(
        capsys.readouterr().out.split()
    )
    assert not {"prepare", "load_exports"} & set(cli.jobs())


def test_runs_job_with_options(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "order_fact_table",
            small_dir,
            "--out-dir",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/copy",
        ]
    )
    expected = run_sql(small_dir, facts_sql.ORDER_FACT_TABLE)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/copy"), expected)
    assert_same_rows(read_output(spark, f"{tmp_path}/out/facts"), expected)


def test_parses_cli_options_into_job_arguments(monkeypatch):
    calls = []

    @wraps(cli.jobs()["review_model_study"])
    def record_call(spark, **kwargs):
        calls.append(kwargs)
        return Mock()

    monkeypatch.setattr(cli, "build_session", Mock())
    monkeypatch.setattr(cli, "jobs", lambda: {"study": record_call})
    cli.main(
        [
            "study",
            "in",
            "--max-fit-rows",
            "all",
            "--feed-paths",
            "shop_orders=a.csv",
            "--split-files",
        ]
    )
    assert calls == [
        {
            "data_dir": "in",
            "max_fit_rows": None,
            "csv": CsvOptions({"shop_orders": "a.csv"}, None, True),
        }
    ]


def test_first_readme_example_runs(spark, published, medium_dir, tmp_path, monkeypatch):
    example = re.search(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )[1]
    for name, folder in {
        "shop": medium_dir,
        "model": published.folder,
        "campaign": tmp_path,
    }.items():
        example = example.replace(f'"{name}/', f'"{folder}/')
    monkeypatch.setattr("starcast.session.build_session", lambda: spark)
    exec(example, namespace := {})
    assert namespace["audience"].count() > 0
