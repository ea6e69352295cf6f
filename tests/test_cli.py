"""Tests for the command-line interface, using synthetic input files."""

import json
import re

import pytest

from millrace.cli import main
from millrace.plans.inputs import EMPLOYEE_SCHEMA
from millrace.sources.table import create_literal_df
from tests.compare import assert_rows_equal


def test_all_jobs_support_rerun_replace_and_sql_queries(
    spark, upload, tmp_path, awkward_tables, capsys
):
    report = {
        "companies": {"A": {"regions": {"n": {"products": {"laptop": {"revenue": 1}}}}}}
    }
    upload(
        {
            "workforce/a.csv": "header\nE1,Ada,Lind,Lab,1,2020-01-01,A-B\n",
            "purchases/a.json": json.dumps(
                [{"region": "North", "totalsales": 2}] * 3, indent=1
            ),
            "company-sales/a.json": json.dumps(report, indent=1),
            "products/product_fulldata.csv": "header\nP1,Kettle,,,,,\nP1,Pan,,,,,\n",
        }
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", "cli_"]
    run_args = [
        "run",
        *warehouse_args,
        "--whole-file-json",
        f"--recovery={awkward_tables}/employee_raw.parquet",
    ]
    run_args += [f"--{stage.name}={stage}" for stage in (tmp_path / "stage").iterdir()]

    outputs = []
    for arguments in (run_args, run_args, [*run_args, "--replace"]):
        main(arguments)
        outputs.append(capsys.readouterr().out.replace(" ", ""))
    assert len(set(outputs)) == 1
    for line in ("purchases|customer_flatten|3", "product_src|2", "product_tgt|1"):
        assert f"|{line}|" in outputs[0]

    upload({"products/product_fulldata.csv": "header\n"})
    main([*run_args, "--replace"])
    assert "|product_tgt|0|" in capsys.readouterr().out.replace(" ", "")

    warehouse_args[-1] = "reader_"
    main(
        [
            "sql",
            *warehouse_args,
            "SELECT * FROM reader_purchases_top_region",
            f"--output={tmp_path}/top",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/top"), [("North", 6.0)])
    assert spark.sql("SHOW VIEWS LIKE 'reader_*'").count() == 15
    main(
        [
            "sql",
            *warehouse_args,
            "SELECT full_name FROM reader_workforce_reports.top_earners",
        ]
    )
    assert "Ada Lind" in capsys.readouterr().out


def test_predefined_queries_are_listed_and_run_by_name(
    spark, empty_tables, tmp_path, capsys
):
    main(["list-queries"])
    assert re.search(
        r"^long_tenure_count +The number of", capsys.readouterr().out, re.MULTILINE
    )
    main(["query", "long_tenure_count", empty_tables, f"--output={tmp_path}/count"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/count"), [(0,)])
    with pytest.raises(SystemExit):
        main(["query", "short_tenure_count", empty_tables])


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run"], "at least one job"),
        (
            ["run", "--replace", "--products", "no-such-stage"],
            "no-such-stage does not exist",
        ),
        (["sql", "SELECT 1"], "warehouse does not exist"),
    ],
)
def test_invalid_arguments_exit_before_any_write(
    spark, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        main([*arguments, "--warehouse", str(tmp_path / "warehouse")])
    assert message in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_load_and_recovery_subcommands_run_step_by_step(
    spark, upload, tmp_path, capsys
):
    def run_and_get_last_line(*arguments):
        main(list(map(str, arguments)))
        return capsys.readouterr().out.splitlines()[-1]

    warehouse_args = ["--warehouse", tmp_path / "warehouse", "--prefix", "steps_"]
    stage = tmp_path / "stage"
    assert run_and_get_last_line("list-stage", stage) == "0 rows"
    upload(
        {"a/one.csv": "header\nP1,,,,,,\n", "two.csv": "header\nP2,,,,,,\nP3,,,,,,\n"}
    )
    assert run_and_get_last_line("list-stage", stage) == "2 rows"
    assert (
        run_and_get_last_line("load-products", *warehouse_args, stage, "--name=one.csv")
        == "1 rows"
    )
    assert run_and_get_last_line("load-products", *warehouse_args, stage) == "3 rows"

    employees_df = create_literal_df(
        spark, [(key, *[None] * 5) for key in ("E1", "E2", "E2")], EMPLOYEE_SCHEMA
    )
    employees_df.write.parquet(str(tmp_path / "staff"))
    assert (
        run_and_get_last_line(
            "fill", *warehouse_args, tmp_path / "staff", "--statement-id=a"
        )
        == "3 rows after a"
    )
    count, delete_id = run_and_get_last_line(
        "delete", *warehouse_args, "employee_id = 'E2'"
    ).split(" rows after ")
    assert count == "1"
    assert run_and_get_last_line("read-before", *warehouse_args, delete_id) == "3 rows"
    assert run_and_get_last_line("restore", *warehouse_args, delete_id).startswith(
        "3 rows after "
    )
    assert (
        run_and_get_last_line("expire-history", *warehouse_args, "--days=0") == "3 rows"
    )
    assert "/employee_changes/v000000001/" in run_and_get_last_line(
        "list-expired", *warehouse_args, "--hours=0"
    )
    with pytest.raises(SystemExit):
        run_and_get_last_line("read-before", *warehouse_args, delete_id)
    assert "has expired" in capsys.readouterr().err
