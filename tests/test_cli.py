"""Tests for the command-line interface."""

import logging
from datetime import date

import pytest

from stocklane.cli import build_parser, main
from stocklane.plans import discover_plans
from stocklane.sources.outputs import OutputFolder
from tests.compare import assert_rows
from tests.tables import make_clean_facts


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level(logging.INFO, "stocklane")


def test_every_plan_has_a_command_with_help(capsys):
    parser = build_parser()
    for name in discover_plans():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "-dir" in capsys.readouterr().out


def test_options_are_parsed_by_parameter_type():
    command = "po_line_upsert --input-dir raw --store-dir lines --cutoffs 2025-01-01 2025-07-01"
    assert build_parser().parse_args(command.split()).cutoffs == [
        date(2025, 1, 1),
        date(2025, 7, 1),
    ]


def test_job_requires_output_directories(capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["warehouse_refresh", "--input-dir", "raw"])
    assert "--marts-dir, --diagnostics-dir" in capsys.readouterr().err


def test_query_result_is_written_to_output_dir(spark, make_tables, tmp_path):
    options = f"--input-dir {make_tables(**make_clean_facts())} --year 2025 --output-dir {tmp_path} --output-format csv"
    assert main(["kpi_po_fill_rate", *options.split()], spark) == 0
    assert_rows(
        OutputFolder(spark, tmp_path).read("kpi_po_fill_rate"), [(2025, 10, 10, 1)]
    )


def test_threshold_fields_are_exposed_as_options(spark, make_tables, tmp_path):
    options = f"--input-dir {make_tables(**make_clean_facts())} --low-days 150 --output-dir {tmp_path}"
    assert main(["kpi_low_coverage", *options.split()], spark) == 0
    assert_rows(
        OutputFolder(spark, tmp_path).read("kpi_low_coverage"), [("202503", 1, 1, 1)]
    )


def test_missing_input_exits_with_code_2(spark, tmp_path, caplog):
    assert (
        main(
            [
                "mart_bridge",
                "--input-dir",
                str(tmp_path),
                "--output-dir",
                str(tmp_path),
            ],
            spark,
        )
        == 2
    )
    assert "missing table dim_date" in caplog.text


def test_invalid_option_value_exits_with_code_2(spark, make_tables, caplog):
    assert (
        main(
            [
                "open_po_backlog",
                "--input-dir",
                str(make_tables()),
                "--last-month",
                "202513",
            ],
            spark,
        )
        == 2
    )
    assert "202513" in caplog.text


def test_skipped_check_with_fail_on_warn_exits_with_code_1(
    spark, make_tables, tmp_path
):
    tables = make_tables(**make_clean_facts(), without=["fact_sales.channel_id"])
    assert (
        main(
            f"qa_report --input-dir {tables} --output-dir {tmp_path} --fail-on-warn".split(),
            spark,
        )
        == 1
    )
