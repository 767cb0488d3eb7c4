"""In-process tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests import corner_shop
from tillworks.cli import main
from tillworks.sources.parquet import read_item_feed
from tillworks.streaming.feeds import ITEM_MESSAGES


@pytest.mark.parametrize(
    "arguments",
    [
        ["--report", "yearly", "2024-01-01", "2024-01-31"],
        ["--report", "daily", "01-01-2024", "2024-01-31"],
        ["--report", "daily", "2023-02-29", "2024-01-31"],
        ["--report", "daily", "2024-02-01", "2024-01-31"],
        ["--as-of", "soon"],
        ["--as-of", "2024-01-01 00:00:00+01:00"],
    ],
)
def test_invalid_arguments_exit_before_writing_output(tmp_path, arguments):
    export_dir = corner_shop.write_export(tmp_path / "export")
    output_dir = tmp_path / "out"
    with pytest.raises(SystemExit) as exc_info:
        main(
            ["refresh", "--input", export_dir, "--output", str(output_dir), *arguments]
        )
    assert exc_info.value.code == 2
    assert not output_dir.exists()


def test_second_refresh_overwrites_all_outputs(spark, tmp_path, capsys):
    export_dir = corner_shop.write_export(tmp_path / "export")
    output_dir = str(tmp_path / "out")
    command = [
        "refresh",
        "--input",
        export_dir,
        "--output",
        output_dir,
        "--as-of",
        "2024-01-25",
    ]
    assert main([*command, "--report", "monthly", "2024-01-01", "2024-01-31"]) == 0
    assert "Max Dslr Camera 2" in capsys.readouterr().out

    header, first_order, *_ = corner_shop.FILES["orders.csv"].splitlines(keepends=True)
    (tmp_path / "export" / "orders.csv").write_text(header + first_order)
    assert main(command) == 0
    assert (
        spark.read.csv(f"{output_dir}/cleaned/order_items.csv", header=True).count()
        == 1
    )
    assert spark.read.parquet(f"{output_dir}/quality/offending_ids").count() == 4 + 11
    assert spark.read.parquet(f"{output_dir}/analyses/revenue_by_category").count() == 1
    assert spark.read.parquet(f"{output_dir}/report").isEmpty()


def test_subcommands_run_individually(spark, tmp_path, capsys):
    export_dir = corner_shop.write_export(tmp_path / "export")
    output_dir = str(tmp_path / "out")
    store_args = ["--store", f"{output_dir}/store"]
    assert main(["clean", "--input", export_dir, "--output", output_dir]) == 0
    assert main(["load", "--output", output_dir, "--all-or-nothing"]) == 0
    for command in ("audit", "export", "mart"):
        assert main([command, *store_args, "--output", f"{tmp_path}/{command}ed"]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/marted/order_lines/order_month=2024-01").count()
        == 5
    )

    capsys.readouterr()
    report_args = ["--report", "weekly", "2024-01-01", "2024-01-31", "--by-period"]
    assert main(["report", *store_args, *report_args]) == 0
    stdout = capsys.readouterr().out
    assert "-21700.0" in stdout and "2024-01-29" in stdout

    assert main(["sql", *store_args, "SELECT sum(unit_price) FROM order_items"]) == 0
    assert "13149.99" in capsys.readouterr().out
    assert main(["profile", "--input", export_dir]) == 0
    assert "Mini Novel" in capsys.readouterr().out
    assert (
        main(["compare", "--input", export_dir, *store_args, "--output", output_dir])
        == 0
    )
    assert spark.read.parquet(f"{output_dir}/row_changes").isEmpty()
    assert main(["publish", "--input", export_dir, "--output", output_dir]) == 0

    (tmp_path / "export" / "orders.csv").write_text("id,status\n")
    assert main(["clean", "--input", export_dir, "--output", output_dir]) == 1
    assert "orders.csv: missing_column" in capsys.readouterr().err


def test_query_result_is_written_under_query_name(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "top_customers",
                "--input",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top_customers").count() == 10


def test_stream_processes_available_data_and_stops(
    spark, awkward_dir, tmp_path, capsys
):
    ITEM_MESSAGES.deliver(read_item_feed(spark, awkward_dir), f"{tmp_path}/in")
    command = [
        "stream",
        "category_revenue",
        "--input",
        f"{tmp_path}/in",
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit):
        main(command)
    assert main([*command, "--store", awkward_dir]) == 0
    assert "Garden" in capsys.readouterr().out
