import pytest

from stockwright.cli import build_parser, main
from stockwright.jobs import JOBS
from stockwright.sources.store import Store
from tests.tables import tuples


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_parsed_into_typed_arguments(spark, sample_dir, output_dir):
    date_args = ["--start", "2025-01-01", "--end", "2025-01-31"]
    main(
        [
            "best_selling_products",
            sample_dir,
            *date_args,
            "--limit",
            "2",
            "--result-dir",
            output_dir,
        ]
    )
    assert tuples(spark.read.parquet(output_dir), "sales_rank") == [(1,), (2,)]


def test_reload_accepts_input_and_output_dirs(spark, messy_dir, output_dir, capsys):
    main(["reload_dataset", messy_dir, "--output-dir", output_dir])
    assert "order_status_history" in capsys.readouterr().out
    assert min(tuples(Store(spark, output_dir).read("shop_orders"), "order_id")) == (1,)


def test_rejected_request_exits_with_error_and_prints_sqlstate(
    spark, messy_dir, capsys
):
    with pytest.raises(SystemExit, match="1"):
        main(["customer_orders", messy_dir, "--customer-id", "999"])
    assert "P0002: customer 999 does not exist" in capsys.readouterr().err
