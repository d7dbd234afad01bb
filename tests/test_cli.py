"""Tests for the command-line interface."""

import pytest

from gleanery import cli
from gleanery.sources.credentials import ApiKeyService
from gleanery.sources.services import Endpoint
from gleanery.streaming.runner import TriggerConfig


def parse(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_runs_job_with_cli_options(spark, tables, output, capsys):
    source = tables(
        form_submits=[{"submit_id": 1, "form": "purchase", "quantity": "3"}]
    )
    options = ["--source", source, "--output", output, "--result", f"{output}/result"]
    cli.main(["purchase_totals", *options, "--unit-price", "7"])
    assert "金額：21" in capsys.readouterr().out
    assert spark.read.parquet(f"{output}/result").first().total == 21


def test_parses_structured_options_as_json():
    assert parse('listing_search --source s --layouts ["1K"]').layouts == ["1K"]
    assert parse("decision_surface --source s --points").points is True
    stream_args = parse(
        'ocr_inbox_stream --source s --output o --pace {"files_per_batch":5}'
    )
    assert stream_args.pace == TriggerConfig(files_per_batch=5)
    route_args = parse(
        'tour_routes --source s --output o --service {"url":"https://r.example"}'
    )
    assert route_args.service == Endpoint("https://r.example")
    services_json = '{"shop":{"endpoint":"e","key_parameter":"k","key_name":"N"}}'
    search_args = parse(
        f"search_services --source s --output o --services {services_json}"
    )
    assert search_args.services == {"shop": ApiKeyService("e", "k", "N")}


def test_output_option_is_required_for_jobs_that_write(capsys):
    with pytest.raises(SystemExit):
        parse("listing_scrape --source s")
    assert "--output" in capsys.readouterr().err


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and name in capsys.readouterr().out
