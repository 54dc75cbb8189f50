"""End-to-end CLI tests, from source extraction to the dashboard."""

import shlex
import shutil

import pytest

from skyledger.cli import main
from skyledger.plans.registry import get_report_sql
from tests.comparison import assert_matches_sql, run_sql


@pytest.fixture
def skyledger(spark):
    return lambda command: main(shlex.split(command), spark)


def test_pipeline_runs_from_source_to_dashboard(skyledger, awkward_dir, folder, capsys):
    raw, processed, output = (
        f"--{tier} {folder(tier).root}" for tier in ("raw", "processed", "output")
    )
    assert skyledger(f"check-raw {raw}") == 1
    assert skyledger(f"extract --source {awkward_dir} {raw}") == 0
    assert skyledger(f"check-raw {raw}") == 0

    assert skyledger(f"clean {raw} {processed} --exclude tickets") == 0
    assert skyledger(f"resume {processed}") == 0
    assert "age_group" in capsys.readouterr().out
    assert skyledger(f"refresh {processed} {output}") == 0
    assert skyledger(f"check-outputs {output}") == 1
    assert skyledger(f"dashboard {processed} {output}") == 1

    assert skyledger(f"build {raw} {processed} {output}") == 0
    assert skyledger(f"check-outputs {output}") == 0
    panel_args = f"--continent Europe --panels top_routes --to {folder('page').root}"
    assert skyledger(f"dashboard {processed} {output} {panel_args}") == 0
    assert_matches_sql(
        folder("page").read("top_routes"),
        awkward_dir,
        get_report_sql("dashboard_top_routes"),
    )


def test_source_exploration_commands(skyledger, awkward_dir, folder, capsys):
    source = f"--source {awkward_dir}"
    results = folder("results")
    assert (
        skyledger(f"catalog {source}")
        == skyledger(f"preview airports {source} --rows 2")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "sysops" in stdout and "airports: 14 rows" in stdout

    query = "SELECT ticket_id FROM tickets WHERE departure >= :start AND price > :fare AND class = :cabin"
    param_args = "--set start=2025-10-10 --set fare=450 --set cabin=premium"
    assert skyledger(f"query '{query}' {param_args} {source} --to {results.root}") == 0
    condition = "departure >= '2025-10-10' AND price > 450 AND class = 'premium'"
    assert (
        skyledger(
            f'export tickets {source} --to {results.root} --columns ticket_id --where "{condition}"'
        )
        == 0
    )
    expected_sql = f"SELECT ticket_id FROM tickets WHERE {condition}"
    assert run_sql(awkward_dir, expected_sql).num_rows
    for name in ("query", "main_clean"):
        assert_matches_sql(results.read(name), awkward_dir, expected_sql)


def test_report_accepts_only_known_parameters(skyledger, awkward_dir, folder, caplog):
    command = f"report top_categories --raw {awkward_dir} --to {folder('results').root}"
    assert skyledger(f"{command} --set table=routes --set n=2") == 0
    assert folder("results").read("top_categories").count() == 8
    assert skyledger(f"{command} --set top=2") == 1
    assert "no parameter top" in caplog.text


def test_stream_processes_available_files_and_stops(
    skyledger, awkward_dir, tmp_path, folder
):
    (tmp_path / "arrivals").mkdir()
    shutil.copy(f"{awkward_dir}/tickets.parquet", tmp_path / "arrivals")
    path_args = f"--arrivals {tmp_path}/arrivals --checkpoint {tmp_path}/progress --to {tmp_path}/live"
    assert skyledger(f"stream route-daily-revenue {path_args}") == 1
    assert skyledger(f"stream monthly-revenue {path_args}") == 0
    result_df = (
        folder("live")
        .read("revenue_by_month")
        .select("year", "month", "n_tickets", "total_revenue")
    )
    assert_matches_sql(result_df, awkward_dir, get_report_sql("revenue_by_month"))
