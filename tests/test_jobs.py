"""Tests for the batch jobs: datasets written, datasets left unmodified, and restart behaviour."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.dashboard import DashboardFilters, filter_options
from skyledger.jobs.build import (
    build_dashboard_data,
    refresh_flight_outputs,
    resume_from_checkpoints,
)
from skyledger.jobs.clean import clean_folder
from skyledger.jobs.extract import export_table, extract
from skyledger.jobs.inspection import check_raw_files
from skyledger.jobs.outputs import (
    check_outputs,
    load_outputs,
    publish_all,
    validate_output,
)
from skyledger.jobs.serve import PreparedData
from skyledger.plans.registry import get_report_sql
from skyledger.schemas import MASTER_TABLE, OUTPUT_COLUMNS, RAW_TABLES, REVENUE_OUTPUTS
from skyledger.sources.folder import READ_ERRORS, Folder, MissingDatasetError
from skyledger.sources.source import FileSource
from tests.comparison import (
    assert_matches_sql,
    collect_row_counts,
    collect_rows,
    collect_values,
)


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    """Build twice, overwriting the first run, and return the processed folder, output folder and build result."""
    raw = Folder(spark, awkward_dir)
    processed, output = (
        Folder(spark, tmp_path_factory.mktemp(layer))
        for layer in ("processed", "output")
    )
    build_dashboard_data(raw, processed, output)
    return processed, output, build_dashboard_data(raw, processed, output)


@pytest.fixture
def damaged(folder, awkward_dir):
    """Return a raw folder with a truncated passengers file and no routes file."""
    raw = folder("raw")
    shutil.copytree(
        awkward_dir, raw.root, ignore=shutil.ignore_patterns("routes.*", "catalog*")
    )
    passengers_path = Path(raw.path("passengers"))
    passengers_path.write_bytes(passengers_path.read_bytes()[:500])
    return raw


def get_modification_times(path):
    return {
        file: file.stat().st_mtime_ns for file in (Path(path), *Path(path).rglob("*"))
    }


def copy_datasets(source, target, *names):
    for name in names:
        shutil.copytree(source.path(name), target.path(name))
    return target


def test_check_raw_files_reports_each_table_without_modifying_files(damaged):
    mtimes = get_modification_times(damaged.root)
    results = {row.table: row for row in check_raw_files(damaged).collect()}
    assert [row.status for row in results.values()] == [
        "ok",
        "ok",
        "ok",
        "needs_repull",
        "missing",
        "ok",
    ]
    assert results["airports"][2:] == (14, 9, None)
    assert results["routes"][2:] == (None, None, "file does not exist")
    assert results["passengers"].issue
    assert get_modification_times(damaged.root) == mtimes


def test_extract_resumes_and_skips_source_once_complete(
    spark, damaged, awkward_dir, folder
):
    source = FileSource(spark, awkward_dir)
    tickets_mtimes = get_modification_times(damaged.path("tickets"))
    copied = extract(source, damaged).copied
    assert sorted(copied) == ["passengers", "routes"]
    assert collect_row_counts(damaged.read("passengers")) == collect_row_counts(
        source.table("passengers")
    )
    assert get_modification_times(damaged.path("tickets")) == tickets_mtimes

    rerun = extract(FileSource(spark, folder("unreachable").root), damaged)
    assert not rerun.copied and tuple(rerun.paths) == RAW_TABLES


def test_extract_and_export_do_not_overwrite_source(spark, damaged, tmp_path):
    (tmp_path / "link").symlink_to(damaged.root)
    source = FileSource(spark, f"file://{tmp_path}/link/")
    mtimes = get_modification_times(damaged.root)
    with pytest.raises(ValueError, match="source itself"):
        extract(source, damaged, again=True)
    with pytest.raises(ValueError, match="replace the source"):
        export_table(source, "TICKETS", damaged, name="tickets")
    assert get_modification_times(damaged.root) == mtimes


def test_failed_extract_is_not_committed(spark, folder):
    class FailingFileSource(FileSource):
        def table(self, name):
            return super().table(name).where("assert_true(id < 90) IS NULL")

    source_folder = folder("source")
    raw = folder("raw")
    source_folder.write("tickets", spark.range(100, numPartitions=4))
    with pytest.raises(READ_ERRORS):
        extract(FailingFileSource(spark, source_folder.root), raw, ["tickets"])
    assert collect_values(check_raw_files(raw, ["tickets"]), "status") != ["ok"]
    assert not raw.is_committed("tickets")


def test_clean_folder_handles_excluded_and_unreadable_tables(damaged, folder):
    result = clean_folder(
        damaged,
        folder("processed"),
        exclude=["tickets", "flights"],
        skip_unreadable=True,
    )
    assert [*result.skipped] == ["passengers"]
    assert folder("processed").names() == ["airplanes_clean", "airports_clean"]
    with pytest.raises(READ_ERRORS):
        clean_folder(damaged, folder("processed"), exclude=["tickets", "flights"])


def test_build_writes_nothing_when_input_is_corrupt(damaged, folder):
    with pytest.raises(READ_ERRORS):
        build_dashboard_data(damaged, folder("processed"), folder("output"))
    assert folder("processed").is_empty() and folder("output").is_empty()


def test_strict_build_fails_on_join_fan_out(spark, awkward_dir, folder, caplog):
    with pytest.raises(ValueError, match="flights to routes"):
        build_dashboard_data(
            Folder(spark, awkward_dir),
            folder("processed"),
            folder("output"),
            strict=True,
        )
    assert "Join 'flights to routes' turns" in caplog.text
    assert folder("processed").is_empty() and folder("output").is_empty()


def test_build_writes_expected_datasets_excluding_tickets(built):
    processed, output, build_result = built
    assert processed.names() == sorted(
        [
            MASTER_TABLE,
            *(f"{table}_clean" for table in RAW_TABLES if table != "tickets"),
        ]
    )
    assert output.names() == sorted(OUTPUT_COLUMNS)
    assert len(build_result.join_checks) == 5 and not build_result.missing_outputs


def test_resume_rebuilds_master_table_from_checkpoints_only(built, folder, table):
    processed = copy_datasets(
        built[0], folder("processed"), "flights_clean", "routes_clean"
    )
    with pytest.raises(ValueError, match="airplanes, airports"):
        resume_from_checkpoints(processed)
    copy_datasets(built[0], processed, "airplanes_clean", "airports_clean")
    processed.write("crews_clean", table("distance int", 5))
    assert resume_from_checkpoints(processed)["crews"].columns == ["distance"]
    assert collect_row_counts(processed.read(MASTER_TABLE)) == collect_row_counts(
        built[0].read(MASTER_TABLE)
    )


def test_refresh_rewrites_flight_outputs_from_master_table_only(built, folder):
    output = copy_datasets(built[1], folder("output"), "revenue_by_class")
    revenue_mtimes = get_modification_times(output.path("revenue_by_class"))
    with pytest.raises(MissingDatasetError, match=MASTER_TABLE):
        refresh_flight_outputs(folder("processed"), output)
    refreshed = refresh_flight_outputs(
        copy_datasets(built[0], folder("processed"), MASTER_TABLE), output
    )
    assert set(refreshed) == set(OUTPUT_COLUMNS) - set(REVENUE_OUTPUTS)
    assert collect_row_counts(refreshed["fleet_usage"]) == collect_row_counts(
        built[1].read("fleet_usage")
    )
    assert get_modification_times(output.path("revenue_by_class")) == revenue_mtimes


def test_outputs_are_validated_before_any_is_written(built, folder):
    valid_outputs = load_outputs(built[1])
    monthly_df = valid_outputs["revenue_by_month"].withColumn("note", F.lit("more"))
    assert validate_output(monthly_df, "revenue_by_month") is monthly_df
    with pytest.raises(KeyError, match="scores"):
        validate_output(monthly_df, "scores")
    with pytest.raises(ValueError, match="class, avg_ticket_price"):
        publish_all(
            folder("output"),
            {"revenue_by_month": monthly_df, "revenue_by_class": monthly_df},
        )
    assert folder("output").is_empty()


def test_check_outputs_reports_each_status(built, folder, table):
    output = copy_datasets(built[1], folder("output"), "revenue_by_month")
    output.write_all(
        {
            "flights_by_continent": table("total_flights int", 1),
            "scores": table("n int"),
        }
    )
    results = {row.output: row[1:] for row in check_outputs(output).collect()}
    assert results["revenue_by_month"][:2] == ("ok", None)
    assert results["flights_by_continent"] == (
        "missing_columns",
        "origin_continent,total_distance_km",
        1,
    )
    assert results["scores"] == ("unknown", None, 0)
    assert results["fleet_usage"] == ("missing", None, None)
    with pytest.raises(ValueError, match="origin_continent"):
        load_outputs(output, ["flights_by_continent"])


def test_prepared_data_error_lists_all_missing_datasets(built, folder):
    with pytest.raises(
        MissingDatasetError, match=f"{MASTER_TABLE}, revenue_by_route, revenue_by_class"
    ):
        PreparedData.open(
            folder("processed"),
            copy_datasets(built[1], folder("output"), "revenue_by_month"),
        )


def test_page_reads_only_prepared_data(built, awkward_dir):
    page = PreparedData.open(*built[:2]).page(DashboardFilters(continent="Europe"))
    assert not any(
        awkward_dir in file for panel in page.values() for file in panel.inputFiles()
    )
    for panel_name in (
        "filter_options",
        "top_routes",
        "aircraft_maintenance",
        "route_revenue_detail",
    ):
        assert_matches_sql(
            page[panel_name], awkward_dir, get_report_sql(f"dashboard_{panel_name}")
        )


def test_preaggregated_master_table_produces_same_page(built):
    prepared = PreparedData.open(*built[:2])
    preaggregated = prepared.condensed()
    assert preaggregated.master.count() < prepared.master.count()
    for actual_df, expected_df in zip(
        preaggregated.page().values(), prepared.page().values()
    ):
        assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_filter_with_no_matches_populates_only_unfiltered_panels(built):
    page = PreparedData.open(*built[:2]).page(DashboardFilters(continent="Antarctica"))
    non_empty_panels = [name for name, panel in page.items() if collect_rows(panel)]
    assert non_empty_panels == ["filter_options", "monthly_revenue", "cabin_revenue"]


def test_filter_on_missing_column_has_no_options_and_no_effect(built):
    master_df = built[0].read(MASTER_TABLE).drop("origin_continent")
    assert set(collect_values(filter_options(master_df), "filter")) == {
        "route_distance_band",
        "airplane_model_family",
    }
    assert (
        DashboardFilters(continent="Asia").view(master_df).count() == master_df.count()
    )


@pytest.mark.parametrize("bars", [4, 31])
def test_page_rejects_out_of_range_top_n(built, bars):
    with pytest.raises(ValueError, match="from 5 to 30"):
        PreparedData.open(*built[:2]).page(top_n=bars)
