"""Tests for building a source inventory and verifying a raw extract against its source."""

import re

import pytest

from skyledger.cli import main
from skyledger.jobs.audit import build_inventory, count_row_differences, verify_extract
from skyledger.operators import copies
from skyledger.sources.source import FileSource
from tests.comparison import collect_rows


@pytest.fixture
def source(spark, folder, table):
    routes = table("` Route_Code ` string", "it's", "it's", "R1", None)
    folder("source/OPS").write("ROUTES", routes)
    folder("source/OPS").write("select", table("n int"))
    folder("source/Planning").write("ROUTES", routes.limit(1))
    folder("source/Planning").write('Draft "B" `1` [x] {y}', routes)
    folder("source/SYSCAT").write("ROUTES", routes)
    return FileSource(spark, folder("source").root)


def test_inventory_counts_and_queries_every_user_table(source):
    query = "SELECT count(*) FROM each_table WHERE route_code = :code"
    assert collect_rows(
        build_inventory(source, query, {"code": "it's"}, needs=["route_code"])
    ) == [
        ("OPS", "ROUTES", 4, "route_code", 2),
        ("OPS", "select", 0, "n", None),
        ("Planning", 'Draft "B" `1` [x] {y}', 4, "route_code", 2),
        ("Planning", "ROUTES", 1, "route_code", 1),
    ]


def test_inventory_raises_when_source_has_no_user_tables(spark, folder):
    with pytest.raises(LookupError, match="No user table"):
        build_inventory(FileSource(spark, folder("nothing").root))


def test_cli_query_can_reference_any_catalog_table(spark, source, folder):
    query = (
        'SELECT count(*) + :more AS n FROM `Planning.ROUTES`, `Draft "B" ``1`` [x] {y}`'
    )
    options = ["--source", source.folder.root, "--to", folder("results").root]
    assert (
        main(["query", query, "--set", "more=10", *options], spark)
        == main(["inventory", *options], spark)
        == 0
    )
    assert collect_rows(folder("results").read("query")) == [(14,)]
    assert folder("results").read("inventory").count() == 4


def test_verify_extract_counts_missing_and_extra_rows(spark, folder, table):
    rows = [(1, "a"), (1, "a"), (1, "a"), (None, None), (2, "b")]
    names = ["same", "altered", "retyped", "absent"]
    folder("source").write_all(
        {name: table("N int, TEXT string", *rows) for name in names}
    )
    raw_tables = {
        "same": table("n int, text string", *reversed(rows)),
        "altered": table("n int, text string", (1, "a"), (None, None), (2, "b ")),
        "retyped": table("n bigint, text string", *rows),
    }
    folder("raw").write_all(raw_tables)
    assert collect_rows(
        verify_extract(FileSource(spark, folder("source").root), folder("raw"), names)
    ) == [
        ("same", "equal", 5, 5, 0, 0),
        ("altered", "rows_differ", 5, 3, 3, 1),
        ("retyped", "schema_differs", 5, 5, None, None),
        ("absent", "missing", 5, None, None, None),
    ]
    command = [
        "verify",
        "--source",
        folder("source").root,
        "--raw",
        folder("raw").root,
        "--tables",
    ]
    assert (
        main([*command, "same"], spark),
        main([*command, "same", "altered"], spark),
    ) == (0, 1)


@pytest.mark.parametrize(("rows", "tasks"), [(500_000, 2), (5_000_000, 20)])
def test_row_diff_scales_partitions_with_size_and_skips_partial_aggregation(
    spark, capsys, rows, tasks
):
    count_row_differences(spark.range(rows), spark.range(1, rows + 1)).explain()
    _, num_partitions, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(row#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert int(num_partitions) == tasks
    assert "Aggregate" not in pre_shuffle_plan


def test_verify_extract_is_exact_across_partitions(spark, folder, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 1000)
    folder("source").write(
        "tickets", spark.range(6000).selectExpr("if(id < 2000, NULL, id) AS id")
    )
    folder("raw").write(
        "tickets", spark.range(500, 6030).selectExpr("if(id < 2000, NULL, id) AS id")
    )
    result_df = verify_extract(
        FileSource(spark, folder("source").root), folder("raw"), ["tickets"]
    )
    assert collect_rows(result_df) == [("tickets", "rows_differ", 6000, 5530, 500, 30)]


def test_verify_extract_avoids_separate_count_scans(spark, folder, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 4000)
    df = spark.range(6000).selectExpr(
        "nullif(id DIV 2, 0) AS id", "if(id % 4 = 0, '', NULL) AS note"
    )
    empty_df = df.limit(0)
    folder("source").write_all(
        {"deduplicated": df, "emptied": df, "filled": empty_df, "empty": empty_df}
    )
    folder("raw").write_all(
        {
            "deduplicated": df.distinct(),
            "emptied": empty_df,
            "filled": df,
            "empty": empty_df,
        }
    )
    monkeypatch.setattr(type(df), "count", None)
    result_df = verify_extract(
        FileSource(spark, folder("source").root), folder("raw"), folder("raw").names()
    )
    assert collect_rows(result_df) == [
        ("deduplicated", "rows_differ", 6000, 4500, 1500, 0),
        ("emptied", "rows_differ", 6000, 0, 6000, 0),
        ("empty", "equal", 0, 0, 0, 0),
        ("filled", "rows_differ", 0, 6000, 0, 6000),
    ]


@pytest.mark.parametrize(
    "copies_by_side", [(200_000, 0), (0, 200_000), (100_000, 100_000)]
)
def test_skewed_row_on_either_or_both_sides_is_aggregated_before_shuffle(
    spark, capsys, copies_by_side
):
    input_dfs = (
        spark.range(400_000).selectExpr(f"if(id < {count}, NULL, id) AS id")
        for count in copies_by_side
    )
    diff_df = count_row_differences(*input_dfs)
    diff_df.explain()
    assert "partial_sum" in capsys.readouterr().out.split("REPARTITION_BY_NUM")[1]
    num_changed = max(copies_by_side) - min(copies_by_side)
    assert collect_rows(diff_df) == [(400_000, 400_000, num_changed, num_changed)]
