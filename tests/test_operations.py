"""Tests for activity ingestion, the scheduled daily run and the CLI."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallydesk import cli
from tallydesk.functions.dates import Period
from tallydesk.plans.operations.daily_run import JobStatus, scheduled_reports_run
from tallydesk.sources.activity import ActivityStore
from tallydesk.sources.tables import (
    CHECK_EVERY_READ,
    SchemaError,
    check_tables,
    read_table,
)
from tallydesk.streaming.links import LiveProductsStream
from tests.support import (
    embedded_database,
    make_df,
    collect_sorted,
    table,
    write_tables,
)

MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)


@pytest.fixture(autouse=True)
def without_command_line_settings(spark):
    """Unset the CLI's Spark config after each test, since all tests share one session."""
    yield
    spark.conf.unset(CHECK_EVERY_READ)


def feed(spark, *rows: tuple):
    return table(
        spark,
        "activity",
        *[dict(zip(["activity_id", "activity_date", "source"], row)) for row in rows],
    )


def test_late_rows_go_to_their_date_partition_and_reload_is_idempotent(spark, tmp_path):
    store = ActivityStore(spark, str(tmp_path))
    store.load(
        feed(spark, (1, MONDAY, "gts"), (1, MONDAY, "gts"), (2, None, None)), "first"
    )
    for _ in range(2):
        store.load(
            feed(spark, (3, TUESDAY, "ga"), (4, MONDAY, "ga"), (5, MONDAY, None)),
            "second",
        )

    monday_df = store.read_days(Period(MONDAY, TUESDAY))
    assert collect_sorted(monday_df, "activity_id") == [(1,), (1,), (4,)]
    assert all("2024-04-01" in file for file in monday_df.inputFiles())
    assert collect_sorted(store.quarantine.read(), "activity_id", "reason") == [
        (2, "no_date"),
        (5, "no_source"),
    ]


def test_load_reads_input_once_for_table_and_quarantine(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    input_df = feed(spark, (1, MONDAY, "gts"), (2, None, "ga"), (3, TUESDAY, None))
    ActivityStore(spark, str(tmp_path)).load(
        input_df.mapInArrow(count_rows, input_df.schema), "first"
    )
    assert rows_read.value == 3


@pytest.mark.parametrize("load_id", ["2024/04 a=b", ""])
def test_invalid_rows_are_quarantined_unchanged_and_excluded_from_table(
    spark, tmp_path, load_id
):
    store = ActivityStore(spark, str(tmp_path))
    valid_row = (1, MONDAY, "")
    invalid_rows = [
        (2, None, "ga"),
        (3, None, None),
        (4, TUESDAY, None),
        (4, TUESDAY, None),
    ]
    input_df = feed(spark, valid_row, *invalid_rows).withColumn(
        "extra", col("activity_id") * 10
    )
    store.load(input_df, load_id)
    assert list(store.table.locations()) == [("2024-04-01", load_id)]
    assert store.table.read().dtypes == [*input_df.dtypes, ("load_id", "string")]
    assert store.quarantine.read().dtypes == [
        ("load_id", "string"),
        *input_df.dtypes,
        ("reason", "string"),
    ]
    assert collect_sorted(store.table.read().drop("load_id")) == collect_sorted(
        input_df.filter("activity_id = 1")
    )
    assert collect_sorted(
        store.quarantine.read_run(load_id).drop("reason")
    ) == collect_sorted(input_df.filter("activity_id > 1"))
    assert (
        collect_sorted(store.quarantine.read(), "reason")
        == [("no_date",)] * 2 + [("no_source",)] * 2
    )

    for rows, expected_counts in (
        (invalid_rows, (0, 4)),
        ([valid_row], (1, 0)),
        ([], (0, 0)),
    ):
        store.load(feed(spark, *rows), load_id)
        assert (
            store.table.read().count(),
            store.quarantine.read().count(),
        ) == expected_counts


def test_load_with_invalid_schema_writes_nothing(spark, tmp_path):
    with pytest.raises(SchemaError):
        ActivityStore(spark, str(tmp_path)).load(feed(spark).drop("page"), "first")
    assert not list(tmp_path.iterdir())


def test_running_status_replaces_previous_success(spark, tmp_path):
    status = JobStatus(spark, str(tmp_path), "clicks")
    for run_stamp in ("20240423_0900", "20240424_0900"):
        with status.recording(run_stamp):
            assert status.current() == "running"
        assert status.history.latest() == {"status": "success", "run_stamp": run_stamp}


def test_cli_lists_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions.keys() == {*cli.discover_queries(), *cli.STREAM_JOBS}
    assert all(description.endswith(".") for description in descriptions.values())


def test_readme_lists_every_query_and_streaming_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in (*cli.discover_queries(), *cli.STREAM_JOBS)
        if f"- `{name}`: " not in readme
    ] == []


def test_cli_runs_query(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", products=[(1, "MarginLoan", "A", 1, "Big Bank", None, None)]
    )
    path_args = [
        "--data",
        data_dir,
        "--output",
        str(tmp_path / "out"),
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(
        ["run", "product_page_urls", *path_args, "--base-url", "https://site.test"]
    )
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted(saved_df, "product_page_link") == [
        ("site.test/margin-loans/big-bank",)
    ]


def test_cli_runs_streaming_job(spark, tmp_path):
    version = (1, 1, "HomeLoan", 8, 1, datetime(2024, 4, 1))
    table(spark, "link_versions", version).write.parquet(str(tmp_path / "feed"))
    path_args = [
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path),
        "--feed",
        str(tmp_path / "feed"),
    ]
    cli.main(["stream", "live_products", *path_args])
    job = LiveProductsStream(spark, str(tmp_path / "streams" / "live_products"))
    assert collect_sorted(job.result(), "product_id", "gts_live") == [(8, "yes")]


def test_cli_fetches_table_with_declared_schema(spark, tmp_path):
    credits = [(None, 1), (1, None), (7, 2), (7, 2)]
    url = embedded_database(
        make_df(spark, "cms_page_id int, cms_author_id int", credits), "credits"
    )
    (tmp_path / "database.json").write_text(json.dumps({"url": url, "connections": 2}))
    source_args = ["--database", str(tmp_path / "database.json"), "--source", "credits"]
    cli.main(["fetch", "cms_authors_pages", "--data", str(tmp_path), *source_args])
    check_tables(spark, str(tmp_path), "cms_authors_pages")
    assert (
        collect_sorted(read_table(spark, str(tmp_path), "cms_authors_pages")) == credits
    )


def test_cli_prints_partition_locations(spark, tmp_path, capsys):
    store = ActivityStore(spark, str(tmp_path))
    store.load(feed(spark, (1, MONDAY, "gts")), "first")
    cli.main(["locate", "--output", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [
        f"activity\t2024-04-01, first\t{store.table.locations()['2024-04-01', 'first']}",
        "activity_quarantine\tfirst\t(empty)",
    ]


def test_date_settings_are_derived_from_run_time():
    command = [
        "run",
        "change_worklist",
        "--data",
        "in",
        "--output",
        "out",
        "--run-time",
        "2031-07-15 16:30",
    ]
    settings = cli.build_settings(cli.build_parser().parse_args(command))
    assert (settings.as_of, settings.initial_cursor) == (
        date(2031, 7, 15),
        datetime(2031, 7, 1),
    )
    assert settings.scheduled_time.hour == 9
