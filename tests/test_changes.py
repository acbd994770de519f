"""Tests for the change report's worklist, cursor and failure recovery."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tallydesk.plans.catalog.products import master_list
from tallydesk.plans.changes.history import current_fields_table, merge_current_fields
from tallydesk.plans.changes.logs import (
    NOTIFICATION_SCHEMA,
    ChangeLogs,
    read_text_log,
    recover_cursor,
)
from tallydesk.plans.changes.report import (
    RUN_SCHEMA,
    ChangeInputs,
    get_current_cursor,
    run_change_report,
)
from tallydesk.plans.changes.worklist import BY_ID, BY_NAME, build_worklist
from tallydesk.settings import DEFAULTS
from tests.support import Stop, make_df, collect_sorted, table

LISTING_SCHEMA = """
    product_type string, product_id long, provider string, product_name string, recency int, page_link string,
    page_author string, page_last_updated timestamp_ntz"""


def april(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 4, day, hour)


def change(
    change_id: int,
    changed_at: datetime,
    field: str = "rate",
    product_id: int = 1,
    **overrides,
) -> dict:
    key = {
        "id": change_id,
        "product_type": "HomeLoan",
        "product_id": product_id,
        "field_name": field,
    }
    return {
        **key,
        "state": "updated",
        "updated_at": changed_at,
        "loaded_at": changed_at,
        **overrides,
    }


def site(spark, *changes: dict) -> ChangeInputs:
    """Build inputs where products 1 and 2 share a name and are on recent pages, and product 3 is only on a stale page."""
    products = [
        (product_id, "HomeLoan", name, 1, "Acme", 1, "Range")
        for product_id, name in enumerate("AAB", start=1)
    ]
    listing_rows = [
        (1, "A", 3, "/one", "Bo"),
        (1, "A", 3, "/one", "Al"),
        (2, "A", 3, "/two", None),
        (3, "B", 1, "/old", None),
    ]
    listings_df = make_df(
        spark,
        LISTING_SCHEMA,
        [
            ("HomeLoan", product_id, "Acme", *rest, None)
            for product_id, *rest in listing_rows
        ],
    )
    return ChangeInputs(
        table(spark, "field_changes", *changes),
        table(spark, "products", *products),
        listings_df,
    )


@pytest.mark.parametrize(
    "edition, pages",
    [(BY_ID, {"/one": "Al,Bo"}), (BY_NAME, {"/one": "Al,Bo", "/two": None})],
)
def test_worklist_sorts_fields_by_day_then_name_and_uses_edition_join_key(
    spark, edition, pages
):
    inputs = site(
        spark,
        change(1, april(2, 8)),
        change(2, april(2, 9), "fee"),
        change(3, april(3), "fee"),
    )
    worklist_df = build_worklist(
        inputs.field_changes, master_list(inputs.products), inputs.listings, edition
    )
    expected = [(link, authors, "fee, rate, fee") for link, authors in pages.items()]
    assert (
        collect_sorted(worklist_df, "page_link", "page_author", "changed_fields")
        == expected
    )


def test_cursor_advances_only_for_logged_details(spark, tmp_path):
    at_cursor = change(1, april(1))
    reported = change(2, april(2))
    on_stale_page = change(3, april(4), product_id=3)
    late_arriving = change(4, april(1, 12), loaded_at=april(4))
    inputs = site(spark, at_cursor, reported, on_stale_page, late_arriving)
    logs = ChangeLogs(spark, f"{tmp_path}/{BY_ID.name}")
    for run_time in (april(3), april(5)):
        run_change_report(inputs.visible_at(run_time), logs, DEFAULTS.at(run_time))

    assert collect_sorted(logs.runs.read(RUN_SCHEMA)) == [
        (april(3), april(1), april(2), 1, 1, True),
        (april(5), april(2), april(2), 0, 0, False),
    ]
    assert collect_sorted(logs.notifications.read(NOTIFICATION_SCHEMA)) == [
        (1, 1, april(3))
    ]
    assert get_current_cursor(
        spark, replace(DEFAULTS, output_dir=str(tmp_path))
    ) == april(2)
    with pytest.raises(ValueError, match="already logged"):
        run_change_report(inputs, logs, DEFAULTS.at(april(2, 12)))


def test_run_recovers_from_interruption_before_each_write(spark, tmp_path):
    inputs = site(
        spark,
        change(1, april(2)),
        change(2, april(4)),
        change(3, april(4), product_id=2),
    )
    logs = ChangeLogs(spark, str(tmp_path))
    run_change_report(inputs.visible_at(april(3)), logs, DEFAULTS.at(april(3)))
    first_run_locations = logs.worklist.table.locations()

    for output in (logs.worklist, logs.details, logs.notifications, logs.runs):
        with patch.object(output, "append", side_effect=Stop), pytest.raises(Stop):
            run_change_report(inputs, logs, DEFAULTS.at(april(5)))
    for _ in range(2):
        run_change_report(
            inputs, ChangeLogs(spark, str(tmp_path)), DEFAULTS.at(april(5))
        )

    assert collect_sorted(logs.worklist.read(), "run_time", "page_link") == [
        ("2024-04-03 00:00", "/one"),
        ("2024-04-05 00:00", "/one"),
        ("2024-04-05 00:00", "/two"),
    ]
    assert collect_sorted(logs.details.read(), "changed_at", "product_id") == [
        (april(2), 1),
        (april(4), 1),
        (april(4), 2),
    ]
    assert collect_sorted(logs.notifications.read(NOTIFICATION_SCHEMA)) == [
        (1, 1, april(3)),
        (2, 2, april(5)),
    ]
    assert logs.runs.latest()["cursor_before"] == str(april(2))
    assert first_run_locations.items() <= logs.worklist.table.locations().items()


def test_later_run_replaces_worklist_of_incomplete_run(spark, tmp_path):
    inputs = site(spark, change(1, april(2)))
    logs = ChangeLogs(spark, str(tmp_path))
    with patch.object(logs.details, "append", side_effect=Stop), pytest.raises(Stop):
        run_change_report(inputs, logs, DEFAULTS.at(april(3)))
    run_change_report(inputs, logs, DEFAULTS.at(april(4)))
    assert collect_sorted(logs.worklist.read(), "run_time", "page_link") == [
        ("2024-04-04 00:00", "/one")
    ]


def test_late_arriving_change_does_not_overwrite_newer_value(spark, tmp_path):
    target_table = current_fields_table(spark, str(tmp_path))
    first_batch = [
        change(5, april(3), field_value="--- 5\n"),
        change(1, april(1), "fee", field_value="1"),
    ]
    second_batch = [
        change(9, april(2), field_value="late"),
        change(2, april(1), "fee", field_value=None),
    ]
    for batch in (first_batch, second_batch, first_batch):
        merge_current_fields(target_table, table(spark, "field_changes", *batch))
    assert collect_sorted(
        target_table.read(), "field_name", "current_value", "change_id"
    ) == [("fee", None, 2), ("rate", "5; ", 5)]


def recover_cursor_from_log(spark, log_dir, *timestamps: str) -> list[tuple]:
    (log_dir / "log.csv").write_text(
        "id,added_to_admin\n" + "".join(f"1,{timestamp}\n" for timestamp in timestamps)
    )
    return collect_sorted(recover_cursor(read_text_log(spark, str(log_dir)), april(1)))


def test_recovered_cursor_is_max_timestamp_regardless_of_row_order(spark, tmp_path):
    timestamps = ["2024-04-09 01:00:00", "2024-04-09 01:00:00", "2024-04-02 00:00:00"]
    assert recover_cursor_from_log(spark, tmp_path, *timestamps) == [
        (3, april(9, 1), 2, date(2024, 2, 29))
    ]


def test_empty_text_log_returns_initial_cursor(spark, tmp_path):
    assert recover_cursor_from_log(spark, tmp_path) == [
        (0, april(1), 0, date(2024, 2, 21))
    ]


def test_malformed_timestamp_in_text_log_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="9/4/2024"):
        recover_cursor_from_log(
            spark, tmp_path, "2024-04-02 00:00:00", "9/4/2024 01:00"
        )
