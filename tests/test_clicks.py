"""Tests for the click reports and the jobs that persist them, using hand-computed expected values."""

import csv
from datetime import date, datetime, timedelta

import pytest

from tallydesk.functions.dates import month_to_date
from tallydesk.plans.clicks import metrics, trends
from tests.support import collect_sorted, table

FEB_1 = date(2024, 2, 1)
FEB_3 = date(2024, 2, 3)
MARCH_1 = date(2024, 3, 1)


def clicks(
    day: date, name: str | None = "Basic", count: int = 1, **overrides
) -> list[dict]:
    defaults = {
        "source": "gts",
        "provider_name": "ACME",
        "product_type": "HomeLoan",
        "loaded_at": datetime(2024, 1, 1),
    }
    return [
        {**defaults, "activity_date": day, "product_name": name, **overrides}
    ] * count


def rule(report_id: str, mode: str, **overrides) -> dict:
    defaults = {
        "provider": "Acme",
        "product_type": "HomeLoan",
        "metrics": ["Clicks"],
        "label": "Yes",
        "other_label": "No",
    }
    return {**defaults, "report_id": report_id, "mode": mode, **overrides}


FEBRUARY_CLICKS = [
    *clicks(FEB_1, "Basic", 2),
    *clicks(FEB_3, "Basic"),
    *clicks(FEB_3, "Offset", 4),
]


def test_late_arriving_clicks_merge_idempotently_into_their_date_partition(
    spark, tmp_path
):
    target_table = metrics.daily_metrics_table(spark, str(tmp_path))
    metrics.merge_daily_metrics(
        target_table,
        table(spark, "activity", *clicks(FEB_1, None, 2), *clicks(FEB_3)),
        load=1,
    )
    original_location = target_table.locations()["2024-02-03",]
    for _ in range(2):
        metrics.merge_daily_metrics(
            target_table, table(spark, "activity", *clicks(FEB_1, None)), load=2
        )
    assert collect_sorted(
        target_table.read(), "activity_date", "clicks", "last_load"
    ) == [(FEB_1, 3, 2), (FEB_3, 1, 1)]
    assert target_table.locations()["2024-02-03",] == original_location


def test_anomaly_detection_requires_two_weeks_of_history_and_treats_missing_days_as_zero(
    spark,
):
    counts = [50, *[9] * 7, *[10] * 6, 19, 21]
    rows = [
        click
        for offset, count in enumerate(counts)
        for click in clicks(FEB_1 + timedelta(offset), count=count)
    ]
    assert collect_sorted(
        trends.detect_daily_anomalies(
            table(spark, "activity", *rows), as_of=date(2024, 2, 18)
        )
    ) == [
        ("acme", date(2024, 2, 16), "spike", 21, 9.5),
        ("acme", date(2024, 2, 17), "drop", 0, 10.0),
    ]
