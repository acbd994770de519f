"""Tests for the column names, data types and cell values of the pivoted provider report."""

from datetime import date
from decimal import Decimal

import pytest

from tallydesk.plans.clicks.wide import provider_wide_report
from tallydesk.settings import Settings
from tests.small_site import HOME, april
from tests.support import configured, write_tables


@pytest.fixture
def namesakes(tmp_path) -> str:
    def make_click(product_name: str | None, day: int) -> dict:
        product = {
            "provider_name": "Acme",
            "product_type": HOME,
            "product_name": product_name,
        }
        return {
            "source": "gts",
            "activity_date": april(day).date(),
            "earnings_per_e2e": 2,
            **product,
        }

    rules = [
        (report_id, "Acme", HOME, "product", ["Spend", "Clicks"], None, None, None)
        for report_id in ("a", "b")
    ]
    return write_tables(
        tmp_path,
        activity=[make_click("total", 1), make_click("a.`b", 3), make_click(None, 3)],
        report_rules=rules,
    )


def test_report_has_unique_typed_columns_and_can_zero_fill_missing_days(
    spark, namesakes
):
    wide_df = provider_wide_report(
        spark, namesakes, Settings(as_of=date(2024, 4, 4)), every_day=True
    )
    products = [("a.`b", ""), ("total", ""), ("(no name)", ""), ("TOTAL", "_")]
    metrics = [("Spend", "decimal(28,2)"), ("Clicks", "bigint")]
    dtypes = [
        (f"{HOME} | {name} | {metric}{suffix}", dtype)
        for name, suffix in products
        for metric, dtype in metrics
    ]
    assert wide_df.dtypes == [("report_date", "date"), ("is_total", "boolean"), *dtypes]
    assert [tuple(row) for row in wide_df.collect()] == [
        (date(2024, 4, 1), False, 0, 0, 2, 1, 0, 0, 2, 1),
        (date(2024, 4, 2), False, *[0] * 8),
        (date(2024, 4, 3), False, 2, 1, 0, 0, 2, 1, 4, 2),
        (None, True, 2, 1, 2, 1, 2, 1, 6, 3),
    ]


def test_handles_empty_month_unknown_report_and_exceeded_pivot_limit(spark, namesakes):
    empty_df = provider_wide_report(spark, namesakes, Settings(as_of=date(2024, 4, 1)))
    assert (empty_df.columns, empty_df.count()) == (["report_date", "is_total"], 0)
    with pytest.raises(ValueError, match="no usable rule"):
        provider_wide_report(spark, namesakes, report_id="c")
    with configured(spark, {"spark.sql.pivotMaxValues": "7"}):
        assert [
            tuple(row) for row in provider_wide_report(spark, namesakes).collect()
        ] == [
            (date(2024, 4, 1), False, 0, 0, 2, 1, 0, 0, 2, 1),
            (date(2024, 4, 3), False, 2, 1, 0, 0, 2, 1, 4, 2),
            (None, True, 2, 1, 2, 1, 2, 1, 6, 3),
        ]


def test_report_exceeding_default_pivot_limit_includes_all_columns(spark, tmp_path):
    names = [f"Loan {i:04}" for i in range(3334)]
    metrics = ["Clicks", "Apps", "Spend"]
    base_click = {
        "source": "gts",
        "provider_name": "Acme",
        "product_type": HOME,
        "activity_date": date(2024, 4, 2),
    }
    clicks = [
        {
            **base_click,
            "product_name": name,
            "converted": i % 2,
            "earnings_per_e2e": Decimal(i) / 100,
        }
        for i, name in enumerate(names)
    ]
    rules = [("a", "Acme", HOME, "product", metrics, None, None, None)]
    wide_df = provider_wide_report(
        spark, write_tables(tmp_path, activity=clicks, report_rules=rules)
    )
    assert wide_df.columns[2:] == [
        f"{HOME} | {name} | {metric}"
        for name in [*names, "TOTAL"]
        for metric in metrics
    ]
    product_metrics = [
        (1, click["converted"], click["earnings_per_e2e"]) for click in clicks
    ]
    cells = [
        *(value for metric_values in product_metrics for value in metric_values),
        *map(sum, zip(*product_metrics)),
    ]
    assert len(cells) > int(spark.conf.get("spark.sql.pivotMaxValues"))
    assert [tuple(row) for row in wide_df.collect()] == [
        (date(2024, 4, 2), False, *cells),
        (None, True, *cells),
    ]


def test_every_day_option_fills_dates_for_month_without_clicks(spark, namesakes):
    wide_df = provider_wide_report(
        spark, namesakes, Settings(as_of=date(2024, 5, 2)), every_day=True
    )
    assert [tuple(row) for row in wide_df.collect()] == [
        (date(2024, 5, 1), False),
        (None, True),
    ]
