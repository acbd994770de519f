"""Tests comparing approximations with exact results, and models with simple baselines on holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean, median

import pytest

from tallydesk.plans.clicks import attribution, conversion_model, forecast, trends
from tallydesk.plans.operations.activity_load import approx_load_delays
from tallydesk.plans.quotes import price_model
from tallydesk.plans.quotes.comparisons import approx_quote_price_bands
from tallydesk.settings import Settings
from tallydesk.sources.models import ModelStore
from tallydesk.sql_definitions import expand_references
from tests.support import make_df, collect_sorted, run_sql, sample_dir, table


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def query_exact_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, expand_references(query))[1]


def assert_quantiles(
    values: list[int], estimates: dict[float, int], rank_error: float
) -> None:
    tolerance = rank_error * len(values) + 1
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )
    assert list(estimates.values()) == sorted(estimates.values())


def test_load_delays(spark, data_dir):
    query = """
        SELECT source, list_sort(list(trunc(epoch(loaded_at - occurred_at))))
        FROM activity WHERE source IS NOT NULL AND occurred_at IS NOT NULL GROUP BY ALL"""
    delays = dict(query_exact_rows(data_dir, query))
    actual = approx_load_delays(spark, data_dir).collect()
    assert sorted(row.source for row in actual) == sorted(delays)
    for source, row_count, over_one_day, p50, p95, p99, max_delay in actual:
        values = delays[source]
        assert (row_count, over_one_day, max_delay) == (
            len(values),
            sum(delay > 86_400 for delay in values),
            values[-1],
        )
        assert_quantiles(values, {0.5: p50, 0.95: p95, 0.99: p99}, 0.002)


def test_price_bands(spark, data_dir):
    query = "SELECT insurer, destination, currency, list_sort(list(price_cents)) FROM ${priced_offers} GROUP BY ALL"
    prices = {row[:3]: row[3] for row in query_exact_rows(data_dir, query)}
    actual = approx_quote_price_bands(spark, data_dir).collect()
    assert len(actual) == len(prices)
    for *key, offer_count, min_price, p10, p50, p90, max_price in actual:
        values = prices[tuple(key)]
        assert (offer_count, min_price, max_price) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_quantiles(values, {0.1: p10, 0.5: p50, 0.9: p90}, 0.01)


def test_pages_per_provider(spark, data_dir):
    expected = {
        row[:2]: row[2:]
        for row in query_exact_rows(data_dir, "FROM ${exact_pages_per_provider}")
    }
    actual = trends.approx_pages_per_provider(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for provider, month, clicks, pages in actual:
        assert (clicks, pytest.approx(pages, rel=0.04)) == expected[provider, month]


def test_suggested_products_have_highest_similarity(spark, data_dir):
    similarities = defaultdict(dict)
    for *key, product_id, similarity in query_exact_rows(
        data_dir, "FROM ${name_similarities}"
    ):
        similarities[tuple(key)][product_id] = similarity or 0
    actual = attribution.approx_product_name_matches(spark, data_dir).collect()
    assert len(actual) == len(similarities) and any(row.suggested_id for row in actual)
    for *key, suggested_id, similarity in actual:
        candidates = similarities[tuple(key)]
        if max(candidates.values()) >= 0.7:
            assert similarity == candidates[suggested_id] == max(candidates.values())
        else:
            assert suggested_id is None and similarity is None


def test_conversion_model_outperforms_mean_rate_baseline(spark, tmp_path):
    input_dir = sample_dir("sf0.01")
    predictions = conversion_model.click_conversion_model(
        spark, input_dir, Settings(output_dir=str(tmp_path))
    ).collect()
    [(mean_rate,)] = query_exact_rows(
        input_dir,
        "SELECT avg(converted) FROM ${click_rows} WHERE activity_date < '2024-04-01'",
    )
    assert [(len(predictions),)] == query_exact_rows(
        input_dir,
        "SELECT count(*) FROM ${click_rows} WHERE activity_date >= '2024-04-01'",
    )

    labelled_rows = [row for row in predictions if row.converted in (0, 1)]
    loss = fmean(
        -math.log(row.probability if row.converted else 1 - row.probability)
        for row in labelled_rows
    )
    baseline = fmean(
        -math.log(mean_rate if row.converted else 1 - mean_rate)
        for row in labelled_rows
    )
    assert loss <= 0.98 * baseline
    logged_metrics = ModelStore(spark, f"{tmp_path}/conversion_model").errors.latest()
    assert logged_metrics == pytest.approx(
        {"log_loss": loss, "baseline_log_loss": baseline}, rel=1e-3
    )


def test_price_model_outperforms_median_price_baseline(spark, tmp_path):
    input_dir = sample_dir("sf0.01")
    predictions = price_model.quote_price_model(
        spark, input_dir, Settings(output_dir=str(tmp_path))
    ).collect()
    priced_quotes_sql = "FROM ${quote_records} WHERE price_cents > 0"
    [(median_price,)] = query_exact_rows(
        input_dir,
        f"SELECT median(price_cents) {priced_quotes_sql} AND created_at < '2024-04-01'",
    )
    assert [(len(predictions),)] == query_exact_rows(
        input_dir, f"SELECT count(*) {priced_quotes_sql} AND created_at >= '2024-04-01'"
    )

    error = median(
        abs(row.predicted_cents / row.price_cents - 1) for row in predictions
    )
    baseline = median(abs(median_price / row.price_cents - 1) for row in predictions)
    assert error <= baseline / 2
    logged_metrics = ModelStore(spark, f"{tmp_path}/price_model").errors.latest()
    assert list(logged_metrics.values()) == pytest.approx([error, baseline], rel=0.05)


def test_forecast_outperforms_seasonal_naive_baseline(spark, tmp_path):
    input_dir = sample_dir("sf0.01")
    predictions = forecast.provider_click_forecast(
        spark, input_dir, Settings(output_dir=str(tmp_path))
    ).collect()
    daily_counts = query_exact_rows(
        input_dir,
        "SELECT provider, activity_date, count(*) FROM ${click_rows} GROUP BY ALL",
    )
    clicks = defaultdict(
        int, {(provider, day): count for provider, day, count in daily_counts}
    )
    providers = {
        provider
        for provider, day, _ in daily_counts
        if provider is not None and day and day < date(2024, 4, 17)
    }
    assert len(predictions) == 7 * len(providers)
    assert all(
        actual == clicks[provider, day] and predicted >= 0
        for provider, day, actual, predicted in predictions
    )

    error = sum(abs(row.predicted_clicks - row.actual_clicks) for row in predictions)
    baseline = sum(
        abs(clicks[provider, day - forecast.WEEK] - actual)
        for provider, day, actual, _ in predictions
    )
    assert error <= 0.95 * baseline
    assert list(
        ModelStore(spark, f"{tmp_path}/click_forecast").errors.latest().values()
    ) == [error, baseline]


def test_site_forecast_extrapolates_trend_and_seasonality():
    history = [
        level * weekday for level in (0, 100, 200, 300, 400) for weekday in range(1, 8)
    ]
    assert forecast.forecast_next_week(history) == pytest.approx(
        [500 * weekday for weekday in range(1, 8)], rel=0.01
    )
    assert forecast.forecast_next_week([0] * 14) == [0] * 7


def test_forecast_has_no_data_leakage_from_target_week(spark):
    schema = "provider string, activity_date date, clicks long"
    start = date(2024, 4, 17)
    past_rows = [("busy", date(2024, 4, day), 10) for day in range(1, 17)] + [
        ("gone", date(2020, 1, 1), 5)
    ]
    future_rows = [("busy", start, 1000), ("new", start, 1)]
    predictions = collect_sorted(
        forecast.forecast_clicks(make_df(spark, schema, past_rows + future_rows), start)
    )
    assert [(provider, clicks) for provider, _, clicks in predictions] == [
        ("busy", 10)
    ] * 7 + [("gone", 0)] * 7


def test_forecast_uses_full_click_history(spark):
    schema = "provider string, activity_date date, clicks long"
    start = date(2024, 4, 17)
    recent_rows = [
        ("new", start - timedelta(days_ago), 100) for days_ago in range(1, 71)
    ]
    older_rows = [
        ("old", start - timedelta(days_ago), 300) for days_ago in range(71, 141)
    ]
    recent_history_forecast = collect_sorted(
        forecast.forecast_clicks(make_df(spark, schema, recent_rows), start)
    )
    full_history_forecast = collect_sorted(
        forecast.forecast_clicks(
            make_df(spark, schema, recent_rows + older_rows), start
        )
    )
    assert [clicks for *_, clicks in recent_history_forecast] == [100] * 7
    assert sum(clicks for *_, clicks in full_history_forecast) < 600 and all(
        clicks > 0 for *_, clicks in full_history_forecast
    )


def test_price_features_distinguish_outliers_from_typical_and_unparseable_values(spark):
    ages = ["0", "45", "200", "old"]
    payload = '{"quotes":{"price":{"cents":5}}}'
    rows = [
        (response_id, f"//x?age={age}", payload, datetime(2024, 4, 1))
        for response_id, age in enumerate(ages)
    ]
    features_df = price_model.build_price_features(
        table(spark, "quote_responses", *rows)
    )
    actual = collect_sorted(
        features_df.selectExpr("response_id", "sign(scaled_age)", "unreadable_age")
    )
    assert actual == [(0, -1, 0), (1, 0, 0), (2, 1, 0), (3, 0, 1)]


def test_models_score_null_features_without_training_data(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    cutoff = datetime(2024, 4, 1)
    activity_df = table(
        spark, "activity", {"source": "gts", "activity_date": cutoff.date()}
    )
    [click] = conversion_model.train_and_score(
        model_store, activity_df, cutoff.date()
    ).collect()
    assert 0 < click.probability < 1

    responses_df = table(
        spark,
        "quote_responses",
        (1, "//x?days=" + "9" * 30, '{"quotes":{"price":{"cents":5}}}', cutoff),
    )
    [quote] = price_model.train_and_predict(model_store, responses_df, cutoff).collect()
    assert 0 < quote.predicted_cents < math.inf
