"""Edge-case tests for column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallydesk.functions import dates, product_types, text, urls
from tests.support import make_df


def assert_column_function(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_clean_serialized_replaces_text_without_trimming(spark):
    cases = {
        "--- 5.5\n": "5.5; ",
        "--- '6.1'\n": "'6.1 ",
        "--- ''\n": "' ",
        "---\n- a\n- b\n": "; - a; - b; ",
        "a---b": "ab",
        "---  x\r\n": " x\r; ",
        None: None,
    }
    assert_column_function(spark, text.clean_serialized, cases)


def test_slug_preserves_punctuation_and_accents(spark):
    assert_column_function(
        spark,
        text.slug,
        {"O'Neil Bank.com": "o'neil-bank.com", "É  x ": "é--x-", None: None},
    )


def test_whole_number_accepts_only_integers_in_bigint_range(spark):
    invalid_cases = dict.fromkeys(
        ["12.0", "12abc", "", "12\n", "1 2", str(2**63), None]
    )
    assert_column_function(
        spark,
        text.whole_number,
        {" 012 ": 12, "-3": -3, str(2**63 - 1): 2**63 - 1, **invalid_cases},
    )


def test_aliases_resolve_to_their_base_type(spark):
    assert_column_function(
        spark,
        product_types.base_type,
        {"CarLoan": "PersonalLoan", "Electricity": "Electricity", None: None},
    )


def test_table_names_split_at_every_capital():
    assert product_types.table_name("HomeLoan") == "home_loans"
    assert product_types.table_name("HomeLoan", versions=True) == "home_loan_versions"
    assert product_types.table_name("SMSFLoan") == "s_m_s_f_loans"
    assert product_types.table_name("DebitCard") == "bank_accounts"


def test_month_to_date_is_empty_on_first_day_of_month():
    assert dates.month_to_date(date(2024, 3, 1)).days == []
    assert dates.month_to_date(date(2024, 3, 1)).label == "March 2024"
    assert len(dates.previous_month(date(2024, 3, 1)).days) == 29
    assert dates.previous_month(date(2024, 1, 31)).label == "December 2023"


def test_timestamp_formatting_and_parsing_ignore_session_dst_gap(scattered):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5, 999)
    assert_column_function(
        scattered,
        dates.second_text,
        {dst_gap_time: "2024-03-10 02:30:05", None: None},
        "timestamp_ntz",
    )
    assert_column_function(
        scattered,
        dates.parse_second_text,
        {"2024-03-10 02:30:05": dst_gap_time.replace(microsecond=0)},
    )


@pytest.mark.parametrize(
    "value", ["2024-03-10", "2024-02-30 00:00:00", "2024-03-10T01:00:00", None]
)
def test_parsing_invalid_timestamp_raises(spark, value):
    with pytest.raises(PySparkException, match="is not a time"):
        make_df(spark, "value string", [(value,)]).select(
            dates.parse_second_text(col("value"))
        ).collect()


def test_seconds_between_truncates_towards_zero(scattered):
    start = dates.timestamp_ntz_literal(datetime(2024, 3, 10, 1))
    cases = {
        datetime(2024, 3, 10, 4, 0, 0, 900_000): 10_800,
        datetime(2024, 3, 10, 0, 59, 58, 100_000): -1,
    }
    assert_column_function(
        scattered, lambda end: dates.seconds_between(start, end), cases, "timestamp_ntz"
    )


def test_local_timestamps_respect_daylight_saving(spark):
    cases = {
        datetime(2024, 3, 17, 22): "20240318_0900",
        datetime(2024, 4, 23, 23): "20240424_0900",
    }
    assert_column_function(
        spark,
        lambda utc: dates.format_compact_timestamp(
            dates.utc_to_local(utc, "Australia/Sydney")
        ),
        cases,
        "timestamp_ntz",
    )
    assert {
        utc: dates.run_stamp(utc.replace(tzinfo=UTC), "Australia/Sydney")
        for utc in cases
    } == cases
    assert dates.to_naive_utc(datetime(2024, 3, 18, 9), "Australia/Sydney") == datetime(
        2024, 3, 17, 22
    )


def test_url_host_tolerates_malformed_urls(spark):
    cases = {
        "https://a_b.example/p?to=New Zealand": "a_b.example",
        "http://user@Host.example:8443?x=a@b": "Host.example",
        "https://[::1]:80/": "[::1]",
        **dict.fromkeys(["/path?next=https://a.example", "https:///path", "", None]),
    }
    assert_column_function(spark, urls.url_host, cases)


def test_extract_query_parameter_returns_first_exact_match(spark):
    cases = {
        "/?xdest=0&dest=a%20b&dest=c": "a%20b",
        "/?dest=a=b#dest=c": "a=b",
        "/?dest&dest=c": "",
        **dict.fromkeys(
            ["/dest=1", "/?Dest=1&destination=2", "/?a=1#x&dest=2", "/?a=?dest=1"]
        ),
    }
    assert_column_function(
        spark, lambda url: urls.extract_query_parameter(url, "dest"), cases
    )


def test_provider_and_product_urls_follow_their_routing_tables(spark):
    schema = "product_type string, provider string, product_group_name string, product_group_id long, product_id long"
    transfers_url = "h/international-money-transfer"
    cases = {
        ("HomeLoan", "A B", "C D", 3, 4): (
            "h/home-loans/information/a-b",
            "h/home-loans/information/a-b/c-d/3?id=4",
        ),
        ("MarginLoan", "A", None, 3, 4): ("h/margin-loans/a", None),
        ("PetInsurance", "A", None, None, 4): (
            "h/pet-insurance/information/a",
            "h/insurance/pet-insurance/a",
        ),
        ("InternationalMoneyTransfer", None, "C", 3, 4): (transfers_url, None),
        ("LifeInsurance", None, None, None, 4): (" ", " "),
    }
    urls_df = make_df(spark, schema, cases).select(
        urls.provider_page_url("h"), urls.deep_product_url("h")
    )
    assert [tuple(row) for row in urls_df.collect()] == list(cases.values())
