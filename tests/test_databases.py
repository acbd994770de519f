"""Tests that database-backed reports match file-based results and fetch only the data they need."""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tallydesk.cli import discover_queries
from tallydesk.functions.dates import Period, month_to_date
from tallydesk.functions.product_types import BASE_TYPES, table_name
from tallydesk.plans.changes.report import (
    database_monetised_report,
    open_change_report,
    open_logs,
)
from tallydesk.plans.changes.worklist import MONETISED
from tallydesk.plans.clicks.metrics import read_daily_metrics, totals_in_database
from tallydesk.plans.listings.cms import CMS_TABLES
from tallydesk.plans.listings.database import fetch_cms
from tallydesk.plans.listings.report import ListingStore, database_page_listings
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.database import Database
from tallydesk.sources.tables import read_table, table_path
from tallydesk.sql_definitions import load_definition
from tests.support import (
    assert_matches_sql,
    create_test_database,
    execute,
    make_df,
    machine_zone,
    collect_sorted,
    table,
)

KEYS_SCHEMA = "kind string, id bigint"


def copy_to_database(spark, data_dir: str, *table_names: str) -> Database:
    return create_test_database(
        **{name: read_table(spark, data_dir, name) for name in table_names}
    )


def cms_database(spark, data_dir: str) -> Database:
    products_df = read_table(spark, data_dir, "products")
    product_tables = {
        table_name(product_type): products_df.filter(
            col("product_type") == product_type
        )
        for product_type in BASE_TYPES
    }
    return create_test_database(
        **{name: read_table(spark, data_dir, name) for name in CMS_TABLES},
        **product_tables
    )


@pytest.fixture(scope="module")
def from_databases(spark, odd_dir) -> Settings:
    return Settings(
        activity_database=copy_to_database(spark, odd_dir, "activity"),
        cms_database=cms_database(spark, odd_dir),
        changes_database=copy_to_database(spark, odd_dir, "field_changes"),
        products_database=copy_to_database(
            spark, odd_dir, "products", "links", "link_versions"
        ),
    )


@pytest.fixture(scope="module")
def only_rules(spark, odd_dir, tmp_path_factory) -> str:
    """Return a data directory containing only the `report_rules` table."""
    rules_dir = str(tmp_path_factory.mktemp("rules"))
    read_table(spark, odd_dir, "report_rules").write.parquet(
        table_path(rules_dir, "report_rules")
    )
    return rules_dir


@pytest.mark.parametrize(
    "name",
    """provider_click_report click_summary_report daily_product_metrics daily_type_metrics pageviews_by_channel
    daily_clicks_date_spine apply_report_rules monetised_products scheduled_reports_run""".split(),
)
def test_database_reports_read_only_rules_from_files(
    scattered, odd_dir, only_rules, from_databases, name
):
    settings = replace(from_databases, links_database=from_databases.products_database)
    with patch(
        "tallydesk.sources.activity.read_input_table",
        side_effect=AssertionError("single events are fetched"),
    ):
        assert_matches_sql(
            discover_queries()[name](scattered, only_rules, settings),
            odd_dir,
            load_definition(name),
        )


def test_listings_and_monetised_report_match_file_based_results(
    spark, odd_dir, from_databases, tmp_path
):
    settings = replace(from_databases, output_dir=str(tmp_path))
    listings_df = database_page_listings(spark, "nowhere", settings)
    assert_matches_sql(
        listings_df.drop("as_of"), odd_dir, load_definition("page_listings_report")
    )
    details_df = database_monetised_report(spark, "nowhere", settings)
    assert_matches_sql(
        details_df.drop("link_cutoff", "pages"),
        odd_dir,
        load_definition("monetised_change_details"),
    )
    assert set(collect_sorted(details_df, "link_cutoff")) == {(date(2024, 2, 21),)}


def test_aggregation_is_pushed_down_and_preserves_distinct_names(spark):
    def make_clicks(
        count: int, day: date, provider: str | None, source: str = "gts"
    ) -> list[dict]:
        click = {
            "activity_id": 1,
            "activity_date": day,
            "source": source,
            "provider_name": provider,
        }
        return [
            {
                **click,
                "converted": 2**31 - 1,
                "earnings_per_e2e": Decimal("0.10") if provider else None,
            }
        ] * count

    # In São Paulo, the DST transition skipped midnight on the first of these days.
    first_day = date(2011, 10, 16)
    last_day = date(2011, 10, 19)
    period_end = date(2011, 10, 20)
    included_rows = [
        *make_clicks(500, last_day, "Acme"),
        *make_clicks(3, last_day, "ACME"),
        *make_clicks(2, last_day, "Acme "),
        *make_clicks(1, last_day, None),
    ]
    excluded_rows = [
        *make_clicks(4, last_day, "Acme", "gts "),
        *make_clicks(50, last_day, "Acme", "ga"),
        *make_clicks(50, period_end, "Acme"),
    ]
    database = create_test_database(
        activity=table(
            spark,
            "activity",
            *included_rows,
            *excluded_rows,
            *make_clicks(1, first_day, "Acme")
        )
    )
    with machine_zone(spark, "America/Sao_Paulo"):
        totals_df = totals_in_database(spark, database, Period(first_day, period_end))
        assert (totals_df.count(), totals_df.rdd.getNumPartitions()) == (
            6,
            database.connections,
        )
        metrics_df = read_daily_metrics(
            spark,
            "nowhere",
            Settings(activity_database=database),
            Period(first_day, period_end),
        )
        assert collect_sorted(
            metrics_df, "activity_date", "provider", "clicks", "apps", "spend"
        ) == [
            (first_day, "acme", 1, 2**31 - 1, Decimal("0.10")),
            (last_day, None, 1, 2**31 - 1, 0),
            (last_day, "acme", 503, 503 * (2**31 - 1), Decimal("50.30")),
            (last_day, "acme ", 2, 2 * (2**31 - 1), Decimal("0.20")),
        ]


def test_read_database_totals_rejects_database_with_unknown_collation(spark):
    with pytest.raises(ValueError, match="spelling"):
        totals_in_database(spark, Database("jdbc:unheard-of://host/site"))


@pytest.mark.parametrize(
    "days, parts, lengths", [(0, 4, [0]), (2, 4, [1, 1]), (10, 3, [3, 3, 4])]
)
def test_period_split_assigns_each_day_to_exactly_one_partition(days, parts, lengths):
    period = Period(date(2024, 4, 1), date(2024, 4, 1 + days))
    partitions = [subperiod.days for subperiod in period.split(parts)]
    assert sum(partitions, []) == period.days and list(map(len, partitions)) == lengths


def test_fetch_cms_filters_out_unused_properties(spark, odd_dir, from_databases):
    fetched_df = fetch_cms(spark, from_databases.cms_database).entities
    source_df = read_table(spark, odd_dir, "cms_entities")
    assert collect_sorted(fetched_df) == collect_sorted(
        source_df.filter("cms_component_prop_id IN (81, 83, 381, 382)")
    )
    assert fetched_df.count() < source_df.count()


def test_failed_cms_read_preserves_latest_snapshot(spark, small_dir, tmp_path):
    store = ListingStore(spark, str(tmp_path))
    settings = Settings(output_dir=str(tmp_path))
    store.publish(make_df(spark, "page_link string", [("kept",)]), date(2024, 4, 23))
    without_products = replace(
        settings, cms_database=copy_to_database(spark, small_dir, *CMS_TABLES)
    )
    with pytest.raises(Exception, match="HOME_LOANS"):
        database_page_listings(spark, small_dir, without_products)
    assert collect_sorted(store.latest()) == [("kept",)]


def test_monetised_report_appends_nothing_on_retry_or_failed_read(
    spark, small_dir, tmp_path
):
    changes_db = copy_to_database(spark, small_dir, "field_changes")
    products_db = copy_to_database(spark, small_dir, "products", "links")
    settings = replace(
        DEFAULTS,
        output_dir=str(tmp_path),
        changes_database=changes_db,
        products_database=products_db,
    )
    with pytest.raises(Exception, match="LINK_VERSIONS"):
        database_monetised_report(spark, small_dir, settings)
    logs = open_logs(spark, settings, MONETISED)
    assert not logs.worklist.runs() and not logs.details.runs()

    settings = replace(
        settings,
        links_database=copy_to_database(spark, small_dir, "links", "link_versions"),
    )
    for _ in range(2):
        details_df = database_monetised_report(spark, small_dir, settings)
        assert collect_sorted(details_df, "product_id", "changes", "pages") == [
            (1, "fee", 2),
            (1, "rate", 2),
            (3, "rate", 1),
        ]
