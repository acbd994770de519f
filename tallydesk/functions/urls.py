"""Helpers for building site URLs and parsing request URLs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    substring_index,
    when,
)

from tallydesk.functions.product_types import lookup_by_product_type
from tallydesk.functions.text import slug

# The site's routing table: the path prefix of each product type's provider pages.
PROVIDER_ROUTES = {
    "HomeLoan": "/home-loans/information",
    "TermDeposit": "/term-deposits/information",
    "SavingsAccount": "/savings-accounts/information",
    "BankAccount": "/bank-accounts/information",
    "PersonalLoan": "/personal-loans/information",
    "CreditCard": "/credit-cards/information",
    "CarInsurance": "/car-insurance/information",
    "HomeInsurance": "/home-insurance/information",
    "TravelInsurance": "/travel-insurance/information",
    "PetInsurance": "/pet-insurance/information",
    "ShareAccount": "/share-trading/information",
    "BusinessLoan": "/small-business/business-loans/information",
    "PrepaidTravelCard": "/travel-money/prepaid-travel-cards",
    "MarginLoan": "/margin-loans",
}
# Types whose providers all share one page.
SHARED_PAGE_ROUTES = {"InternationalMoneyTransfer": "/international-money-transfer"}

# The legacy routing table, with one page per product group.
DEEP_ROUTES = {
    "HomeLoan": "/home-loans/information",
    "TermDeposit": "/term-deposits/information",
    "SavingsAccount": "/savings-accounts/information",
    "BankAccount": "/bank-accounts/information",
    "PersonalLoan": "/personal-loans/information",
    "CreditCard": "/credit-cards/information",
    "BusinessLoan": "/small-business/business-loans/information",
    "CarInsurance": "/insurance/car-insurance",
    "HomeInsurance": "/insurance/home-insurance",
    "TravelInsurance": "/insurance/travel-insurance",
    "ShareAccount": "/share-trading",
    "PrepaidTravelCard": "/travel-money/prepaid-travel-cards",
    "MarginLoan": "/margin-loans",
}
# Types whose legacy URLs end at the provider segment.
DEEP_PROVIDER_ROUTES = {
    "PetInsurance": "/insurance/pet-insurance",
    "InternationalMoneyTransfer": "/international-money-transfer/resources/providers",
}

# Placeholder URL for types without a route. Null is reserved for URLs with a missing component.
NO_PAGE = " "


def page_link(path: Column | str, base_url: str) -> Column:
    return concat(lit(base_url), path)


def strip_query_string(url: Column | str) -> Column:
    return substring_index(url, "?", 1)


def provider_page_url(host: str) -> Column:
    """Build a product's provider page URL from the ``product_type`` and ``provider`` columns."""
    route = lookup_by_product_type(PROVIDER_ROUTES)
    shared_page = lookup_by_product_type(SHARED_PAGE_ROUTES)
    return (
        when(route.isNotNull(), _build_provider_url(host, route))
        .when(shared_page.isNotNull(), concat(lit(host), shared_page))
        .otherwise(NO_PAGE)
    )


def deep_product_url(host: str) -> Column:
    """Build a product's legacy deep link, which also requires its id and its group's name and id."""
    route = lookup_by_product_type(DEEP_ROUTES)
    provider_route = lookup_by_product_type(DEEP_PROVIDER_ROUTES)
    group_path = concat(
        lit("/"), slug("product_group_name"), lit("/"), "product_group_id"
    )
    return (
        when(
            route.isNotNull(),
            concat(
                _build_provider_url(host, route), group_path, lit("?id="), "product_id"
            ),
        )
        .when(provider_route.isNotNull(), _build_provider_url(host, provider_route))
        .otherwise(NO_PAGE)
    )


def _build_provider_url(host: str, route: Column) -> Column:
    return concat(lit(host), route, lit("/"), slug("provider"))


def url_host(url: Column | str) -> Column:
    """Extract a URL's host, or return null. Unlike ``parse_url``, this tolerates malformed query strings."""
    authority_pattern = (
        r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?+(\[[^\]/]*\]|[^/?#:]+)"
    )
    return _first_match(url, authority_pattern)


def extract_query_parameter(url: Column | str, name: str) -> Column:
    """Return the undecoded value of the first query parameter with this exact name, or null if absent."""
    return _first_match(
        url, rf"\A[^?#]*\?(?:[^#]*?&)??{re.escape(name)}(?:=|(?=[&#]|\z))([^&#]*)"
    )


def _first_match(text: Column | str, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
