"""Product types that can be listed on pages."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

# Composite key, because product ids are only unique within a product type.
PRODUCT_KEY = ["product_type", "product_id"]

# Listable types that have their own product table.
BASE_TYPES = (
    "HomeLoan",
    "SavingsAccount",
    "TermDeposit",
    "BankAccount",
    "PersonalLoan",
    "CreditCard",
    "BusinessLoan",
    "InternationalMoneyTransfer",
    "ShareAccount",
    "MarginLoan",
    "CarInsurance",
    "HomeInsurance",
    "TravelInsurance",
    "PetInsurance",
    "LandlordInsurance",
    "LifeInsurance",
)

# Listable types whose products are stored under a base type.
ALIASES = {
    "DebitCard": "BankAccount",
    "CarLoan": "PersonalLoan",
    "RewardsCreditCard": "CreditCard",
}

LISTABLE_TYPES = (*BASE_TYPES, *ALIASES)


def lookup_by_product_type(
    mapping: dict[str, str], product_type: Column | str = "product_type"
) -> Column:
    """Look up each row's product type in ``mapping``, returning null if it is missing."""
    map_col = create_map(*[lit(text) for entry in mapping.items() for text in entry])
    return try_element_at(map_col, product_type)


def base_type(product_type: Column | str) -> Column:
    """Resolve an alias to the base type it is stored under. Other types are returned unchanged."""
    return coalesce(lookup_by_product_type(ALIASES, product_type), product_type)


def table_name(product_type: str, versions: bool = False) -> str:
    """Return the name of a type's product table (``home_loans``) or version table (``home_loan_versions``)."""
    words = re.findall("[A-Z][^A-Z]*|[^A-Z]+", ALIASES.get(product_type, product_type))
    return "_".join(words).lower() + ("_versions" if versions else "s")
