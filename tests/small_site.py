"""A dataset small enough to verify every report by hand, with rows on both sides of each boundary.

All data is synthetic. The reporting date is 24 April 2024 and the cursor is 1 April, 00:00.
"""

import json
from datetime import datetime
from decimal import Decimal

HOME, PERSONAL = "HomeLoan", "PersonalLoan"
A, B, OLD, GONE = (f"https://example.com/{path}" for path in ("a", "b", "old", "gone"))


def april(day: int, *time_parts: int) -> datetime:
    return datetime(2024, 4, day, *time_parts)


def small_tables() -> dict[str, list]:
    # Products 1 and 2 have the same name.
    products = [(HOME, "Basic", "Acme")] * 2 + [
        (HOME, "Offset", "Acme"),
        (PERSONAL, "Car", "Zed"),
    ]
    products += [("Electricity", "Power", "Zed"), (HOME, "Hidden", "Zed")]
    links = [(HOME, 1, 1), (PERSONAL, 4, 1), ("Electricity", 5, 1)]
    links += [("HomeLoanVersion", 1, 1), (HOME, 3, 0), (HOME, 6, 1)]
    return {
        "products": [
            (product_id, product_type, name, 1, provider, 5, "Range")
            for product_id, (product_type, name, provider) in enumerate(products, 1)
        ],
        "links": [(link_id, *link) for link_id, link in enumerate(links, 1)],
        # An active link version counts only if it was saved after 21 February, 00:00.
        "link_versions": [
            (1, 5, HOME, 3, 1, datetime(2024, 2, 21, 0, 0, 1)),
            (2, 5, HOME, 3, 0, april(2)),
            (3, 7, HOME, 2, 1, datetime(2024, 2, 21)),
            (4, 8, HOME, 3, 1, april(2)),
            (5, 8, HOME, 3, 0, april(3)),
        ],
        "report_rules": [
            (report_id, provider, product_type, "type", ["Clicks"], None, None, None)
            for report_id, provider, product_type in (
                ("r1", "Acme", HOME),
                ("r2", "Zed", PERSONAL),
            )
        ],
        "field_changes": _changes(),
        "activity": _activity(),
        "quote_responses": _responses(),
        "cms_names": [(1, "author", "Al"), (2, "author", "Bo")],
        "cms_authors_pages": [(1, 2), (1, 1), (1, 1), (2, 1)],
        **_cms(
            "",
            ("/a", 1, april(5), HOME, "1", "3"),
            ("/b", 1, datetime(2023, 10, 28), HOME, "02"),
            ("/old", 1, datetime(2023, 10, 27, 23, 59), "CarLoan", "4", "4.0", "99"),
            ("/draft", 0, april(1), HOME, "6"),
        ),
        **_cms(
            "_earlier",
            ("/a", 1, None, HOME, "1", "3"),
            ("/b", 1, None, HOME, "1"),
            ("/gone", 1, None, HOME, "1"),
        ),
    }


def _cms(suffix: str, *page_specs: tuple) -> dict[str, list]:
    """Build single-component CMS pages from (path, published flag, update time, product type, *product IDs) tuples."""
    pages, entities = [], []
    for page_id, (
        path,
        is_published,
        updated_at,
        product_type,
        *product_ids,
    ) in enumerate(page_specs, 1):
        pages.append(
            {
                "id": page_id,
                "path": path,
                "is_published": is_published,
                "page_updated_at": updated_at,
            }
        )
        entities += [
            (page_id, page_id, 81, product_type),
            *[(page_id, page_id, 83, raw_id) for raw_id in product_ids],
        ]
    return {
        f"cms_pages{suffix}": pages,
        f"cms_components{suffix}": [(page["id"], 0) for page in pages],
        f"cms_entities{suffix}": [
            (entity_id, *entity) for entity_id, entity in enumerate(entities)
        ],
    }


def _changes() -> list[tuple]:
    return [
        (1, HOME, 1, "rate", "--- 4\n", None, "updated", None, april(1), april(1)),
        (2, HOME, 1, "rate", "--- 5\n", "--- 3\n", "updated", None, april(5), april(5)),
        (3, HOME, 1, "fee", None, None, "updated", None, april(6), april(6, 9)),
        (4, HOME, 3, "rate", None, None, "updated", None, april(2), april(6, 9, 0, 1)),
        (5, PERSONAL, 4, "rate", None, None, "updated", None, april(3), april(3)),
        (6, HOME, 3, "fee", None, None, "pending", april(24, 9), april(7), april(7)),
        (7, HOME, 3, "term", None, None, "pending", april(25), april(7), april(7)),
        (8, HOME, 2, "fee", None, None, "canceled", april(30), april(7), april(7)),
    ]


def _activity() -> list[tuple]:
    def make_click(
        occurred_at: datetime,
        product: tuple,
        converted,
        earnings,
        channel,
        page=None,
        loaded_at=None,
    ) -> tuple:
        return (
            1,
            occurred_at.date(),
            occurred_at,
            "gts",
            *product,
            converted,
            earnings,
            page,
            channel,
            loaded_at or occurred_at,
        )

    offset_product = ("Acme", HOME, "Offset")
    month_end = datetime(2024, 3, 31, 12)
    pageviews = [
        (17, "/a", "Search(Google)"),
        (24, "/a?x", "Direct"),
        (16, "/a", "Direct"),
        (20, "/b", "Email"),
    ]
    pageviews += [
        (20, "/b", None),
        (1, "/old", None),
        *[(20, page, "Organic") for page in ("/draft", "/none", "/gts/1")],
    ]
    return [
        make_click(
            month_end,
            offset_product,
            1,
            Decimal(1),
            "Organic",
            "/old?x",
            loaded_at=april(1, 9),
        ),
        make_click(
            month_end,
            offset_product,
            0,
            Decimal(2),
            "Organic",
            loaded_at=april(1, 9, 0, 1),
        ),
        *[make_click(april(3), offset_product, None, Decimal(4), "Organic")] * 2,
        make_click(april(3), ("ACME", HOME, "Basic"), None, Decimal(8), None),
        make_click(april(3), ("Zed", "CarLoan", "Car"), 1, Decimal(16), "Direct"),
        make_click(april(24), ("New", HOME, "Gone"), None, None, None),
        *[
            (2, april(day).date(), None, "ga", *[None] * 5, page, channel, april(day))
            for day, page, channel in pageviews
        ],
    ]


def _responses() -> list[tuple]:
    def make_record(plan: str, cents: int | str, **fields) -> dict:
        return {"plan": plan, "price": {"cents": cents, "currency": "AUD"}, **fields}

    trip = {"reference": "R1", "trip": {"destination": "Fiji", "days": 7}}
    premiums = json.dumps(
        {
            **trip,
            "premiums": [
                make_record("A", 500, excess=100),
                None,
                make_record("B", 300),
            ],
        }
    )
    baggage_benefits = [
        {"name": "Bags", "cap": "100"},
        {"name": "bags", "cap": "unlimited"},
    ]
    products = [
        make_record("C", "300", code="C1", benefits={"benefit": baggage_benefits}),
        make_record(
            "D",
            "on request",
            code="C2",
            benefits={"benefit": {"name": "Dental", "cap": "50"}},
        ),
    ]
    envelope = json.dumps(
        {"Envelope": {"Body": {"policyResponse": {"products": {"product": products}}}}}
    )
    url_one = "https://one.example/?search=s"
    url_two = "https://two.example/?search=s"
    # In Sydney, 2 April begins at 13:00 UTC.
    responses = [
        (url_one, premiums, april(1, 12, 59, 59)),
        (url_one, premiums, april(1, 13)),
        (url_two, envelope, april(1)),
    ]
    responses += [(url_two, "oops", april(1))] * 2 + [
        (None, '{"quotes":[]}', april(1))
    ] * 2
    return [
        (response_id, *response) for response_id, response in enumerate(responses, 1)
    ]
