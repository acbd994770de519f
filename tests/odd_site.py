"""A small synthetic dataset made up almost entirely of edge cases.

Values are sampled from short lists, so nulls, ties, duplicates and boundary values often occur together.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

PROVIDERS = ["Acme Bank", "Acme Bank", "ACME BANK", "Acme Bank ", "Écu & Co", "", None]
TYPES = [
    "HomeLoan",
    "HomeLoan",
    "PersonalLoan",
    "PetInsurance",
    "InternationalMoneyTransfer",
    "Electricity",
]
NAMES = [
    "Basic",
    "basic",
    "Offset Plus",
    "Offset Plus Extra",
    "TOTAL",
    'A "b", c\\\n',
    "特別😀",
    "Ａ",
    "",
    None,
]
GROUPS = ["Home Range", None]
CENTS = [100, 100, 250, -5, "0300", "-5", "on request", 1.5, 10**20]
PATHS = [
    "/best-loans",
    "/BEST",
    "/x/best",
    "/guide",
    "/guide ",
    "/news",
    "/a",
    "/b",
    "/c",
    "",
    "/gts/1",
    None,
]
CHANNELS = [
    "Search(Google)",
    "Search(Bing)",
    "Search",
    "Organic",
    "Direct",
    "direct",
    "",
    None,
]
VALUES = [
    "--- 5.5\n",
    "--- '6.1'\n",
    "---\n- a\n- b\n",
    "a---b",
    "5.5\n",
    "--- x\r\n",
    "",
    None,
]
# Cursors, run times and month ends, each with adjacent timestamps, plus a time in New York's DST gap.
MOMENTS = [
    timestamp + timedelta(seconds=offset)
    for timestamp in (
        datetime(2024, 2, 21),
        datetime(2024, 3, 1, 9),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 4, 1),
        datetime(2024, 4, 1, 9),
        datetime(2024, 4, 8, 9),
        datetime(2024, 4, 16, 9),
        datetime(2024, 4, 24, 9),
    )
    for offset in (-1, 0, 0.5)
]
DAYS = [
    date(2024, 2, 29),
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(2024, 3, 31),
    None,
] + [date(2024, 4, day) for day in (1, 2, 8, 15, 16, 17, 23, 24)]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table."""
    choice = random.Random(seed).choice
    keys = [
        (product_type, product_id)
        for product_type in dict.fromkeys(TYPES)
        for product_id in range(1, 9)
    ]
    products = [
        (
            product_id,
            product_type,
            choice(NAMES),
            choice([1, None]),
            choice(PROVIDERS),
            choice([7, None]),
            choice(GROUPS),
        )
        for product_type, product_id in keys
    ]
    # Skew the join keys: a third of all references point to one product.
    foreign_keys = [
        *keys,
        *[keys[0]] * 22,
        ("HomeLoan", None),
        (None, 1),
        ("MppTab", 1),
        ("HomeLoanVersion", 1),
    ]
    return {
        "products": products,
        "activity": _activity(choice, products),
        "report_rules": _rules(),
        **_cms(choice),
        "field_changes": [
            (
                change_id,
                *choice(foreign_keys),
                choice(["rate", "rate", "fee", "Fee", "gts", None]),
                choice(VALUES),
                choice(VALUES),
            )
            + (
                choice(["updated"] * 5 + ["pending", "canceled", None]),
                choice([None, *MOMENTS[-3:]]),
            )
            + (choice(MOMENTS), choice(MOMENTS))
            for change_id in range(900)
        ],
        "links": [
            (link_id, *choice(foreign_keys), choice([1, 1, 0, None]))
            for link_id in range(50)
        ],
        "link_versions": [
            (
                version_id,
                choice([0] * 10 + list(range(20))),
                *choice(foreign_keys),
                choice([1, 1, 0, None]),
                choice(MOMENTS),
            )
            for version_id in range(120)
        ],
        "quote_responses": [
            (response_id, _request(choice), _response(choice), choice(_UTC_MOMENTS))
            for response_id in range(150)
        ],
        **{
            f"{name}_earlier": rows
            for name, rows in _cms(choice).items()
            if name != "cms_names"
        },
    }


def _activity(choice, products: list[tuple]) -> list[tuple]:
    catalog_keys = [
        (provider, product_type, name)
        for _, product_type, name, _, provider, _, _ in products
    ]
    rows = []
    for _ in range(900):
        random_key = (
            choice(PROVIDERS),
            choice([*TYPES, "CarLoan", None]),
            choice([*NAMES, "OFFSET  PLUS", "Offset Plu"]),
        )
        page = choice([*PATHS, "/draft", "/gone"])
        rows.append(
            (
                choice(range(300)),
                choice(DAYS),
                choice([*MOMENTS, None]),
                choice(["gts", "gts", "gts", "ga", "ga", "GTS", None]),
            )
            + choice([random_key, choice(catalog_keys)])
            + (
                choice([0, 0, 1, None]),
                choice([Decimal("1.25"), Decimal("-0.10"), Decimal(0), None]),
            )
            + (
                page and page + choice(["", "?a=1?b"]),
                choice(CHANNELS),
                choice(MOMENTS),
            )
        )
    return rows + rows[:40] + rows[:10]


def _rules() -> list[tuple]:
    return [
        (
            "a",
            "acme bank",
            "HomeLoan",
            "product",
            ["Spend", "Clicks"],
            None,
            None,
            None,
        ),
        ("a", "ACME bank", "CarLoan", "type", ["Apps"], "(", None, None),
        (
            "a",
            "Écu & Co",
            "PersonalLoan",
            "regex",
            ["Clicks"],
            "^Offset|c$",
            "Z first",
            "A second",
        ),
        ("a", "Acme Bank", "PetInsurance", "Type", ["Clicks"], None, None, None),
        (
            "007",
            "Acme Bank",
            "HomeLoan",
            "regex",
            ["Clicks", "Apps", "Spend"],
            "nothing",
            "Some",
            "Rest",
        ),
        (
            "b/c=d %",
            "ÉCU & CO",
            "PetInsurance",
            "product",
            ["Clicks"],
            None,
            None,
            None,
        ),
        ("", "Acme Bank ", "HomeLoan", "type", ["Clicks"], None, None, None),
        ("quiet", "Nobody", "HomeLoan", "type", ["Clicks"], None, None, None),
        (
            "bad",
            "Acme Bank",
            "HomeLoan",
            "type",
            ["Clicks", "Clicks"],
            None,
            None,
            None,
        ),
        ("bad", "Acme Bank", "CarLoan", "type", ["Clicks", None], None, None, None),
        ("bad", "Acme Bank", "PersonalLoan", "regex", ["Clicks"], "[a", "One", "Two"),
        ("bad", "Acme Bank", "PetInsurance", "regex", ["Clicks"], "a", "Same", "Same"),
        ("bad", "Acme Bank", "Electricity", "regex", None, "", None, None),
    ]


def _cms(choice) -> dict[str, list[tuple]]:
    # Boundary values: the end of the 180th day before the reporting date and the start of the 179th.
    update_times = [
        None,
        datetime(2023, 10, 27, 23, 59, 59),
        datetime(2023, 10, 28),
        datetime(2022, 1, 1),
        *MOMENTS[6:12],
    ]
    product_ids = [
        *"1111123456789",
        " 2 ",
        "03",
        "+4",
        "-1",
        "5.0",
        "6x",
        "7\n",
        "",
        "9" * 20,
        None,
    ]
    product_types = [*TYPES, "CarLoan", "homeloan", "HomeLoan ", None]
    page_ids = [*range(26), None]
    component_ids = [*range(62), None]
    entities = [(choice([83, 382, 382, 84]), choice(product_ids)) for _ in range(220)]
    entities += [
        (choice([81, 381, 381, 12]), choice(product_types)) for _ in range(130)
    ]
    return {
        "cms_pages": [
            (
                page_id,
                choice(PATHS),
                choice([1] * 6 + [0, None]),
                choice([None, MOMENTS[0]]),
                choice(update_times),
            )
            + (choice([1, 2, 9, None]), choice([1, 9, None]))
            for page_id in range(24)
        ]
        + [(24, "/draft", 0, None, None, None, None)],
        "cms_components": [
            (component_id, choice([0] * 6 + [1, None])) for component_id in range(60)
        ],
        "cms_entities": [
            (entity_id, choice(page_ids), choice(component_ids), *entity)
            for entity_id, entity in enumerate(entities)
        ],
        "cms_authors_pages": [
            (choice(page_ids), choice([1, 2, 3, 4, 5, 9, None])) for _ in range(40)
        ],
        "cms_names": [
            *[
                (author_id, "author", name)
                for author_id, name in enumerate(
                    ["Bo", "al", "Bo", "Çem, Jr", None], start=1
                )
            ],
            *[(1, "user", "Ed"), (2, "user", None), (1, "template", "Guide")],
        ],
    }


# Both export timestamps, plus the hour that repeats when DST ends in Sydney.
_UTC_MOMENTS = [
    datetime(2024, 3, 17, 22),
    datetime(2024, 3, 17, 22, 0, 1),
    datetime(2024, 4, 6, 12, 59),
    datetime(2024, 4, 6, 15, 50),
    datetime(2024, 4, 6, 16, 10),
    datetime(2024, 4, 23, 23, 0, 1),
]


def _request(choice) -> str | None:
    query = choice(
        [
            "search=s1&dest=a%20b",
            "research=x&search=s2&search=s1",
            "dest=&search=",
            "days=9&age=x&search=s1",
        ]
    )
    return choice(
        [
            f"https://one.example/p?{query}",
            f"https://two.example:8443/?{query}",
            "no url",
            None,
        ]
    )


def _response(choice) -> str | None:
    def make_random_shape(factory):
        return choice(
            [[factory(), None, factory(), 3], [factory()], factory(), [], None]
        )

    def make_benefit():
        return {
            "name": choice(["medical", "Medical", "bags", 5, None]),
            "cap": choice(["100", 250, "unlimited", -1, True]),
        }

    def make_record():
        price = {"cents": choice(CENTS), "currency": choice(["AUD", 36])}
        return {
            "plan": choice(['Top "Max", é', "", 7, None]),
            "price": choice([price, price, price, 5]),
            "excess": choice([0, "50", 2.5]),
            "code": choice(["P1", 1]),
            "cover": {
                "medical": 5,
                "baggage": choice([{"limit": 2, "insured": False}, None]),
            },
            "extras": choice([[], ["golf", "a, b"]]),
            "benefits": {"benefit": make_random_shape(make_benefit)},
        }

    documents = [
        {
            "reference": choice(["Q1", 1]),
            "trip": {"destination": "é", "days": choice([3, "4", "x"])},
            "premiums": make_random_shape(make_record),
        },
        {
            "meta": {"notes": {}, "agent": None},
            "premiums": choice([None, 1]),
            "quotes": make_random_shape(make_record),
        },
        {
            "Envelope": {
                "Body": {
                    "policyResponse": {
                        "products": {"product": make_random_shape(make_record)}
                    }
                }
            }
        },
    ]
    payload = json.dumps(
        choice([*documents * 3, {"Quotes": [{}]}, [], None]), indent=choice([None, 1])
    )
    return choice(
        [payload] * 12 + [payload[:-1], payload + " x", "<html>", " \n", None]
    )
