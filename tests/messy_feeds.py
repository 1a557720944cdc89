"""Generate small synthetic test feeds with a high density of edge cases.

Values are sampled from short lists, so ties, boundary values, nulls, dangling foreign keys and
duplicates are common. The addresses are fictitious, and the malformed JSON and settlement lines
are intentional.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

ONE_MICROSECOND = timedelta(microseconds=1)
# Timestamps near a DST gap, a month end, a leap day and the Unix epoch.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1),
    datetime(2024, 3, 10, 1),
    datetime(2023, 12, 31, 23),
    datetime(2024, 2, 28, 23),
    datetime(1969, 12, 31, 23),
]
DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, 1, 10, 60, 1440, 20000, -5, -180)
]
ACCOUNT_IDS = [None, 1, 1, 1, 2, 3, 4, -5, 2**62]
PRODUCT_IDS = [None, 1, 1, 1, 2, 2, 3, 4, 5, 99]
COUNTRIES = [None, "DE", "DE", "de", ""]
SEGMENTS = [None, "basic", "basic", "plus"]
EMAILS = [None, "", "  ", "a@x.example", " A@X.example "]
EMAILS += ["é@x.example", "É@x.example", "\ta@x.example"]
EVENT_TYPES = [
    None,
    "",
    "ping",
    "\tview",
    " VIEW ",
    "Cart",
    "purchase ",
    "search",
    "error",
]
EVENT_TYPES += ["view"] * 5 + ["cart", "purchase"] * 2
URLS = [
    None,
    "/p",
    "/p",
    "/p?utm_source=Mail",
    "/p?a=1&utm_source=ads&utm_source=second",
    "/p?utm_source=&utm_source=second",
    "/p#top?utm_source=fragment",
    "/p?x_utm_source=no&UTM_SOURCE=no",
    "/p?next=/q?utm_source=nested",
    "/p&utm_source=path",
    "/p?utm_source= Ü%20b=c?d#utm_source=e",
]
PROPS = [
    None,
    "",
    "null",
    "[]",
    '[{"platform":"web"}]',
    '{"platform":"web","app":{"build":401},"query":" Lamp "}',
    '{"platform":"k\\u00efosk","app":{"build":-1},"query":"\\u00c9clair"}',
    '{"platform":7,"app":{"build":"401"},"query":7}',
    '{"platform":"","app":{"build":4.0},"query":"  "}',
    '{"app":{"build":2147483648},"platform":"web","query":"lamp"}',
    '{"app":"{\\"build\\":3}","platform":"web"}',
    '{"platform":"web","query":"lamp","app":{"build":40',
    '{"platform":"web","query":"lamp"} and more',
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 1e13]
EDGE_CASE_DOUBLES += [9999999999999.99, 1.005, -2.675, 0.1, 0.0, 17.0]


def generate_messy_feeds(seed: int) -> dict[str, list[dict]]:
    """Return rows for every input table."""
    rng = Random(seed)

    def make_rows(id_column: str, ids, **choices) -> list[dict]:
        def sample(values):
            return values() if callable(values) else rng.choice(values)

        return [
            {id_column: i, **{name: sample(v) for name, v in choices.items()}}
            for i in ids
        ]

    def random_timestamp() -> datetime:
        offset = timedelta(
            days=rng.choice([0, 0, 0, 1, 7]), minutes=30 * rng.randrange(5)
        )
        return (
            rng.choice(BASE_TIMESTAMPS)
            + offset
            + rng.choice([-1, 0, 0, 0, 1]) * ONE_MICROSECOND
        )

    def add_received_ts(
        feed: list[dict], time_column: str, nullable: bool = True
    ) -> list[dict]:
        for row in feed:
            delay = rng.choice(DELAYS) - rng.randrange(2) * ONE_MICROSECOND
            row["received_ts"] = row[time_column] + delay
            if nullable and rng.random() < 0.04:
                row[time_column] = None
        return feed

    def add_duplicates(feed: list[dict]) -> list[dict]:
        feed = feed + rng.choices(feed, k=len(feed) // 4) + [feed[0]] * (len(feed) // 2)
        return rng.sample(feed, len(feed))

    def random_settlement_line() -> str:
        fields = [
            rng.choice(["T1", "T1", " T2 ", "t1", "", f"T{rng.randrange(200)}"]),
            rng.choice(["P1", "P2", " P3", "P4", "P9", '"P1"', " "]),
            rng.choice(
                ["2024-02-29", " 2024-03-01 ", "1900-01-01"] * 5
                + [
                    "2023-02-29",
                    "1899-12-31",
                    "2024-3-1",
                    "2024-03-01\n",
                    "settled_on",
                    "",
                ]
            ),
            rng.choice(
                ["10.00", " -0.50 ", "999999999999.99"] * 5
                + ["1000000000000.00", "1.5", "1,50", "+1.00", "١.٠٠", "1.00\n", ""]
            ),
            rng.choice(["", "memo", '"open quote', "ü" * 300, "two|parts"]),
        ]
        return "|".join(fields[: rng.choice([5] * 12 + [0, 3])])

    def nullable_decimals(*texts: str) -> list[Decimal | None]:
        return [None, *map(Decimal, texts)]

    events = make_rows(
        "event_id",
        range(900),
        event_ts=random_timestamp,
        account_id=ACCOUNT_IDS,
        device_id=[None, 1, 1, 1, 2, 3],
        event_type=EVENT_TYPES,
        product_id=PRODUCT_IDS,
        latency_ms=[None, -1, 0, 7, 250, 2**31 - 1],
        url=URLS,
        props=PROPS,
    )
    sparse_id_ranges = {"account_id": range(10, 60), "device_id": range(10, 60)}
    events += make_rows(
        "event_id", range(900, 980), event_ts=random_timestamp, **sparse_id_ranges
    )
    orders = make_rows(
        "order_id",
        range(150),
        placed_ts=random_timestamp,
        account_id=ACCOUNT_IDS * 3 + list(range(10, 40)),
        channel=[None, "web", "Web", "app", "phone", "kiosk", "fax"],
        currency=[None, "EUR", "EUR", "eur", "USD", "USD", "CHF", "XXX"],
        payment_ref=[None, "P1", "P2", "P3", "p1", "", "P7"],
        ship_to=[
            None,
            {"country": None, "postcode": "1"},
            {"country": "DE", "postcode": None},
        ],
        note=[None, "ring\ntwice"],
        was_returned=[None, True, False],
    )
    order_lines = make_rows(
        "line_id",
        range(400),
        order_id=[1] * 60 + list(range(20, 170)),
        product_id=PRODUCT_IDS * 2 + list(range(6, 25)),
        quantity=[None, -2, 0, 1, 1, 3, 2**31 - 1],
        unit_price=nullable_decimals("0.01", "0.05", "19.99", "-3.00", "99999999.99"),
        discount=nullable_decimals("0.00", "0.15", "0.50", "-9.99"),
    )
    updates = make_rows(
        "update_id",
        range(220),
        changed_ts=random_timestamp,
        account_id=ACCOUNT_IDS[1:] * 4 + list(range(20, 50)),
        op=["insert", "update", "update", "delete", "delete", "DELETE", "touch"],
        email=EMAILS,
        country=COUNTRIES,
        segment=SEGMENTS,
    )
    return {
        "activity_log": add_duplicates(add_received_ts(events, "event_ts")),
        "shop_orders": add_received_ts(orders, "placed_ts"),
        "order_lines": add_duplicates(order_lines),
        "account_updates": add_duplicates(
            add_received_ts(updates, "changed_ts", nullable=False)
        ),
        "settlement_lines": make_rows(
            "row_id", range(300), file_name="ab", raw_line=random_settlement_line
        ),
        "accounts": make_rows(
            "account_id",
            range(-5, 35),
            email=EMAILS,
            country=COUNTRIES,
            segment=SEGMENTS,
            created_ts=BASE_TIMESTAMPS,
            referred_by=[None, 1, 1, 1, *range(-5, 38)],
        ),
        "products": make_rows(
            "product_id",
            range(1, 22),
            category_id=[None, *range(16)],
            list_price=nullable_decimals("5.00"),
            tags=[None, [], [None, "", " "], ["a", " A ", "b"], ["Ü", "ü"], ["b"]],
        ),
        "categories": make_rows(
            "category_id",
            range(14),
            parent_id=[None, *range(16)],
            category_name=[None, "x", "y"],
        ),
        "fx_rates": make_rows(
            "rate_id",
            range(16),
            currency=["USD", "CHF"],
            rate_date=[date(2024, 1, 1), date(2024, 2, 28), date(2024, 3, 11)],
            eur_rate=nullable_decimals(
                "0.499999", "0.500000", "1.234567", "9999.999999"
            ),
        ),
        "region": make_rows("r_regionkey", range(3), r_name=["NORTH", "SOUTH"]),
        "nation": make_rows(
            "n_nationkey", range(5), n_name=["A", "B", "C"], n_regionkey=range(4)
        ),
        "customer": make_rows(
            "c_custkey",
            range(40),
            c_name=[None, "c"],
            c_nationkey=[None, *range(6)],
            c_acctbal=EDGE_CASE_DOUBLES,
        ),
        "orders": make_rows(
            "o_orderkey",
            range(90),
            o_custkey=[None, *range(44)],
            o_orderstatus=[None, "F"],
            o_orderdate=[None, *BASE_TIMESTAMPS],
        ),
        "lineitem": add_duplicates(
            make_rows(
                "l_orderkey",
                rng.choices(range(10, 100), k=300),
                l_quantity=EDGE_CASE_DOUBLES,
                l_extendedprice=EDGE_CASE_DOUBLES,
                l_discount=EDGE_CASE_DOUBLES,
                l_returnflag=[None, "A", "a"],
                l_linestatus=[None, "F", ""],
            )
        ),
    }
