"""A small synthetic test dataset with frequent edge cases.

Low-cardinality keys and timestamps produce many ties and gaps exactly equal to a threshold. Rows
contain nulls, are duplicated, and arrive up to days late. Some lines are deliberately corrupted.
"""

import random
from collections.abc import Callable

import pyarrow as pa

from tests.support import EPOCH, create_arrow_table, at

_ANCHOR_OFFSETS = [
    -86_400,
    -905,
    -3,
    0,
    600,
    897,
    900,
    1800,
    2700,
    3597,
    25_200,
    86_400,
    400_000,
]


def generate_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    """Generate all tables, keyed by name, with rows in arrival order."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_offset() -> float:
        return (
            choice(_ANCHOR_OFFSETS) + rng.randrange(8) + choice([0, 0, 0, 0, 0.5, 61])
        )

    def make_behavior() -> tuple:
        event_type = choice(
            ["pv"] * 5 + ["cart", "cart", "buy", "buy", "fav", "PV", "a,b"]
        )
        user_id = choice([1, 1, 1, 2, -3, 2**62, rng.randrange(40)])
        return (
            user_id,
            choice([1, 1, 2, rng.randrange(12)]),
            choice([7, 7, 8]),
            event_type,
            random_offset(),
        )

    def make_request() -> tuple:
        url = choice(["/", "/", "/a", "/A", "/é", "/😀", "/～", "/b?c=1,2", "/%s", ""])
        return f"192.0.2.{rng.randrange(4)}", "-", "GET", url, random_offset()

    def make_marketing_event() -> tuple:
        device_id = choice(
            ["", "00000000-0000-0000-0000-000000000000", *"abcdefghijklmnop"]
        )
        event_type = choice(
            ["CLICK", "CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall"]
        )
        return (
            device_id,
            event_type,
            choice(["store", "store ", "Feed"]),
            int((EPOCH + random_offset()) * 1000),
        )

    def make_click() -> tuple:
        user_id, ad_id = choice(
            [(1, 1), (1, 1), (1, 1), (rng.randrange(5), rng.randrange(4))]
        )
        return (
            user_id,
            ad_id,
            choice(["north", "süd", ""]),
            choice(["alpha", "beta"]),
            random_offset(),
        )

    def make_login() -> tuple:
        event_type = choice(["fail"] * 8 + ["success", "success", "FAIL"])
        return (
            choice([1, rng.randrange(30)]),
            choice(["192.0.2.1"] * 6 + ["::1", ""]),
            event_type,
            random_offset(),
        )

    def random_transaction_id() -> str:
        return choice(["", "0", "0", *[f"t{rng.randrange(150)}"] * 3])

    def make_order() -> tuple:
        event_type = choice(["create", "create", "pay", "pay", "refund"])
        return (
            choice([1, *[rng.randrange(120)] * 5]),
            event_type,
            random_transaction_id(),
            random_offset(),
        )

    def make_receipt() -> tuple:
        return random_transaction_id(), choice(["card", "wallet"]), random_offset()

    def add_duplicates_and_delays(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 15)
        return sorted(
            rows, key=lambda row: row[-1] + choice([0] * 12 + [3, 70, 4000, 500_000])
        )

    def inject_nulls(row: tuple) -> tuple:
        return tuple(None if rng.random() < 0.02 else value for value in row)

    def generate_records(make_row: Callable[[], tuple], count: int) -> list[tuple]:
        return [
            inject_nulls(row)
            for row in add_duplicates_and_delays([make_row() for _ in range(count)])
        ]

    def maybe_corrupt(text: str) -> str | None:
        malformed_variants = [
            None,
            "",
            text[:5],
            f"x{text}",
            f"{text}000",
            text.replace("/03/", "/13/"),
        ]
        benign_variants = [
            f"{text}\r",
            f"\t{text}",
            f"+0{text}",
            text.replace(",", " , ") + ",more",
        ]
        return choice([text] * 70 + malformed_variants + benign_variants)

    def format_csv_line(row: tuple) -> str | None:
        return maybe_corrupt(",".join(map(str, (*row[:-1], EPOCH + int(row[-1])))))

    def format_log_line(row: tuple) -> str | None:
        ip, user, method, url, seconds = row
        return maybe_corrupt(
            f"{ip} {user} - {at(seconds):%d/%m/%Y:%H:%M:%S} +0800 {method} {url}"
        )

    def generate_lines(
        make_row: Callable[[], tuple],
        count: int,
        format_line: Callable = format_csv_line,
    ) -> list[tuple]:
        return [
            (format_line(row),)
            for row in add_duplicates_and_delays([make_row() for _ in range(count)])
        ]

    payments = [("order", *make_order()) for _ in range(350)]
    payments += [("receipt", *make_receipt()) for _ in range(200)]
    tables = {
        "behaviors": generate_records(make_behavior, 600)
        + [(99, 3, 7, "pv", hour * 3600) for hour in range(17)],
        "access_log": generate_records(make_request, 300),
        "ad_clicks": [
            (*row, (row[-1] or 0) + 5) for row in generate_records(make_click, 700)
        ],
        "logins": generate_records(make_login, 700),
        "order_events": generate_records(make_order, 350),
        "receipts": generate_records(make_receipt, 200),
        "behavior_lines": generate_lines(make_behavior, 400),
        "access_lines": generate_lines(make_request, 300, format_log_line),
        "ad_click_lines": generate_lines(make_click, 600),
        "login_lines": generate_lines(make_login, 400),
        "payment_lines": [
            (row[0], format_csv_line(row[1:]))
            for row in add_duplicates_and_delays(payments)
        ],
    }
    tables_with_seq = {
        name: create_arrow_table(
            name, [(3 * index - 100, *row) for index, row in enumerate(rows)]
        )
        for name, rows in tables.items()
    }
    return {
        **tables_with_seq,
        "marketing_events": create_arrow_table(
            "marketing_events", generate_records(make_marketing_event, 150)
        ),
    }
