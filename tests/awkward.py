"""Small synthetic raw tables that cover as many edge cases as their key constraints allow.

Values are sampled from short lists, so that ties, boundary values, nulls and collisions are common. The unusual
strings and malformed lines are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.frames import as_schema
from tablewright.jobs.raw import SCHEMAS

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  gaps ",
    "null",
    "NULL",
    "\\N",
    "#hash",
    "a,b",
    '"',
    '""',
    '"quoted"',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "ends\n",
    "\n",
    "carriage\rreturn",
    "both\r\nkinds",
    "\r",
    "\ttab\t",
    "nul\x00inside",
    "\ufeffmark",
    "É ß İ 📦",
    "～",
    "e\u0301",
    'long, "text"\n' * 3000,
]

# Job cutoff times, month and week boundaries, and local times that DST transitions skip or repeat.
_ANCHOR_DATES = [
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 1, 30),
    datetime(2024, 2, 29),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 4, 15),
    datetime(2024, 5, 1),
    datetime(2024, 6, 1),
    datetime(2024, 6, 29),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
]
_HOUR_OFFSETS = [0, 0, 0, 1, 6, 24, 26, 30, 48, 72]
_HEADER = "order_id,customer_id,order_date,amount,note"


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def text(self, *common_values):
        return self.maybe(
            EDGE_CASE_TEXTS[:-1] if self.random() < 0.15 else common_values
        )

    def near(self, timestamp):
        return timestamp + timedelta(
            hours=self.choice(_HOUR_OFFSETS), microseconds=self.choice([0, 0, 1, -1])
        )

    def moment(self):
        return self.near(self.choice(_ANCHOR_DATES))

    def money(self):
        if self.random() < 0.01:
            return Decimal(self.choice(["9999999999999999.99", "-9999999999999999.99"]))
        amounts = [
            "0",
            "0.01",
            "-0.01",
            "25",
            "99.99",
            "100",
            "100.01",
            "-40.5",
            "333.33",
            "999.99",
            "1000",
            "12345.67",
        ]
        return Decimal(self.choice(amounts))

    def customer(self):
        return 1 if self.random() < 0.34 else self.maybe([*range(-2, 45), 2**62 + 1])

    def with_copies(self, records, key_length):
        """Deduplicate records by key, add exact duplicates of 10% of them, and shuffle the result."""
        unique = list({record[:key_length]: record for record in records}.values())
        with_duplicates = unique + self.sample(unique, len(unique) // 10)
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_orders(draw):
    def generate_version():
        updated_at = draw.moment()
        return (
            draw.choice([*range(500), 2**62 + 1]),
            updated_at,
            draw.customer(),
            draw.maybe(range(34)),
            draw.text("1", "01", "2"),
            draw.maybe([draw.moment()]),
            draw.text(
                "placed", "shipped", "completed", "cancelled", "returned", "CANCELLED"
            ),
            draw.maybe([draw.money()]),
            draw.maybe(EDGE_CASE_TEXTS),
            draw.near(draw.choice([updated_at, draw.moment()])),
        )

    columns = "order_id updated_at customer_id product_id site order_date status amount note loaded_at"
    return columns, draw.with_copies([generate_version() for _ in range(900)], 2)


def _lines(draw):
    rates = [
        Decimal(rate)
        for rate in ("0", "1", "0.125", "0.0005", "-0.25", "25", "99999.9999")
    ]
    records = [
        (
            draw.randrange(520),
            draw.randrange(1, 4),
            draw.maybe(range(34)),
            draw.maybe([-2, 0, 1, 1, 1, 3, 2**31 - 1]),
            draw.maybe([draw.money()]),
            draw.maybe([None, *rates]),
        )
        for _ in range(900)
    ]
    return (
        "order_id line_no product_id quantity unit_price discount_rate",
        draw.with_copies(records, 2),
    )


def _generate_customers(draw):
    numbers = [
        "7",
        "007",
        " 12\t",
        "+5",
        "-5",
        "1.0",
        "1e3",
        "12345678",
        "9" * 19,
        "\x011",
        "٣",
        "12\n",
        "+",
    ]
    emails = [
        "a@b.example",
        " A@B.example",
        "a@b",
        "a@b.example\n",
        "a@b..example",
        "É@b.example",
        "x+y@c.example",
    ]

    def generate_version():
        updated_at = draw.moment()
        return (
            1 if draw.random() < 0.34 else draw.choice([*range(40), 2**62 + 1]),
            updated_at,
            draw.text("1", "0001", "12345", "📦"),
            draw.text(*numbers),
            draw.maybe(EDGE_CASE_TEXTS),
            draw.text(*emails),
            draw.text("basic", "gold", "platinum", "GOLD", "unknown"),
            draw.text("north", "south"),
            draw.text("Active", "Active", "Active", "Active", "Closed", " active "),
            draw.text("Y", "Y", "Y", "Y", "N"),
            draw.text("Online", "Retail", "Retail", "National"),
            draw.maybe(range(48)),
            draw.maybe([draw.money()]),
            draw.maybe([draw.moment().date()]),
            draw.near(draw.choice([updated_at, draw.moment()])),
        )

    columns = (
        "customer_id updated_at site customer_no customer_name email customer_tier region status order_flag "
        "channel parent_id credit_limit signup_date loaded_at"
    )
    return columns, draw.with_copies([generate_version() for _ in range(200)], 2)


def _generate_products(draw):
    records = [
        (
            product_id,
            draw.choice(EDGE_CASE_TEXTS),
            draw.text("tools", "safety"),
            draw.maybe([draw.money()]),
            draw.maybe(
                [
                    date(1, 1, 1),
                    date(1582, 10, 10),
                    date(2020, 2, 29),
                    date(9999, 12, 31),
                ]
            ),
            draw.maybe([True, False]),
            EDGE_CASE_TEXTS[product_id % len(EDGE_CASE_TEXTS)],
        )
        for product_id in range(30)
    ]
    return (
        "product_id product_name product_type list_price launched_on discontinued description",
        records,
    )


def _generate_subscriptions(draw):
    """Generate subscription snapshots. May has enough valid rows to be published; February has no snapshots."""
    snapshot_dates = [
        date(2024, month, day)
        for month, day in [(1, 1), (1, 2), (3, 30), (3, 31), (4, 1), (6, 9)]
    ]
    records = [
        (
            account,
            day,
            draw.customer(),
            draw.text("pro"),
            draw.maybe([1, 2]),
            draw.maybe([Decimal(5), draw.money()]),
        )
        for day in snapshot_dates
        for account in draw.sample(range(30), 24)
    ]
    may_records = [
        (account, date(2024, 5, day), account, "pro", day, Decimal(5))
        for account in range(25)
        for day in (1, 2, 3, 9)
    ]
    return (
        "account_id snapshot_date customer_id plan_type seats mrr",
        draw.with_copies(records, 2) + may_records,
    )


def _generate_installs(draw):
    def generate_attempt(install_id):
        attempted_at = draw.moment()
        return (
            install_id,
            draw.maybe([1, 1, 1, 11, *range(14)]),
            draw.text("phone", "kiosk", "Phone"),
            draw.text("north", "south"),
            draw.text("1.1", "11.1", "v1.1"),
            draw.maybe(
                [attempted_at] * 8
                + [datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(2031, 1, 1)]
            ),
            draw.maybe([True, False]),
            draw.maybe([-1, 0, 1, 19, 20, 399]),
            draw.maybe(EDGE_CASE_TEXTS),
            draw.near(attempted_at),
        )

    columns = (
        "install_id device_id device_type region release_version install_date succeeded duration_ms error_text "
        "received_at"
    )
    return columns, draw.with_copies(
        [generate_attempt(install_id) for install_id in range(500)], 1
    )


def _generate_ledger(draw):
    types = ["invoice"] * 6 + ["refund", "adjustment", "invoice ", "Invoice", ""]
    records = [
        (
            entry_id,
            draw.maybe(range(520)),
            draw.choice(types),
            draw.money(),
            draw.moment(),
        )
        for entry_id in range(1900)
    ]
    return "entry_id order_id entry_type amount posted_at", records


def _generate_quotes(draw):
    records = [
        (
            quote_id,
            draw.customer(),
            draw.randrange(34),
            draw.moment(),
            draw.maybe([-1, 0, 5, 2**31 - 1]),
            draw.maybe([draw.money()]),
            draw.money(),
            draw.maybe([True, False]),
        )
        for quote_id in range(200)
    ]
    return (
        "quote_id customer_id product_id quoted_at quantity list_price quoted_price accepted",
        records,
    )


def _generate_landing(draw):
    fields = [
        (["1", '"002"', "9" * 18], ["", "9" * 19, " 1", "+1", "-1", "٣", "1\r"]),
        (["7", "", '""'], ["x", "7.0", '"7" ']),
        (
            ["2024-02-29 23:59:59", '"2024-03-10 02:30:00"', "0001-01-01 00:00:00", ""],
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:60",
                "0000-01-01 00:00:00",
                "2024-1-1",
            ],
        ),
        (
            ["5", "-0.5", "9" * 16 + ".99", ""],
            ["1.234", '"1,5"', ".5", "5.", "1e3", "9" * 17],
        ),
        (
            [
                "",
                " a ",
                '"a,""b"""',
                '""""',
                "back\\",
                "📦\u2028",
                '"' + '""x' * 20000 + '"',
            ],
            ['a"b', '"open', "a,b", '"a"b"'],
        ),
    ]
    headers = [_HEADER] * 4 + [
        _HEADER + ",x",
        _HEADER + ",",
        "x," + _HEADER,
        _HEADER.upper(),
        "",
        "note,amount",
        None,
    ]
    records = []
    for file_index, header in enumerate(headers):
        body = [
            ",".join(
                draw.choice(bad if draw.random() < 0.1 else good)
                for good, bad in fields
            )
            for _ in range(60)
        ]
        lines = [header, *([] if file_index == 0 else [*body, "", _HEADER, ",,,,"])]
        records += [
            (f"file{file_index}.csv", line_no, text, draw.moment())
            for line_no, text in enumerate(lines, start=1)
            if text is not None
        ]
    return "file_name line_no line_text delivered_at", records


def _generate_weather(draw):
    records = [
        (
            draw.choice(["1", "2", ""]),
            draw.moment(),
            draw.maybe([-0.5, 21.0]),
            draw.text("rain"),
            draw.moment(),
        )
        for _ in range(300)
    ]
    return "site observed_at temperature_c conditions loaded_at", draw.with_copies(
        records, 2
    )


def _generate_bands(draw):
    bounds = [
        (0, 25),
        (25, 100),
        (50, 1000),
        (100, 100),
        (500, 100),
        (999, None),
        (-50, 0),
    ]
    records = []
    for band_id, (low, high) in zip(
        draw.sample(range(20), len(bounds)), bounds, strict=True
    ):
        score_name = "order_amount" if low >= 0 else "customer_revenue"
        records.append(
            (
                band_id,
                score_name,
                f"band {band_id}",
                Decimal(low),
                high and Decimal(high),
            )
        )
    return "band_id score_name band lower_bound upper_bound", records


def _generate_costs(draw):
    return "product_id unit_cost", [
        (product_id, draw.maybe([draw.money()])) for product_id in range(3, 33)
    ]


_TABLE_GENERATORS = {
    "raw_orders": _generate_orders,
    "raw_order_lines": _lines,
    "raw_customers": _generate_customers,
    "raw_products": _generate_products,
    "raw_subscriptions": _generate_subscriptions,
    "raw_installs": _generate_installs,
    "ledger_entries": _generate_ledger,
    "price_quotes": _generate_quotes,
    "landing_lines": _generate_landing,
    "weather_readings": _generate_weather,
    "score_bands": _generate_bands,
    "product_costs": _generate_costs,
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables as Parquet. Unspecified tables are empty, and columns omitted from a row are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(as_schema(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all raw tables with edge-case rows. The output is deterministic for a given seed."""
    draw, tables = _RandomDataGenerator(seed), {}
    for name, generate in _TABLE_GENERATORS.items():
        columns, records = generate(draw)
        tables[name] = [
            dict(zip(columns.split(), record, strict=True)) for record in records
        ]
    return write_tables(folder, **tables)
