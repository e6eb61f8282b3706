"""Small input tables crowded with odd rows. All names, emails, cards and corrupted texts are made up for the tests."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import day
from tillstar.schemas import FEED_SCHEMAS, ORDER_COLUMNS

NUM_DAYS = 40
FILES_PER_TABLE = 3
HEADER = ",".join(ORDER_COLUMNS)

TYPICAL_VALUES = {
    "customer_id": ["1"] * 12 + [str(number) for number in range(2, 26)],
    "product_id": ["7", "7", "7", "1", "2", "3", "500"],
    "product_name": ["Lamp", "Lamp", "Caf\u00e9 Set"],
    "category": ["Home", "Home", "Books"],
    "store_id": ["1", "1", "2", "3", "9"],
    "channel": ["online", "in-store"],
    "quantity": ["1", "1", "2", "3", "5", "-1", "-3"],
    "unit_price": ["10", "10.00", "12.5", "33.33", "99.99", "100"],
}
EDGE_CASE_VALUES = {
    "order_id": [None, "", " ", " order-1", "ORDER-1"],
    "customer_id": [
        None,
        "",
        " ",
        " 2",
        "002",
        "+3",
        "4.0",
        "guest",
        "NULL",
        "-1",
        "0",
        "2147483647",
        "2147483648",
    ],
    "product_id": [None, "", "007", " 7", "7.0", "7.", "SKU-7", "0", "501", "\uff17"],
    "product_name": [
        None,
        "",
        " LAMP ",
        "Cafe\u0301 Set",
        'a "b", c',
        "back\\slash\\",
        "\U0001f4a1",
        "#1",
        "x" * 5000,
    ],
    "category": [None, "", " home", "Misc"],
    "store_id": [None, "", "007", "7.0", "WEB", "-1"],
    "channel": [None, "", "ONLINE", " online", "kiosk"],
    "quantity": [None, "", "0", "2.0", "two", " 4", "1000", "99999999999"],
    "unit_price": [
        None,
        "",
        "0",
        "-5",
        "0.005",
        ".5",
        "1e3",
        "$9.5",
        "9,5",
        "NaN",
        "1e999",
        "10d",
    ],
    "order_date": [
        None,
        "",
        "2024-1-5",
        "01/05/2024",
        "2024-02-30",
        "2024-01-05 10:00",
        " 2024-01-09",
    ],
}
KEY_COLUMNS = {
    "lineitem": ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"],
    "orders": ["o_orderkey"],
    "part": ["p_partkey"],
    "supplier": ["s_suppkey"],
}


def write(folder: Path, with_rows: bool = True) -> str:
    """Store every input table in the folder, each in several files so that it is read by several tasks."""
    schemas = {name: to_arrow_schema(schema) for name, schema in FEED_SCHEMAS.items()}
    schemas |= {
        name: pa.schema(dict.fromkeys(columns, pa.int64()))
        for name, columns in KEY_COLUMNS.items()
    }
    for name, schema in schemas.items():
        rows = getattr(_RowGenerator(), name)() if with_rows else []
        (folder / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            records = [
                dict(zip(schema.names, row)) for row in rows[part::FILES_PER_TABLE]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


class _RowGenerator:
    """The rows of each table, the same on every run."""

    def __init__(self):
        self._random = random.Random(7)
        self._pick = self._random.choice

    def raw_orders(self):
        rows = []
        for number in range(500):
            ordered_on = self._pick(range(1, NUM_DAYS))
            order = self._order(number, ordered_on)
            for _ in range(self._pick([1] * 8 + [2, 4])):
                landed_on = min(
                    ordered_on + self._pick([0] * 6 + [-1, 1, 7, 8, 15, 30]), NUM_DAYS
                )
                rows.append(
                    (*order, day(landed_on), self._pick(["online"] * 9 + ["a b/c%=+"]))
                )
        return rows + rows[:1] * 60

    def landing_files(self):
        files = [
            (f"north/date={day(number)}/channel=online/orders.csv", self._file(number))
            for number in range(1, 9)
        ]
        return files + [
            (
                "south/date=2024-01-01/channel=online/orders.csv",
                "\ufeff" + self._file(1).replace("\n", "\r\n"),
            ),
            (
                "south/date=2024-01-02/channel=online/orders.csv",
                self._file(2).replace("\n", "\r").rstrip("\r"),
            ),
            (
                "south/date=2024-01-03/channel=online/orders.csv",
                "\n  \n" + self._file(3) + "\n" + self._file(4),
            ),
            (
                "south/date=2024-01-04/channel=online/orders.csv",
                f"{HEADER.upper()}\nshort,1\n{'1,' * 12}\njunk\n,\n",
            ),
            ("south/date=2024-01-05/channel=online/orders.csv", HEADER),
            ("south/date=2024-01-06/channel=online/orders.csv", ""),
            ("_far east/date=someday/channel=a+b %20\u00e9/orders.csv", self._file(5)),
            ("south/date=2024-01-07/channel=online/orders.csv.tmp", self._file(7)),
            ("south/date=2024-01-07/channel=online/old/orders.csv", self._file(7)),
            ("south/date=2024-01-07/orders.csv", self._file(7)),
            ("south/_UPLOADING", ""),
        ]

    def order_corrections(self):
        rows = [
            (
                number,
                self._change(),
                self._time(),
                *self._order(self._pick(range(60)), self._pick(range(1, NUM_DAYS))),
            )
            for number in range(150)
        ]
        return rows + rows[::10]

    def customer_updates(self):
        rows = []
        for number in range(300):
            mailbox = self._pick(range(400))
            card = self._pick(range(400))
            email = self._pick(
                [
                    None,
                    "",
                    "none@example.com",
                    f"m{mailbox}@example.com",
                    f" M{mailbox}@example.com",
                ]
            )
            profile = (
                self._pick([None, "Ann", "Ann"]),
                email,
                self._pick([None, "", f"C{card}"]),
                "Leeds",
            )
            changed_at = self._pick([self._time()] * 15 + [None])
            rows.append(
                (
                    number,
                    self._customer(),
                    self._change(),
                    changed_at,
                    self._time(),
                    *profile,
                )
            )
        strangers = [
            (
                1000 + number,
                f"{100 + number}",
                "upsert",
                None,
                self._time(),
                None,
                "none@example.com",
                None,
                None,
            )
            for number in range(21)
        ]
        return rows + rows[::10] + strangers

    def loyalty_periods(self):
        rows = []
        for number in range(150):
            first = self._pick(range(1, NUM_DAYS))
            last = self._pick(
                [None, first - 1, first, first + 2, first + 6, first + 20]
            )
            validity = (
                day(self._pick([first] * 15 + [None])),
                day(last),
                self._pick([0, 0, 1, None]),
            )
            rows.append(
                (
                    number,
                    self._customer(),
                    self._pick(["Bronze", "Gold", "GOLD", None]),
                    *validity,
                )
            )
        return rows

    def account_merges(self):
        requests = [(self._customer(), self._customer()) for _ in range(20)]
        requests += [(str(number), str(number + 1)) for number in range(200, 210)] + [
            ("210", "205"),
            ("300", "300"),
        ]
        return [
            (number, *request, datetime(2024, 1, 1 + number % 2))
            for number, request in enumerate(requests)
        ]

    def product_catalog(self):
        lamp = ("7", "lamp ", "Home")
        return [
            lamp,
            lamp,
            ("7", "CAF\u00c9 SET", None),
            ("01", "Lamp", "Home"),
            ("2", None, "Books"),
            (None, "", ""),
        ]

    def store_directory(self):
        entries = [
            ("1", "Old", "York", "North", day(1)),
            ("01", "New", None, "North", day(2)),
        ]
        entries += [
            ("2", "B", "Bath", None, None),
            ("2", None, "Ayr", None, None),
            ("WEB", "Web", "", "", day(1)),
        ]
        return entries + [("77", "Unused", "Ely", "East", day(3))] * 2

    def lineitem(self):
        keys = [None, *range(1, 12)]
        return [
            (
                self._pick(range(1, 12)),
                self._pick(keys),
                self._pick(keys),
                self._pick(keys),
            )
            for _ in range(100)
        ]

    def orders(self):
        return [(key,) for key in range(1, 11)]

    part = supplier = orders

    def _order(self, number: int, ordered_on: int) -> tuple:
        usual = {
            **TYPICAL_VALUES,
            "order_id": [f"order-{number}"] * 9 + ["order-0"],
            "order_date": [str(day(ordered_on))],
        }
        return tuple(
            self._pick(
                (EDGE_CASE_VALUES if self._random.random() < 0.1 else usual)[name]
            )
            for name in ORDER_COLUMNS
        )

    def _file(self, ordered_on: int) -> str:
        text = io.StringIO()
        orders = [self._order(self._pick(range(300)), ordered_on) for _ in range(15)]
        csv.writer(text, lineterminator="\n").writerows([ORDER_COLUMNS, *orders])
        return text.getvalue()

    def _customer(self) -> str | None:
        return self._pick([*TYPICAL_VALUES["customer_id"], None, "02", "-1"])

    def _change(self) -> str:
        return self._pick(["upsert"] * 7 + ["delete", "delete", "UPSERT"])

    def _time(self) -> datetime:
        return datetime(2024, 1, 1) + timedelta(
            days=self._pick(range(NUM_DAYS)), hours=self._pick([0, 23])
        )
