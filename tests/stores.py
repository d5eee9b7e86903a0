"""Small store datasets for tests. All names, addresses and malformed records are synthetic."""

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, DateType, DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.model import (
    EXPORT_LINES_SCHEMA,
    ORDER_FEED_SCHEMA,
    PRICE_TRIALS_SCHEMA,
    SAVED_FILTERS_SCHEMA,
    SCHEMAS,
    STATUSES,
    Shop,
)

ALL_SCHEMAS = {
    **SCHEMAS,
    "order_feed": ORDER_FEED_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "saved_filters": SAVED_FILTERS_SCHEMA,
    "price_trials": PRICE_TRIALS_SCHEMA,
}

FEED_START = datetime(2026, 3, 1, tzinfo=UTC)

# Golden dataset of eleven orders, for which the expected reports were calculated by hand.
GOLDEN_TABLES = {
    "customers": [
        ("C1", "Ada", "c1@example.com", "2024-01-05", "West", "Premium"),
        ("C2", "Bo", "c2@example.com", "2024-01-20", "West", "Regular"),
        ("C3", "Cy", "c3@example.com", "2024-01-31", "East", "Budget"),
        ("C4", "Di", "c4@example.com", "2024-02-10", "East", "Regular"),
        ("C5", "Ed", "c5@example.com", "2024-04-01", "South", "Regular"),
        ("C6", "Flo", "c6@example.com", "2024-04-15", "Midwest", "Budget"),
    ],
    "products": [
        ("SKU1", "Alpha Laptop", "Electronics", "Laptops", 100, 60),
        ("SKU2", "Beta Footwear", "Apparel", "Footwear", 10.10, 8),
        ("SKU3", "Gamma Footwear", "Sports", "Footwear", 50, 30),
        ("SKU4", "Delta Makeup", "Beauty", "Makeup", 20, 5),
    ],
    "orders": [
        ("O01", "C1", "2024-01-10", "Delivered", 0),
        ("O02", "C1", "2024-02-29", "Shipped", 4.99),
        ("O03", "C2", "2024-02-01", "Delivered", 7.99),
        ("O04", "C4", "2024-01-15", "Delivered", 0),
        ("O05", "C5", "2024-04-30", "Delivered", 12.99),
        ("O06", "C6", "2024-04-16", "Cancelled", 0),
        ("O07", "C3", "2024-04-02", "Shipped", 0),
        ("O08", "C1", "2025-01-03", "Delivered", 19.99),
        ("O09", "C2", "2024-03-05", "Returned", 0),
        ("O10", "C5", "2024-05-01", "Delivered", 0),
        ("O11", "C3", "2024-03-09", "Processing", 0),
    ],
    "order_items": [
        ("I01", "O01", "SKU1", 2, 100, 0.10),
        ("I02", "O01", "SKU2", 1, 10.10, 0.05),
        ("I03", "O02", "SKU3", 1, 50, 0),
        ("I04", "O03", "SKU1", 1, 100, 0.20),
        ("I05", "O04", "SKU2", 1, 10.10, 0.05),
        ("I06", "O05", "SKU3", 4, 50, 0.15),
        ("I07", "O06", "SKU4", 1, 20, 0),
        ("I08", "O07", "SKU2", 3, 10.10, 0),
        ("I09", "O08", "SKU1", 1, 100, 0),
        ("I10", "O09", "SKU1", 1, 100, 0),
        ("I11", "O11", "SKU3", 1, 50, 0),
    ],
}

# The golden dataset plus duplicate rows, null keys, orphaned foreign keys and missing values.
TABLES_WITH_DUPLICATES = {
    "customers": [
        *GOLDEN_TABLES["customers"],
        GOLDEN_TABLES["customers"][0],
        ("C7", None, None, None, None, None),
        (None, "Gil", None, "2024-01-05", "West", None),
    ],
    "products": [
        *GOLDEN_TABLES["products"],
        GOLDEN_TABLES["products"][0],
        ("SKU2", "Beta Footwear", "Sports", "Footwear", 10.10, 8),
        ("SKU5", None, None, None, None, None),
    ],
    "orders": [
        *GOLDEN_TABLES["orders"],
        GOLDEN_TABLES["orders"][0],
        ("O03", "C3", "2024-03-01", "Shipped", 0),
        ("O20", "C7", None, "Shipped", 0),
        ("O21", None, "2024-06-01", "Shipped", 0),
        ("O22", "C99", "2024-07-01", "Shipped", 0),
        (None, "C2", "2024-01-21", "Shipped", 0),
    ],
    "order_items": [
        *GOLDEN_TABLES["order_items"],
        GOLDEN_TABLES["order_items"][0],
        ("I20", "O20", "SKU5", None, 5, 0),
        ("I21", "O21", None, 1, 5, 0),
        ("I22", "O22", "SKU3", 2, None, 0),
        ("I23", None, "SKU1", 1, 100, 0),
    ],
}

EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        "  padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "back\\slash",
        "ends\\",
    ),
    *(
        '\\"',
        "two\nlines",
        "dos\r\nlines",
        "mac\rlines",
        "\n",
        "ends\r",
        "#hash",
        "tab\there",
    ),
    *(
        "null",
        "NULL",
        "NaN",
        "Zoë",
        "Zoe\u0308",
        "名前",
        "🛒 cart",
        "\ufeffmarked",
        "x" * 9000,
    ),
)


def _coerce_value(value, data_type: DataType):
    """Coerce a value to its column type, so tests can use strings for dates and numbers for decimals."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            f.name: _coerce_value(v, f.dataType)
            for f, v in zip(data_type, value, strict=True)
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_value(element, data_type.elementType) for element in value]
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    return value


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = ALL_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [_coerce_value(row, schema) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), ALL_SCHEMAS[table_name]
    )


def make_shop(spark: SparkSession, **tables: Iterable[Sequence]) -> Shop:
    """Build a ``Shop`` from the given rows. Omitted tables are empty."""
    return Shop(
        **{name: make_df(spark, name, tables.get(name, ())) for name in SCHEMAS}
    )


def write_store(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows as one Parquet file per table. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in ALL_SCHEMAS:
        file_name = f"shop_{name}.parquet" if name in SCHEMAS else f"{name}.parquet"
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / file_name
        )
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def csv_text(table_name: str, *records: str) -> str:
    return "".join(
        f"{line}\n" for line in (",".join(SCHEMAS[table_name].names), *records)
    )


def make_event(
    event_id: int,
    order_id: str,
    status: str | None,
    offset_hours: float,
    *,
    delay: float = 0,
    customer: str | None = "C1",
    day: str | None = "2026-03-01",
    lines: Sequence | None = (),
) -> tuple:
    """Build a feed event occurring ``offset_hours`` after ``FEED_START``, received ``delay`` hours later."""
    event_time = FEED_START + timedelta(hours=offset_hours)
    arrival_time = event_time + timedelta(hours=delay)
    return (
        event_id,
        event_time,
        arrival_time,
        order_id,
        customer,
        day,
        status,
        0,
        lines,
    )


class EdgeCaseShopGenerator:
    """Generate random tables that have valid primary keys but violate all other data expectations.

    The data is skewed: a single customer, product, order, email, feed order and export key each
    account for about a third of the corresponding rows.
    """

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._customers = [f"C{n}" for n in range(60)] + ["", " C1", "c1", "Ç🛒"]
        self._products = [f"P{n}" for n in range(70)] + ["", "p1"]
        self._orders = [f"O{n}" for n in range(400)]

    def tables(self) -> dict[str, list]:
        bulk_order = ("O0", "C0", "2025-03-03", "Shipped", 0)
        return {
            "customers": [self._customer(key) for key in self._customers],
            "products": [self._product(key) for key in self._products],
            "orders": [bulk_order, *map(self._order, self._orders[1:])],
            "order_items": [self._item(f"I{n}") for n in range(1500)],
            "order_feed": list(self._feed()),
            "export_lines": [
                (n, *line) for n, line in enumerate(reversed([*self._export()]))
            ],
            "saved_filters": [self._filter(n) for n in range(25)],
        }

    def _any(self, *values):
        return self._random.choice(values)

    def _maybe(self, value):
        return None if self._random.random() < 0.08 else value

    def _link(self, parent_keys: Sequence[str]) -> str | None:
        return self._maybe(
            self._any(
                parent_keys[0],
                self._any(*parent_keys[:12], "unknown"),
                self._any(*parent_keys),
            )
        )

    def _day(self) -> date | None:
        day = date(2023, 11, 1) + timedelta(self._random.randrange(830))
        return self._maybe(day if day.month != 5 else day.replace(month=7))

    def _money(self):
        random_amount = self._random.randrange(900) / 4
        return self._maybe(self._any(0, 0.01, 10.10, 99.99, 100, -5, random_amount))

    def _region(self) -> str | None:
        return self._maybe(
            self._any("Coast", "Coast", "Lakes", "Pilot's Isles", "coast ", "")
        )

    def _category(self) -> str | None:
        return self._maybe(
            self._any("Gadgets", "Homeware", "Wardrobe", "A, B & C", "GADGETS", "")
        )

    def _status(self) -> str | None:
        return self._maybe(
            self._any(*STATUSES, *("Delivered", "Shipped") * 2, "shipped ", "")
        )

    def _customer(self, key: str) -> tuple:
        name = self._any(
            self._any(*EDGE_CASE_TEXTS), self._any("Al", " AL ", "Bé", "BÉ")
        )
        base_email = self._any(
            f"u{self._random.randrange(40)}@example.com", " NONE@shop.example", ""
        )
        email = self._any(" Shared@example.com", base_email, base_email.upper())
        signup_date = self._any(self._day(), self._day(), date(2024, 1, 31))
        tier = self._maybe(self._any("Gold", "gold", "Saver"))
        return (
            key,
            self._maybe(name),
            self._maybe(email),
            signup_date,
            self._region(),
            tier,
        )

    def _product(self, key: str) -> tuple:
        name = self._maybe(self._any(*EDGE_CASE_TEXTS, "éCLAIR box"))
        sub_category = self._maybe(
            self._any("Bags", "Glass", "BAGS", "Bags ", "Bags\n", "s", "")
        )
        return key, name, self._category(), sub_category, self._money(), self._money()

    def _order(self, key: str) -> tuple:
        return (
            key,
            self._link(self._customers),
            self._day(),
            self._status(),
            self._money(),
        )

    def _item(self, key: str) -> tuple:
        quantity = self._maybe(self._any(1, 1, 2, 3, 0, -2, 500))
        discount = self._maybe(self._any(0, 0, 0.05, 0.125, 0.3333, 1, 1.5, -0.05))
        order_id = self._link(self._orders)
        product_id = self._link(self._products)
        return key, order_id, product_id, quantity, self._money(), discount

    def _filter(self, key: int) -> tuple:
        regions, categories = (
            self._any(
                None,
                [make_label() for _ in range(self._random.randrange(5))],
                [None, make_label()],
            )
            for make_label in (self._region, self._category)
        )
        return (
            key,
            self._any(None, self._day()),
            self._any(None, self._day()),
            regions,
            categories,
        )

    def _feed(self) -> Iterator[tuple]:
        for event_id in self._random.sample(range(500), 500):
            random_order_ids = (
                f"O{self._random.randrange(330, 480)}" for _ in range(4)
            )
            order_id = self._any(
                "O1", "O1", *random_order_ids, self._any("unknown", "O5")
            )
            _, customer_id, order_date, status, _ = self._order(order_id)
            items = (
                self._item(f"F{event_id}-{n}") for n in range(self._random.randrange(4))
            )
            lines = self._maybe([self._maybe((key, *rest)) for key, _, *rest in items])
            offset_hours = self._random.randrange(40) * 12 + self._any(
                0, 0, 0, -1e-4, 1e-4
            )
            delay = self._any(0, 0, 0, 0.01, 24, 24.0001, 300, -0.0001, -60)
            status = self._any(status, status, "Processing")
            event = make_event(
                event_id,
                order_id,
                status,
                offset_hours,
                delay=delay,
                customer=customer_id,
                day=order_date,
                lines=lines,
            )
            yield from [event] * self._any(1, 1, 1, 1, 3)

    def _field(self, value) -> str:
        if self._random.random() < 0.05:
            value = self._any(
                *(
                    "2025-02-30",
                    "2024-02-29",
                    "2025-1-1",
                    "12,50",
                    "10%",
                    "1e3",
                    "+1",
                    " 1",
                    "1.",
                ),
                *(
                    ".5",
                    "-0",
                    "007",
                    "1.500",
                    "2147483648",
                    "-2147483648",
                    "10000000000",
                    "١٢",
                    "",
                ),
            )
        text = " ".join(str("" if value is None else value).splitlines())
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if {'"', ","} & set(text) else self._any(text, text, quoted)

    def _export(self) -> Iterator[tuple]:
        row_factories = (self._customer, self._product, self._order, self._item)
        for (table_name, schema), make_row, key_prefix in zip(
            SCHEMAS.items(), row_factories, "CPOI"
        ):
            for file_name in (
                f"{table_name}-2.csv",
                f"{table_name}-10.csv",
                "a b+c%20=é.txt",
            ):
                if file_name.endswith(".csv"):
                    yield table_name, file_name, 1, ",".join(schema.names)
                for line_no in range(2, 120, 2):
                    key_suffix = self._any(
                        1, *self._random.sample(range(self._any(90, 2000)), 2)
                    )
                    line = ",".join(
                        map(self._field, make_row(f"{key_prefix}{key_suffix}"))
                    )
                    malformed_lines = (
                        "",
                        "  ",
                        line + ",x",
                        line[:9],
                        line + '"',
                        '"' + line,
                        f'x"y{line}',
                    )
                    yield table_name, file_name, line_no, self._any(
                        *[line] * 30, *malformed_lines
                    )
        yield "returns", "returns.csv", 2, "not,one,of,the,tables"


def make_high_volume_tables(orders: int) -> dict[str, list]:
    """Return the golden customers and products with the given number of completed single-item orders."""
    return GOLDEN_TABLES | {
        "orders": [
            (f"O{n}", f"C{n % 6 + 1}", "2024-04-20", "Shipped", 0)
            for n in range(orders)
        ],
        "order_items": [
            (f"I{n}", f"O{n}", f"SKU{n % 4 + 1}", 1, 10, 0) for n in range(orders)
        ],
    }
