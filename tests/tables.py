"""Small raw tables for tests. All names, keys and damaged cells here are made up for the tests."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocklane.sources.catalog import FACTS, LOADED_AT, RAW_TABLES

Rows = Sequence[Mapping[str, object]]


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Literal rows as a DataFrame. Going through Arrow spares every test the start of Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def parse_utc(moment: str) -> datetime:
    return datetime.fromisoformat(moment).replace(tzinfo=UTC)


def calendar_day(day: date, **changes: object) -> dict:
    return {
        "date_id": f"{day:%Y%m%d}",
        "calendar_date": day.isoformat(),
        "calendar_year": day.year,
        "monthnumber": day.month,
        "yearmonth": f"{day:%Y%m}",
    } | changes


def _rows(table: str, *values: Sequence) -> list[dict]:
    return [dict(zip(RAW_TABLES[table], row, strict=True)) for row in values]


CLEAN_DIMENSIONS: dict[str, list[dict]] = {
    "dim_date": [
        calendar_day(date(2022, 1, 1) + timedelta(days)) for days in range(1600)
    ],
    "dim_product": _rows(
        "dim_product",
        ("P1", "Green tea", "Leaf", "Drinks", "Tea", "Low", "Evergreen", "A", "X"),
        ("P2", "Black tea", "Leaf", "Drinks", "Tea", "Low", "Evergreen", "B", "X"),
        ("P3", "Spade", "Root", "Garden", "Tools", "Mid", "Seasonal", "C", "Z"),
    ),
    "dim_store": _rows(
        "dim_store",
        *((f"S{number}", "Mall", "Norland", "North", 1, 0) for number in range(1, 6)),
        ("D1", "DC", "Norland", "North", 0, 1),
        ("D2", "DC", "Suland", "South", 0, 1),
        ("WEB", "Online", "Suland", "South", 1, 1),
    ),
    "dim_supplier": _rows(
        "dim_supplier",
        ("V1", "First Mills", "Manufacturer", "North", "Norland", 0.9, "Framework"),
        ("V2", "Second Hand", "Wholesaler", "South", "Suland", 0.7, "Spot"),
    ),
    "dim_channel": _rows("dim_channel", ("1", "Shop floor")),
    "dim_currency": _rows("dim_currency", ("1", "NOR"), ("2", "SUL")),
}

_POSITION_KEY = {"product_id": "P1", "store_id": "S1"}


def sale(**changes: object) -> dict:
    figures = {"units_sold": 1, "net_sales": 10, "gross_profit": 4}
    return {
        "date_id": "20250310",
        **_POSITION_KEY,
        "channel_id": 1,
        "currency_id": 1,
        **figures,
    } | changes


def sale_return(**changes: object) -> dict:
    return {
        "date_id": "20250310",
        "date_id_return": "20250320",
        **_POSITION_KEY,
        "return_qty": 1,
    } | changes


def snapshot(**changes: object) -> dict:
    flows = {
        "units_sold": 1,
        "units_replenished": 3,
        "units_returned_resellable": 0,
        "units_shrinkage": 0,
    }
    return {
        "date_id": "20250331",
        **_POSITION_KEY,
        "stock_begin": 2,
        **flows,
        "stock_end": 4,
    } | changes


def order(**changes: object) -> dict:
    return {
        "po_id": "O1",
        "po_line_id": 1,
        "supplier_id": "V1",
        **_POSITION_KEY,
        "currency_id": 1,
        "date_id_po": "20250301",
        "date_id_expectedarrival": "20250308",
        "date_id_actualarrival": "20250308",
        "order_qty": 10,
        "received_qty": 10,
        "lead_time_days_planned": 7,
        "lead_time_days_actual": 7,
        "is_late": 0,
        "is_late_po": 0,
    } | changes


def open_order(**changes: object) -> dict:
    unknown = (
        "date_id_actualarrival",
        "received_qty",
        "lead_time_days_actual",
        "is_late",
        "is_late_po",
    )
    return order(**dict.fromkeys(unknown) | changes)


def invoice(**changes: object) -> dict:
    return {
        "invoice_id": "I1",
        "supplier_id": "V1",
        "currency_id": 1,
        "po_id": "O1",
        "po_line_id": 1,
        "date_id_invoice": "20250310",
        "date_id_due": "20250410",
        "date_id_paid": "20250410",
        "invoiced_amount": 60,
        "payment_delay_days": 0,
        "is_invoice_late": 0,
    } | changes


def shipment(**changes: object) -> dict:
    return {
        "event_id": "E1",
        "date_id_event": "20250305",
        "from_store_id": "D1",
        "to_store_id": "S1",
        "product_id": "P1",
        "units_moved": 3,
        "units_planned": 3,
        "units_damaged": 0,
        "transit_days_actual": 2,
        "transit_days_planned": 2,
        "is_late": 0,
    } | changes


def make_clean_facts() -> dict[str, list[dict]]:
    """One consistent row per fact, which passes every check of the audit."""
    return dict(
        zip(
            FACTS,
            (
                [row()]
                for row in (sale, sale_return, snapshot, order, invoice, shipment)
            ),
        )
    )


def write_table(
    file: Path, table: str, rows: Rows, without: Sequence[str] = ()
) -> None:
    """Write rows as a raw table: every cell as text, and for a fact the time of landing."""
    columns = {
        name: pa.array(
            [None if row.get(name) is None else str(row[name]) for row in rows],
            pa.string(),
        )
        for name in RAW_TABLES[table]
    }
    if table in FACTS:
        landed = [row.get(LOADED_AT, parse_utc("2025-06-01")) for row in rows]
        columns[LOADED_AT] = pa.array(landed, pa.timestamp("us", "UTC"))
    assert all(
        row.keys() <= columns.keys() for row in rows
    ), f"unknown column for {table}"
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns).drop_columns(list(without)), file)


def write_tables(
    folder: Path,
    with_dimensions: bool = True,
    without: Sequence[str] = (),
    **tables: Rows,
) -> Path:
    """Write all twelve tables: the given ones, else clean dimensions and empty facts.

    ``without`` lists columns to leave out, each as ``table.column``.
    """
    tables = (CLEAN_DIMENSIONS if with_dimensions else {}) | tables
    for name in RAW_TABLES:
        dropped = [
            column.partition(".")[2]
            for column in without
            if column.startswith(f"{name}.")
        ]
        write_table(folder / f"{name}.parquet", name, tables.get(name, []), dropped)
    return folder


# Odd spellings by the kind of cell. The readable ones are sums of powers of two, so totals stay exact.
_EDGE_CASE_VALUES = {
    "text": (
        None,
        "",
        "NA",
        "null",
        " ",
        "p1",
        "S1 ",
        "1.0",
        "Ünïcode 箱",
        'a "b", c;\td|\ne\\',
    ),
    "number": (
        None,
        "NaN",
        "1,5",
        "2d",
        "inf",
        "0x1F",
        "１２",
        "1e400",
        "-",
        " 8 ",
        "-3",
        ".5",
        "4.",
        "+1e1",
        "0",
    ),
    "money": (
        None,
        "n/a",
        "(3)",
        "1e14",
        "0.00005",
        "-0.00005",
        "\t12.34567",
        "2.5e2",
        "-40",
        "1e-30",
    ),
    "flag": (None, "", "t", "1.0", "?", "\tYES\t", " n ", "True", "FALSE", "y"),
}


def generate_dirty_tables(
    seed: int = 7, rows_per_fact: int = 900
) -> dict[str, list[dict]]:
    """A warehouse with few keys, in which every eighth cell is odd and rows and keys repeat and conflict."""
    rng = random.Random(seed)
    days = [
        date(year, month, day)
        for year in range(2022, 2027)
        for month in range(1, 13)
        for day in (1, 28)
    ]
    days = [day for day in days if day < date(2026, 4, 1)] + [
        date(2025, 12, 31),
        date(2025, 11, 30),
    ]
    recent = [day for day in days if date(2025, 9, 1) <= day < date(2026, 2, 1)]
    dimensions = CLEAN_DIMENSIONS | {
        "dim_date": [
            *map(calendar_day, days),
            calendar_day(
                date(2025, 2, 1),
                calendar_date="2025-02-30",
                calendar_year="2025.9",
                monthnumber=13,
            ),
            calendar_day(
                date(2025, 4, 1), calendar_date="2025-4-1", calendar_year="FY25"
            ),
            calendar_day(date(2025, 5, 1), calendar_year="3e9", yearmonth="2025-05"),
            calendar_day(date(2024, 12, 28), calendar_year=2025, monthnumber=None),
            calendar_day(date(2025, 6, 15), date_id="mid-June"),
        ],
        "dim_product": [
            rng.choice(CLEAN_DIMENSIONS["dim_product"]) | {"product_id": f"P{number}"}
            for number in range(8)
        ],
        "dim_supplier": [
            rng.choice(CLEAN_DIMENSIONS["dim_supplier"])
            | {"supplier_id": f"V{n}", "reliability_score": n / 10}
            for n in range(14)
        ],
    }
    choices = {
        "date_id": [f"{day:%Y%m%d}" for day in days + recent * 8]
        + ["mid-June", "99991231"],
        "product_id": [f"P{number}" for number in range(9)],
        "store_id": [row["store_id"] for row in dimensions["dim_store"]],
        "supplier_id": [f"V{number}" for number in range(15)],
        "channel_id": ["1"],
        "currency_id": ["1", "1", "1", "2"],
        "po_id": [f"O{number}" for number in range(rows_per_fact // 2)],
        "po_line_id": ["1", "2"],
        "invoice_id": [f"I{number}" for number in range(rows_per_fact // 3)],
        "event_id": [f"E{number}" for number in range(rows_per_fact // 9)],
        "stock_end": [0, 0, 1, 2, 6, 12, 30, 90],
    }
    usual = {
        "text": ["ok"],
        "number": range(13),
        "money": ["0.10", "19.99", "250"],
        "flag": [0, 0, 0, 1],
    }
    landings = [
        parse_utc(moment)
        for moment in (
            "2024-05-01",
            "2025-01-01",
            "2025-12-01",
            "2026-01-01",
            "2026-02-01",
        )
    ]

    def invent(table: str) -> dict:
        row = {
            LOADED_AT: rng.choice(landings)
            + timedelta(microseconds=rng.choice((-1, 0, 1)))
        }
        for column, reader in RAW_TABLES[table].items():
            pools = [values for key, values in choices.items() if key in column]
            row[column] = rng.choice(pools[0] if pools else usual[reader.__name__])
        return row

    def roughen(table: str, row: dict) -> dict:
        return row | {
            column: rng.choice(_EDGE_CASE_VALUES[reader.__name__])
            for column, reader in RAW_TABLES[table].items()
            if rng.random() < 1 / 8
        }

    tables = dimensions | {
        name: [invent(name) for _ in range(rows_per_fact)] for name in FACTS
    }
    for name, rows in tables.items():
        rows = [
            roughen(name, row) for row in rows + rng.sample(rows, len(rows) // 5 + 1)
        ]
        tables[name] = rows + rng.sample(rows, len(rows) // 10)
    return tables
