"""Builders for small source tables. All names and values are synthetic test data."""

import functools
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.sources.schemas import SCHEMAS


def site(raw_store, canon=None, kind="retail", in_keep=True, wholesale=False):
    return dict(
        raw_store=raw_store,
        canon=canon or raw_store,
        kind=kind,
        in_keep=in_keep,
        wholesale=wholesale,
    )


SITES = [
    site("North"),
    site("Old North", canon="North"),
    site("South"),
    site("East"),
    site("West"),
    site("Hall", wholesale=True),
    site("Depot", kind="warehouse", in_keep=False),
    site("Spoilt", kind="expired", in_keep=False),
]


def sale(
    name="Tea",
    price=10,
    quantity=1,
    *,
    at="2026-03-10 12:00",
    receipt=1,
    store="North",
    cost=6,
    **overrides,
):
    row = dict(
        transaction_id=receipt,
        transaction_datetime=at,
        store=store,
        barcode=name,
        product_name=name,
    )
    return (
        row
        | dict(quantity=quantity, price_retail=price, price_purchase=cost, loaded_at=at)
        | overrides
    )


def monthly_sales(name, revenues):
    """Build one receipt line per month starting in January, skipping months whose revenue is None."""
    months = enumerate(revenues, 1)
    return [
        sale(name, 1, revenue, at=f"2026-{month:02}-10")
        for month, revenue in months
        if revenue is not None
    ]


def listing(barcode, category="Drinks", supplier="Brand"):
    return dict(
        barcode=barcode, product_name=barcode, category=category, supplier=supplier
    )


def stock(
    name="Tea", quantity=5, *, store="North", cost=10, on="2026-03-31", **overrides
):
    row = dict(
        record_id="r",
        snapshot_date=on,
        store=store,
        barcode=name,
        product_name=name,
        quantity=quantity,
    )
    return (
        row
        | dict(cost_price=cost, source_file="earlier load", loaded_at=on)
        | overrides
    )


def purchase(
    name="Tea",
    amount=100,
    supplier="Firm",
    *,
    at="2026-02-01",
    number=1,
    store="North",
    **overrides,
):
    row = dict(
        doc_number=number,
        incoming_datetime=at,
        store=store,
        supplier=supplier,
        barcode=name,
    )
    return row | dict(product_name=name, quantity=1, amount_purchase=amount) | overrides


def supplier_return(
    name="Tea", amount=100, supplier="Firm", *, on="2026-02-01", **overrides
):
    return purchase(name, amount, supplier, **overrides) | dict(doc_date=on)


def booked(flow, amount, *, number=1, on="2026-02-01", store="North", **overrides):
    return (
        dict(
            doc_number=number,
            flow=flow,
            doc_date=on,
            store=store,
            amount=amount,
            amount_retail=amount,
        )
        | overrides
    )


def turnover(month, sales_cost, start_cost, end_cost):
    costs = dict(sales_cost=sales_cost, start_cost=start_cost, end_cost=end_cost)
    return dict(yr=2026, mo=month, store="North", barcode="Tea") | costs


def writeoff(amount, *, book="store", store="North", on="2026-02-01"):
    return dict(
        writeoff_date=on,
        book=book,
        sender_store=store,
        barcode="Tea",
        product_name="Tea",
        amount_cost=amount,
    )


def firm(name, brand=None, **overrides):
    return dict(incoming_supplier=name, matrix_supplier=brand) | overrides


def product_sheet(*rows):
    """Build product sheet rows from the given cells, numbered from 1."""
    return [dict(row_no=row_no) | cells for row_no, cells in enumerate(rows, 1)]


def stock_sheet(file_name, header, *data_rows):
    """Build an exported stock report with two title rows, a header and the data rows."""
    rows = [["Stock report"], [], header, *data_rows]
    return [
        dict(source_file=file_name, row_no=row_no, cells=cells)
        for row_no, cells in enumerate(rows, 1)
    ]


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every source table to `data_dir`; `store_names` defaults to `SITES`."""
    for name in SCHEMAS:
        append_table_file(data_dir, name, {"store_names": SITES, **rows}.get(name, []))
    return str(data_dir)


def append_table_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    schema = _get_arrow_schema(name)
    typed_rows = [
        {field.name: _coerce_value(row.get(field.name), field.type) for field in schema}
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(typed_rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


@functools.cache
def _get_arrow_schema(name: str) -> pa.Schema:
    columns = (
        SCHEMAS[name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<string>", "string[]")
    )
    return pa.table(
        duckdb.connect().execute(f"CREATE TABLE t ({columns})").sql("FROM t")
    ).schema


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    return date.fromisoformat(str(value)) if pa.types.is_date(data_type) else value
