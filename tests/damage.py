"""Inject schema-valid data quality issues into a copy of the sample tables."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from shelfwise.sources.schemas import SCHEMAS
from tests.rows import write_tables

OPTIONAL_COLUMNS = {
    "receipt_lines": ["barcode", "product_name", "price_purchase"],
    "assortment_matrix": ["supplier", "product_name", "category"],
    "stock_snapshots": ["product_name", "price_retail", "cost_price"],
    "purchase_lines": [
        "supplier",
        "barcode",
        "product_name",
        "quantity",
        "amount_purchase",
        "amount_retail",
    ],
    "return_lines": [
        "supplier",
        "barcode",
        "product_name",
        "quantity",
        "amount_purchase",
        "amount_retail",
    ],
    "control_docs": ["amount", "amount_retail", "discount"],
    "turnover_months": ["barcode", "sales_cost", "start_cost", "end_cost"],
    "writeoff_lines": [
        "sender_store",
        "barcode",
        "product_name",
        "reason",
        "quantity",
        "amount_cost",
    ],
    "supplier_directory": [
        "matrix_supplier",
        "renamed_to",
        "rename_confirmed",
        "exchange_ok",
        "returns_text",
    ],
}


def roughened(source_dir: Path, target_dir: Path) -> str:
    """Write a copy of the tables with synthetic defects: nulls, duplicates, reassigned keys and a skewed receipt."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for name, nullable_columns in OPTIONAL_COLUMNS.items():
        rows = tables[name]
        for row in rows:
            for key in sorted(row.keys() & {"transaction_id", "doc_number", "barcode"}):
                row[key] = rng.choice(rows)[key] if rng.random() < 0.02 else row[key]
        for row in rows:
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.05}
            )
        rows += rng.sample(rows, len(rows) // 10)
    for row in tables["receipt_lines"][::3]:
        row["transaction_id"] = -1
    return write_tables(target_dir, **tables)
