"""Source table schemas. Timestamps are in store-local time, without a time zone."""

QUANTITY_TYPE = "decimal(14,3)"
MONEY_TYPE = "decimal(14,2)"

SCHEMAS = {
    "receipt_lines": f"""
        transaction_id bigint, transaction_datetime timestamp_ntz, store string, barcode string,
        product_name string, quantity {QUANTITY_TYPE}, price_retail {MONEY_TYPE}, price_purchase {MONEY_TYPE},
        loaded_at timestamp_ntz""",
    "assortment_matrix": """
        barcode string, supplier string, product_name string, category string, decision string,
        cost double, profit double, coverage double, status string""",
    "matrix_sheet": """
        row_no bigint, barcode string, supplier string, product_name string, category string,
        decision string, cost string, profit string, coverage string, status string""",
    "stock_snapshots": f"""
        record_id string, snapshot_date date, store string, barcode string, product_name string,
        quantity {QUANTITY_TYPE}, price_retail {MONEY_TYPE}, cost_price {MONEY_TYPE}, source_file string,
        loaded_at timestamp_ntz""",
    "stock_reports": "source_file string, row_no bigint, cells array<string>",
    "purchase_lines": f"""
        doc_number bigint, incoming_datetime timestamp_ntz, store string, supplier string,
        barcode string, product_name string, quantity {QUANTITY_TYPE}, amount_purchase {MONEY_TYPE},
        amount_retail {MONEY_TYPE}""",
    "return_lines": f"""
        doc_number bigint, doc_date date, store string, supplier string, barcode string,
        product_name string, quantity {QUANTITY_TYPE}, amount_purchase {MONEY_TYPE}, amount_retail {MONEY_TYPE}""",
    "control_docs": f"""
        doc_number bigint, flow string, doc_date date, store string, amount {MONEY_TYPE},
        amount_retail {MONEY_TYPE}, discount {MONEY_TYPE}""",
    "turnover_months": f"""
        yr int, mo int, store string, barcode string, sales_cost {MONEY_TYPE}, start_cost {MONEY_TYPE},
        end_cost {MONEY_TYPE}""",
    "writeoff_lines": f"""
        writeoff_date date, book string, sender_store string, barcode string, product_name string,
        reason string, quantity {QUANTITY_TYPE}, amount_cost {MONEY_TYPE}""",
    "store_names": "raw_store string, canon string, kind string, in_keep boolean, wholesale boolean",
    "supplier_directory": """
        incoming_supplier string, matrix_supplier string, renamed_to string, rename_confirmed boolean,
        returns_allowed boolean, returns_percent double, returns_text string, retro_bonus string,
        delivery string, exchange_ok boolean, exchange_store string""",
}
