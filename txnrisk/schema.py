"""Column names and schemas for payment records and the input tables."""

# The eleven fields of a payment record, in export file order.
RECORD_TYPES = {
    "ts_text": "string",
    "from_bank": "int",
    "from_account": "string",
    "to_bank": "int",
    "to_account": "string",
    "amount_received": "decimal(18,2)",
    "receiving_currency": "string",
    "amount_paid": "decimal(18,2)",
    "payment_currency": "string",
    "payment_format": "string",
    "is_laundering": "int",
}

RECORD_COLUMNS = tuple(RECORD_TYPES)
INPUT_COLUMNS = RECORD_COLUMNS[:-1]

BANKS = ("from_bank", "to_bank")
ACCOUNTS = ("from_account", "to_account")
AMOUNTS = ("amount_received", "amount_paid")
NAMES = ("receiving_currency", "payment_currency", "payment_format")

# Model inputs, in feature vector order. Bank IDs are treated as numeric, not categorical.
FEATURES = (*BANKS, *AMOUNTS)

# Columns encoded as category indexes, in feature vector order.
TEXT_COLUMNS = ("ts_text", *ACCOUNTS, *NAMES)


def record_schema(columns: tuple[str, ...] = RECORD_COLUMNS) -> str:
    """Return the DDL schema string for the given record columns."""
    return ", ".join(f"{name} {RECORD_TYPES[name]}" for name in columns)


_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
_VERDICT_SCHEMA = (
    "update_id bigint, txn_id bigint, decided_at timestamp_ntz, is_laundering int"
)

TABLE_SCHEMAS = {
    "payments": f"txn_id bigint, {record_schema()}",
    "payment_feed": f"txn_id bigint, {record_schema(INPUT_COLUMNS)}, received_at timestamp_ntz",
    "csv_lines": _LINES_SCHEMA,
    "wrapped_lines": _LINES_SCHEMA,
    "screening_scores": (
        "txn_id bigint, screener string, scored_at timestamp_ntz, "
        "score double, prediction int, true_label int"
    ),
    "label_updates": _VERDICT_SCHEMA,
    "verdict_feed": f"{_VERDICT_SCHEMA}, received_at timestamp_ntz",
}
