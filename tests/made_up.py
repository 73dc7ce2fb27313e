"""Test data builders. All payments, accounts and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_AMOUNT_TYPE = pa.decimal128(18, 2)
_PAYMENT_FIELDS = {
    "txn_id": pa.int64(),
    "ts_text": pa.string(),
    "from_bank": pa.int32(),
    "from_account": pa.string(),
    "to_bank": pa.int32(),
    "to_account": pa.string(),
    "amount_received": _AMOUNT_TYPE,
    "receiving_currency": pa.string(),
    "amount_paid": _AMOUNT_TYPE,
    "payment_currency": pa.string(),
    "payment_format": pa.string(),
}
_LINE_FIELDS = {
    "file_name": pa.string(),
    "line_no": pa.int64(),
    "line_text": pa.string(),
}
SCHEMAS = {
    "payments": _PAYMENT_FIELDS | {"is_laundering": pa.int32()},
    "payment_feed": _PAYMENT_FIELDS | {"received_at": pa.timestamp("us")},
    "csv_lines": _LINE_FIELDS,
    "wrapped_lines": _LINE_FIELDS,
    "screening_scores": {
        "txn_id": pa.int64(),
        "screener": pa.string(),
        "scored_at": pa.timestamp("us"),
        "score": pa.float64(),
        "prediction": pa.int32(),
        "true_label": pa.int32(),
    },
    "label_updates": {
        "update_id": pa.int64(),
        "txn_id": pa.int64(),
        "decided_at": pa.timestamp("us"),
        "is_laundering": pa.int32(),
    },
}
SCHEMAS["verdict_feed"] = SCHEMAS["label_updates"] | {"received_at": pa.timestamp("us")}

# Valid export names that cannot be used directly as file names on disk.
EDGE_CASE_FILE_NAMES = ("支付记录" * 9 + ".csv", "n" * 300, "")

HEADER = (
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,"
    "Amount Paid,Payment Currency,Payment Format,Is Laundering"
)
NOON = datetime(2025, 3, 3, 12)

_TIMES = [
    "2025/02/03 00:00",
    "2025/02/09 23:59",
    "2025/02/10 00:00",
    "2025/03/03 10:59",
    "2025/03/03 11:00",
    "2025/03/09 02:30",
    "2024/02/29 07:15",
    "2025/02/29 07:15",
    "2025/02/03 24:00",
    "2025/2/3 01:00",
    "2025-02-03 01:00",
    "2025/02/03 01:00:00",
    "2025/02/03 01:00\r",
    " 2025/02/03 01:00",
    "２０２５/02/03 01:00",
    "",
    None,
]
_ACCOUNTS = ["A", "a", "00A", "0", "9", "64", "20001E430", "F" * 16, "8" + "0" * 15]
_BAD_ACCOUNTS = ["1" * 17, "12G4", " A", "A\r", "-A", "Ａ", "", None]
# Code point order puts the full-width letter before the emoji; UTF-16 order would not.
_NAMES = ["Crown", "crown", "Crown ", "Mark", "é", "é", "Ａ", "\U0001f600", "", None]
_AMOUNTS = ["0.00", "-5.25", "0.01", "100.00", "2585330.06", "99999999.99"]


def make_payment(txn_id: int, **overrides) -> dict:
    """Build a row for `payments` or `payment_feed` from valid defaults and `overrides`."""
    return {
        "txn_id": txn_id,
        "ts_text": "2025/03/03 11:30",
        "from_bank": 10,
        "from_account": "A1",
        "to_bank": 20,
        "to_account": "B2",
        "amount_received": Decimal("5.00"),
        "receiving_currency": "Crown",
        "amount_paid": Decimal("5.00"),
        "payment_currency": "Crown",
        "payment_format": "Draft",
        "is_laundering": 0,
        "received_at": NOON,
    } | overrides


def make_label_update(
    update_id: int, txn_id: int, label: int | None, day: int = 0
) -> dict:
    return {
        "update_id": update_id,
        "txn_id": txn_id,
        "decided_at": NOON + timedelta(days=day),
        "is_laundering": label,
        "received_at": NOON + timedelta(days=day + update_id % 3),
    }


def make_csv_line(**overrides) -> str:
    """Build a CSV export line from the default payment and `overrides`."""
    row = make_payment(0) | overrides
    columns = list(SCHEMAS["payments"])[1:]
    return ",".join("" if row[name] is None else str(row[name]) for name in columns)


def make_file_lines(file_name: str, lines: list[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def generate_learnable_payments(
    count: int, first_id: int = 0, seed: int = 1
) -> list[dict]:
    """Generate four weeks of payments where a high `from_bank` ID predicts laundering."""
    rng = random.Random(seed)
    rows = []
    for txn_id in range(first_id, first_id + count):
        bank = rng.randrange(1000)
        amount = Decimal(rng.randrange(1, 10**6)) / 100
        rows.append(
            make_payment(
                txn_id,
                ts_text=f"2025/02/{rng.randrange(3, 28):02d} 09:{rng.randrange(60):02d}",
                from_bank=bank,
                to_bank=rng.randrange(1000),
                amount_received=amount * rng.choice([1, 1, 1, 2]),
                amount_paid=amount,
                is_laundering=int(rng.random() < (0.85 if bank >= 800 else 0.03)),
            )
        )
    return rows


def edge_case_rows() -> dict[str, list[dict]]:
    """Generate rows for every table with many nulls, ties, duplicates and malformed values."""
    rng = random.Random(7)

    def make_edge_case_payment(txn_id: int) -> dict:
        def random_amount() -> Decimal | None:
            return rng.choice(
                [*map(Decimal, _AMOUNTS), Decimal(rng.randrange(10**5)), None]
            )

        def random_account() -> str | None:
            return rng.choice(
                [rng.choice(_ACCOUNTS + _BAD_ACCOUNTS), f"{rng.randrange(300):X}"]
            )

        def random_bank() -> int | None:
            return rng.choice(
                [58, 58, 58, 0, -3, rng.randrange(5000), rng.randrange(5000), None]
            )

        return make_payment(
            txn_id,
            ts_text=rng.choice(_TIMES),
            from_bank=random_bank(),
            from_account=random_account(),
            to_bank=random_bank(),
            to_account=random_account(),
            amount_received=random_amount(),
            receiving_currency=rng.choice(_NAMES[:3]),
            amount_paid=random_amount(),
            payment_currency=rng.choice(_NAMES),
            payment_format=rng.choice([*_NAMES, "memo " * rng.randrange(1000)]),
            is_laundering=rng.choice([0, 0, 0, 0, 1, 1, None, -1, 2]),
        )

    def make_edge_case_file_lines(quote: str) -> list[dict]:
        unwrapped_lines = [
            *[
                make_csv_line(from_bank=bank)
                for bank in ("007", "1" * 10, "-1", "+1", "1.0", " 1", "٣")
            ],
            *[
                make_csv_line(amount_paid=x)
                for x in ("1e3", "1.234", "9" * 17, "9" * 16, ".5", "5.")
            ],
            *[
                make_csv_line(amount_received=text)
                for text in ("NaN", "-0", "5d", "1E-2", "3000000000")
            ],
            *[
                make_csv_line(is_laundering=label)
                for label in ("0}", "no", "0.0", "01", "2", None, 1)
            ],
            *[
                make_csv_line(payment_format=text)
                for text in ('"x"', '"a,b"', "a\rb", "a\\", " ")
            ],
            *[
                make_csv_line(from_account=account)
                for account in _ACCOUNTS + _BAD_ACCOUNTS
            ],
            *[
                make_csv_line(ts_text=time, payment_currency=rng.choice(_NAMES))
                for time in _TIMES
            ],
            *[
                make_csv_line(),
                make_csv_line(),
                make_csv_line() + ",",
                make_csv_line() * 2,
                make_csv_line().replace(",", ";"),
            ],
            *["", " ", "," * 10, HEADER, "Timestamp", "#note"],
        ]
        lines = [quote + line + quote for line in unwrapped_lines]
        lines += [
            '"',
            '""',
            '"""',
            "\r",
            make_csv_line(),
            '"' + make_csv_line(),
            make_csv_line() + "\r",
        ]
        header = quote + HEADER + quote
        return [
            *make_file_lines("unix.csv", [header, *lines]),
            *make_file_lines(
                "dos a+b 100%.csv", [line + "\r" for line in [header, *lines]]
            ),
            *make_file_lines(
                "_é/x=[1]*.csv",
                ["", header, make_csv_line(), make_csv_line(from_account="3" * 11)],
            ),
            *make_file_lines(
                "names.csv",
                ["id,ID,,x,", "1,2,,1.5,", "id,ID,,x,", "-2147483649,b,,2,"],
            ),
            *make_file_lines("header only.csv", [header]),
            *make_file_lines("~marked.csv", ["\ufeff" + header, make_csv_line()]),
            *make_file_lines("blank.csv", [""]),
            *[
                row
                for name in EDGE_CASE_FILE_NAMES
                for row in make_file_lines(name, [header, make_csv_line(), "cut"])
            ],
        ]

    def make_screening_score(
        screener: str, scores: list, predictions: list, labels: list
    ) -> dict:
        return {
            "txn_id": rng.choice([3, rng.randrange(-20, 420), rng.randrange(-20, 420)]),
            "screener": screener,
            "scored_at": NOON + timedelta(hours=rng.choice([0, 0, 11, 12, 13])),
            "score": rng.choice(scores),
            "prediction": rng.choice(predictions),
            "true_label": rng.choice(labels),
        }

    dirty_labels = [0, 0, 0, 1, 1, None, 7]
    edge_case_scores = [0.0, -0.0, None, math.nan, math.inf, -math.inf, 5e-324, -1e100]
    scores = [{**make_screening_score("unusable", [None], [None], [1]), "txn_id": 9999}]
    for _ in range(200):
        scores += [
            make_screening_score(
                "fine",
                [rng.gauss(0, 3), rng.random(), rng.choice(edge_case_scores)],
                dirty_labels,
                dirty_labels,
            ),
            make_screening_score(
                "Fine", [rng.randrange(5) / 4, -0.0], dirty_labels, dirty_labels
            ),
            make_screening_score("Ａ silent", [0.25], [0], dirty_labels),
            make_screening_score("\U0001f600 clean", [rng.random()], dirty_labels, [0]),
            make_screening_score("", [rng.random()], dirty_labels, [1]),
        ]
    feed = [make_edge_case_payment(txn_id) for txn_id in range(1000, 1120)]
    feed.append(
        make_payment(1200, from_bank=2**31 - 1, amount_paid=None, payment_format="New")
    )
    updates = [
        make_label_update(
            update_id,
            rng.choice([5, 1005, rng.randrange(-20, 420), rng.randrange(1000, 1140)]),
            rng.choice(dirty_labels),
            day=rng.randrange(3),
        )
        for update_id in range(300)
    ]
    rows = {
        "payments": [make_edge_case_payment(txn_id) for txn_id in range(-10, 400)],
        "payment_feed": feed + rng.choices(feed, k=30),
        "csv_lines": make_edge_case_file_lines(quote=""),
        "wrapped_lines": make_edge_case_file_lines(quote='"'),
        "screening_scores": scores + rng.choices(scores, k=100),
        "label_updates": updates + rng.choices(updates, k=60),
    }
    return rows | {"verdict_feed": list(rows["label_updates"])}


def write_tables(base_dir: Path, **rows: list[dict]) -> str:
    """Write every table as a Parquet directory. Tables missing from `rows` are written empty."""
    for table_name in SCHEMAS:
        append_to_table(base_dir, table_name, rows.get(table_name, []))
    return str(base_dir)


def append_to_table(base_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append `rows` to a table as a new Parquet part file."""
    table_dir = Path(base_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), part_path
    )
