"""DuckDB SQL fragments shared by the `*_sql` modules."""

FEATURES = ("from_bank", "to_bank", "amount_received", "amount_paid")
TEXT_COLUMNS = (
    "ts_text",
    "from_account",
    "to_account",
    "receiving_currency",
    "payment_currency",
    "payment_format",
)


def decode_account_sql(account: str) -> str:
    """Build SQL that converts a hex account ID to a decimal string, or null if malformed."""
    return f"""CASE WHEN regexp_full_match({account}, '[0-9A-Fa-f]{{1,16}}')
        THEN TRY_CAST('0x' || {account} AS UBIGINT)::VARCHAR END"""


def parse_minute_sql(text: str) -> str:
    """Build SQL that strictly parses a `%Y/%m/%d %H:%M` timestamp, returning null if invalid."""
    parsed = f"try_strptime({text}, '%Y/%m/%d %H:%M')"
    return f"""CASE WHEN regexp_full_match({text}, '[0-9/]{{10}} [0-9:]{{5}}')
        AND strftime({parsed}, '%Y/%m/%d %H:%M') = {text} AND year({parsed}) > 0
        THEN {parsed} END"""


def with_decoded_accounts_sql(relation: str) -> str:
    """Build a subquery over `relation` with both account columns decoded."""
    return f"""(SELECT * REPLACE ({decode_account_sql("from_account")} AS from_account,
        {decode_account_sql("to_account")} AS to_account) FROM {relation})"""


def unpivot_sql(
    relation: str, columns: tuple[str, ...], keep: str = "NULL AS unused"
) -> str:
    """Build a subquery that unpivots `columns` into (`name`, `value`) rows."""
    selects = [
        f"SELECT '{name}' AS name, {name} AS value, {keep} FROM {relation}"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


LABELLED = """(
    SELECT *, is_laundering::DOUBLE AS label,
        CASE WHEN ('0x' || left(md5('split:' || txn_id), 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS data_split
    FROM payments WHERE is_laundering IN (0, 1))"""

TRAINABLE = f"""(
    SELECT * FROM {LABELLED} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)})"""

FEED = "(SELECT DISTINCT * FROM payment_feed)"

LATEST_VERDICTS = """(
    SELECT *, count(*) OVER (PARTITION BY txn_id) AS verdicts
    FROM (SELECT DISTINCT * FROM label_updates WHERE is_laundering IN (0, 1))
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY decided_at DESC, update_id DESC) = 1)"""


def rank_auc(relation: str, group_keys: str) -> str:
    """Build SQL for per-group ROC AUC from `score` and `label`, using the Mann-Whitney rank sum."""
    return f"""
    WITH ranked AS (
        SELECT {group_keys}, label, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank
        FROM {relation})
    SELECT {group_keys},
        count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY {group_keys}"""
