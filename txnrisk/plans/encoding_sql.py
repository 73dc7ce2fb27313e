"""DuckDB reference queries for the jobs in `txnrisk.plans.encoding`."""

from txnrisk.plans.inputs_sql import (
    FEATURES,
    FEED,
    LABELLED,
    TRAINABLE,
    TEXT_COLUMNS,
    with_decoded_accounts_sql,
    unpivot_sql,
)


def _encoding_ctes(train: str, target: str) -> str:
    """Build CTEs `vocabulary` (from `train`) and `encoded` (`target` plus `*_index`, `norm_*`)."""
    index_exprs = ", ".join(f"""coalesce(
            (SELECT category_index FROM vocabulary
                WHERE column_name = '{name}' AND category = t.{name}),
            (SELECT count(*) FROM vocabulary WHERE column_name = '{name}'))::DOUBLE
            AS {name}_index""" for name in TEXT_COLUMNS)
    scaled_exprs = ", ".join(f"""CASE WHEN t.{name} IS NOT NULL THEN coalesce(
            (t.{name}::DOUBLE - (SELECT min({name})::DOUBLE FROM train))
            / (SELECT nullif(max({name})::DOUBLE - min({name})::DOUBLE, 0) FROM train), 0.5) END
            AS norm_{name}""" for name in FEATURES)
    return f"""
    WITH train AS MATERIALIZED {with_decoded_accounts_sql(train)},
    vocabulary AS MATERIALIZED (
        SELECT name AS column_name, value AS category,
            row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) - 1
                AS category_index,
            count(*) AS train_rows
        FROM {unpivot_sql("train", TEXT_COLUMNS)} WHERE value IS NOT NULL GROUP BY name, value),
    encoded AS (SELECT *, {index_exprs}, {scaled_exprs} FROM {with_decoded_accounts_sql(target)} t)"""


def _split_encoding_ctes(relation: str) -> str:
    return _encoding_ctes(
        f"(SELECT * FROM {relation} WHERE data_split = 'train')", relation
    )


_INDEX_COLUMNS = ", ".join(f"{name}_index" for name in TEXT_COLUMNS)
_SCALED_COLUMNS = ", ".join(f"norm_{name}" for name in FEATURES)

CATEGORY_VOCABULARY = f"{_split_encoding_ctes(LABELLED)} SELECT * FROM vocabulary"

CATEGORY_INDEX_VECTORS = f"""{_split_encoding_ctes(LABELLED)}
SELECT txn_id, data_split, [{_INDEX_COLUMNS}] AS cat_features FROM encoded"""

SMALL_CATEGORY_RECODE = f"""{_split_encoding_ctes(LABELLED)},
slots AS {unpivot_sql("encoded", tuple(f"{name}_index" for name in TEXT_COLUMNS), "data_split")},
seen AS (
    SELECT (place - 1)::INT AS slot, column_name,
        coalesce(list(DISTINCT value ORDER BY value) FILTER (data_split = 'train'), []) AS known,
        coalesce(list(value) FILTER (data_split = 'test'), []) AS tested
    FROM unnest({list(TEXT_COLUMNS)}) WITH ORDINALITY AS c(column_name, place)
    LEFT JOIN slots ON name = column_name || '_index' GROUP BY ALL)
SELECT slot, column_name, len(known) AS distinct_indexes, len(known) <= 20 AS categorical,
    CASE WHEN len(known) <= 20 THEN list_append(
        [len([t FOR t IN tested IF t = k]) FOR k IN known],
        len([t FOR t IN tested IF NOT list_contains(known, t)])) END AS test_counts
FROM seen"""

MINMAX_SCALED_VECTORS = f"""{_split_encoding_ctes(TRAINABLE)}
SELECT txn_id, data_split, [{", ".join(f"{name}::DOUBLE" for name in FEATURES)}] AS features,
    CASE WHEN EXISTS (SELECT * FROM train) THEN [{_SCALED_COLUMNS}] END AS norm_features
FROM encoded"""

COMBINED_FEATURE_VECTORS = f"""{_split_encoding_ctes(TRAINABLE)}
SELECT txn_id, data_split, [{_INDEX_COLUMNS}, {_SCALED_COLUMNS}] AS features, label FROM encoded"""

ALL_COLUMN_VECTORS = f"""{_split_encoding_ctes(TRAINABLE)}
SELECT txn_id, data_split,
    [ts_text_index, from_bank, from_account_index, to_bank, amount_received, amount_paid,
        to_account_index, receiving_currency_index, payment_currency_index, payment_format_index
    ]::DOUBLE[] AS features,
    label
FROM encoded"""

ENCODE_FEED_WITH_SAVED_STAGES = f"""{_encoding_ctes(LABELLED, FEED)}
SELECT txn_id, [{_INDEX_COLUMNS}] AS cat_features, {_SCALED_COLUMNS} FROM encoded"""
