"""Data profiling and drift detection jobs for payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.fields import (
    HEX_ACCOUNT_PATTERN,
    is_binary,
    matches,
    parse_minute,
)
from txnrisk.operators.curves import roc_auc
from txnrisk.operators.drift import population_stability, count_unseen_values
from txnrisk.operators.partitioning import spread
from txnrisk.operators.sketches import (
    approx_bin_edges,
    approx_cardinalities,
    approx_frequent_values,
)
from txnrisk.operators.splits import (
    is_train,
    labelled,
    filter_trainable,
    with_decoded_accounts,
    with_split,
)
from txnrisk.plans.inputs import load_model_rows
from txnrisk.schema import (
    ACCOUNTS,
    BANKS,
    FEATURES,
    NAMES,
    RECORD_COLUMNS,
    TEXT_COLUMNS,
)
from txnrisk.sources.tables import read_feed, read_table


def payment_schema_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Count null and malformed values per column of the payment history in a single scan."""
    count_exprs = [
        F.struct(
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.count_if(F.isnotnull(name) & ~_is_well_formed(name)).alias(
                "malformed_rows"
            ),
        ).alias(name)
        for name in RECORD_COLUMNS
    ]
    return (
        read_table(spark, tables, "payments")
        .agg(*count_exprs)
        .unpivot([], list(RECORD_COLUMNS), "column_name", "counts")
        .select("column_name", "counts.*")
        .withColumn("passed", F.expr("null_rows = 0 AND malformed_rows = 0"))
    )


def laundering_rate_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the laundering rate and lift per bank, currency, format and hour.

    Lift is relative to the overall rate. Null is a separate category, and an unparseable timestamp
    has a null hour.
    """
    payments = labelled(read_table(spark, tables, "payments"))
    hour = F.when(
        parse_minute(F.col("ts_text")).isNotNull(), F.substring("ts_text", 12, 2)
    )
    categories = payments.select(
        "label",
        *[F.col(name).cast("string") for name in BANKS],
        *NAMES,
        hour.alias("hour")
    )
    return (
        categories.unpivot("label", [*BANKS, *NAMES, "hour"], "dimension", "category")
        .groupBy("dimension", "category")
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count_if(label = 1) AS positives"),
        )
        .withColumn("positive_rate", F.col("positives") / F.col("payment_count"))
        .withColumn(
            "lift", F.try_divide("positive_rate", payments.agg(F.avg("label")).scalar())
        )
    )


def single_feature_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each raw feature's ROC AUC on the train and test splits, as a model baseline."""
    # Cast to decimal so that distinct large amounts don't become ties through double rounding.
    decimal_features = [F.col(name).cast("decimal(18,2)") for name in FEATURES]
    scored = (
        load_model_rows(spark, tables)
        .select("data_split", "label", *decimal_features)
        .unpivot(["data_split", "label"], list(FEATURES), "feature", "score")
    )
    return roc_auc(scored, ["data_split", "feature"])


def approx_category_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cardinality of each text column, to size its category index in advance."""
    payments = spread(read_table(spark, tables, "payments"))
    return approx_cardinalities(with_decoded_accounts(payments), TEXT_COLUMNS)


def approx_frequent_accounts(
    spark: SparkSession, tables: str, one_in: int = 1000
) -> DataFrame:
    """Find sender and receiver accounts that appear in at least 1 / `one_in` of all payments."""
    payments = spread(read_table(spark, tables, "payments"))
    frequent = approx_frequent_values(with_decoded_accounts(payments), ACCOUNTS, one_in)
    return frequent.withColumnsRenamed(
        {"value": "account", "value_rows": "payment_count"}
    )


def approx_feature_bin_edges(
    spark: SparkSession, tables: str, bins: int = 32
) -> DataFrame:
    """Estimate each feature's quantile bin edges (tree split candidates) on the training set."""
    train = with_split(filter_trainable(read_table(spark, tables, "payments"))).filter(
        is_train()
    )
    features = train.select(*[F.col(name).cast("double") for name in FEATURES])
    feature_values = features.unpivot([], list(FEATURES), "feature", "value")
    return (
        approx_bin_edges(feature_values, "feature", "value", bins)
        .selectExpr("*", "posexplode(edges) AS (place, edge)")
        .selectExpr(
            "feature", "place + 1 AS edge_no", "edge", "filled_rows AS train_rows"
        )
    )


def unseen_category_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Count feed payments whose categorical values do not appear in the labelled history."""
    history = spread(labelled(read_table(spark, tables, "payments")))
    feed = read_feed(spark, tables, TEXT_COLUMNS)
    return count_unseen_values(
        with_decoded_accounts(history), with_decoded_accounts(feed), TEXT_COLUMNS
    )


def feature_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Measure feature drift (PSI) in the feed against historical deciles, to guide retraining."""
    history = read_table(spark, tables, "payments")
    return population_stability(history, read_feed(spark, tables, FEATURES), FEATURES)


def _is_well_formed(name: str) -> Column:
    """Return the validation predicate for a column's non-null values.

    Bank and amount columns need no check beyond their data type.
    """
    value = F.col(name)
    if name == "ts_text":
        return parse_minute(value).isNotNull()
    if name in ACCOUNTS:
        return matches(value, HEX_ACCOUNT_PATTERN)
    if name in NAMES:
        return value != ""
    if name == "is_laundering":
        return is_binary(name)
    return F.lit(True)
