"""Investigation reports: alert queues, account summaries, misclassifications and cases."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.fields import decode_account, is_finite
from txnrisk.operators.components import connected_components
from txnrisk.operators.confusion import in_cell
from txnrisk.operators.joins import lookup_join
from txnrisk.sources.tables import read_table
from txnrisk.storage.intermediate import materialize

# Subtracting this offset maps unsigned 64-bit account IDs to signed bigints, preserving order.
_ACCOUNT_OFFSET = Decimal(2**63)


def misjudged_payments(spark: SparkSession, tables: str) -> DataFrame:
    """List each screener's false positives (FP) and false negatives (FN) with payment details.

    Predictions with no matching payment are retained with null details.
    """
    predictions = read_table(spark, tables, "screening_scores").withColumnRenamed(
        "true_label", "label"
    )
    outcome = F.when(in_cell("fp"), "FP").otherwise("FN").alias("outcome")
    misclassified = (
        predictions.filter(in_cell("fp") | in_cell("fn"))
        .groupBy("screener", "txn_id", outcome)
        .agg(F.count("*").alias("judgements"))
    )
    detail_columns = [
        "from_bank",
        "to_bank",
        "amount_paid",
        "payment_currency",
        "payment_format",
    ]
    payments = read_table(spark, tables, "payments").select("txn_id", *detail_columns)
    return misclassified.join(payments, "txn_id", "left").select(
        *misclassified.columns, *detail_columns
    )


def account_alert_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate alerts by sending account, keeping accounts with at least one alert.

    A payment is `screened` if any screener evaluated it, `alerted` if any raised an alert, and
    `confirmed` if it is alerted and labelled as laundering.
    """
    alert_flags = (
        read_table(spark, tables, "screening_scores")
        .groupBy("txn_id")
        .agg(F.expr("any(prediction <=> 1) AS alert"))
    )
    sender = decode_account(F.col("from_account")).alias("from_account")
    return (
        read_table(spark, tables, "payments")
        .select("txn_id", sender, "is_laundering")
        .dropna(subset="from_account")
        .join(alert_flags, "txn_id", "left")
        .groupBy("from_account")
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count(alert) AS screened"),
            F.expr("count_if(alert) AS alerted"),
            F.expr("count_if(alert AND is_laundering = 1) AS confirmed"),
        )
        .filter("alerted > 0")
        .withColumn("alert_share", F.col("alerted") / F.col("screened"))
    )


def daily_alert_queue(spark: SparkSession, tables: str, places: int = 20) -> DataFrame:
    """Return the top `places` payments by score for each screener and day, with payment details.

    Payments scored more than once in a day are deduplicated, keeping the highest score.
    """
    rank_window = Window.partitionBy("screener", "score_date").orderBy(
        F.desc("score"), "txn_id"
    )
    # Spark applies the rank limit per task before the shuffle, avoiding a full sort of each day.
    ranked = (
        read_table(spark, tables, "screening_scores")
        .filter(is_finite("score"))
        .groupBy(
            "screener", F.col("scored_at").cast("date").alias("score_date"), "txn_id"
        )
        .agg((F.max("score") + 0.0).alias("score"))
        .withColumn("queue_rank", F.row_number().over(rank_window))
        .filter(F.col("queue_rank") <= places)
        .select("screener", "score_date", "queue_rank", "txn_id", "score")
    )
    # Materialise the small queue so Spark can broadcast it instead of shuffling the history.
    queue = materialize(ranked, "alert-queue")
    detail_columns = ["from_account", "to_account", "amount_paid", "payment_currency"]
    payments = read_table(spark, tables, "payments").select("txn_id", *detail_columns)
    queued_payments = payments.join(queue.select("txn_id"), "txn_id", "left_semi")
    return queue.join(queued_payments, "txn_id", "left").select(
        *queue.columns, *detail_columns
    )


def laundering_account_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group accounts into cases using the connected components of the laundering payment graph.

    Each group is identified by its numerically smallest account ID.
    """
    endpoints = [
        _account_to_node_id("from_account").alias("a"),
        _account_to_node_id("to_account").alias("b"),
    ]
    laundering = read_table(spark, tables, "payments").filter("is_laundering = 1")
    edges = materialize(
        laundering.select(*endpoints)
        .dropna()
        .groupBy("a", "b")
        .agg(F.count("*").alias("payments")),
        "laundering-links",
    )
    components = connected_components(edges)
    sent_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("payments").alias("payments")
    )
    group_stats = (
        components.join(sent_counts, "node", "left")
        .groupBy("component")
        .agg(
            _node_id_to_account(F.min("node")).alias("group_account"),
            F.count("*").alias("group_size"),
            F.sum("payments").alias("group_payments"),
        )
    )
    return lookup_join(
        components, materialize(group_stats, "account-groups"), "component", "inner"
    ).select(
        _node_id_to_account(F.col("node")).alias("account"),
        "group_account",
        "group_size",
        "group_payments",
    )


def _account_to_node_id(column_name: str) -> Column:
    return (
        decode_account(F.col(column_name)).cast("decimal(20,0)") - _ACCOUNT_OFFSET
    ).cast("bigint")


def _node_id_to_account(node: Column) -> Column:
    return (node.cast("decimal(20,0)") + _ACCOUNT_OFFSET).cast("string")
