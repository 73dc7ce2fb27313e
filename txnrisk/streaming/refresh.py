"""Live scoring with champion/challenger retraining as new verdicts arrive."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.concurrency import run_concurrently
from txnrisk.models.examples import Examples, cached_examples
from txnrisk.models.logistic import LogisticProblem, fit_logistic
from txnrisk.models.metrics import SCORE_AUC
from txnrisk.models.model import RiskModel
from txnrisk.operators.splits import is_train, filter_trainable, with_split
from txnrisk.operators.verdicts import latest_verdicts
from txnrisk.schema import FEATURES, record_schema
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.storage.batches import AppendTable, KeyedTable, VersionedFolder
from txnrisk.storage.folders import new_folder
from txnrisk.storage.intermediate import cached, create_small_table
from txnrisk.streaming.labels import ArrivalStore
from txnrisk.streaming.live_scoring import LIVE_PENALTY, SCORES_SCHEMA
from txnrisk.streaming.micro_batches import (
    COMPACT_AT,
    build_key_filter,
    key_ranges,
    start_query,
)
from txnrisk.streaming.replay import replay

MIN_VERDICTS = 100

# The timestamp column that orders the replay of each verdict table.
_VERDICT_TIME_COLUMNS = {"label_updates": "decided_at", "verdict_feed": "received_at"}

_LABELS_SCHEMA = f"txn_id bigint, {record_schema(FEATURES)}, is_laundering int"
_COEFFICIENTS_SCHEMA = "point array<double>"
_LOG_SCHEMA = (
    "batch_no bigint, scored_payments bigint, new_verdicts bigint, waiting_verdicts bigint, "
    "champion_version bigint, live_version bigint, challenger_version bigint, train_rows bigint, "
    "test_rows bigint, champion_auc double, challenger_auc double, promoted boolean"
)


class _ChallengerEvaluation(NamedTuple):
    """The trailing columns of a log entry. The defaults mean no challenger was evaluated."""

    challenger_version: int | None = None
    train_rows: int | None = None
    test_rows: int | None = None
    champion_auc: float | None = None
    challenger_auc: float | None = None
    promoted: bool = False


class ModelRefresh:
    """Maintains versioned `models`, live `scores`, current `labels` and the promotion `log`.

    Version 0 is trained on the history with its labels as of the first start. Each batch's payments
    are scored by the champion (the version that is live when they arrive), and its verdicts are
    merged into the labels. Once `min_verdicts` new verdicts are pending, a challenger is trained on
    those labels, warm-started from the champion's weights. Both are evaluated on the same holdout
    set, which no version is ever trained on, and the challenger is promoted if it improves ROC AUC
    by more than `min_gain`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        min_verdicts: int = MIN_VERDICTS,
        min_gain: float = 0.0,
    ):
        self.spark = spark
        self.output = output
        self.history = history
        self.min_verdicts = min_verdicts
        self.min_gain = min_gain
        self.arrivals = ArrivalStore(spark, output)
        self.labels = KeyedTable(
            spark, f"{output}/labels", _LABELS_SCHEMA, ["txn_id"], "txn_id"
        )
        self.models = VersionedFolder(spark, f"{output}/models")
        self.scores = AppendTable(
            spark,
            f"{output}/scores",
            f"{SCORES_SCHEMA}, model_version bigint",
            "txn_id",
        )
        self.log = AppendTable(spark, f"{output}/log", _LOG_SCHEMA)

    def start(
        self, feed: DataFrame, updates: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Train version 0 if it does not exist, then consume the payment and verdict streams."""
        self.labels.write(self.history, batch_no=0)
        self.models.commit(self._train_first_model, number=0)
        return start_query(
            ArrivalStore.interleave(feed, updates), self.output, self._refresh, every
        )

    def live_version(self) -> int:
        """Return the model version that will score the next batch."""
        return self._state()[0]

    def _state(self, before: int | None = None) -> tuple[int, int]:
        """Return the live version and pending verdict count from the latest log entry."""
        log_df = self.log.read(before).orderBy(F.desc("batch_no"))
        return log_df.select("live_version", "waiting_verdicts").first() or (0, 0)

    def _train_first_model(self, model_path: str) -> None:
        split_df = with_split(filter_trainable(self.labels.read(before=1)))
        with cached_examples(split_df.filter(is_train())) as train:
            self._train(train.require_both_classes(), None, model_path)

    def _train(
        self, train: Examples, start: tuple[float, ...] | None, model_path: str
    ) -> None:
        """Fit and save a model, along with the coefficients used to warm-start the next one."""
        (fit,) = fit_logistic(train, [LogisticProblem(LIVE_PENALTY, start=start)])
        fit.as_model().save(self.spark, model_path)
        coef_df = create_small_table(
            self.spark, [([fit.intercept, *fit.weights],)], _COEFFICIENTS_SCHEMA
        )
        coef_df.write.parquet(f"{model_path}/point")

    def _refresh(self, batch_df: DataFrame, batch_no: int) -> None:
        """Score the batch, evaluate a challenger if one is due, and log the result.

        A promotion takes effect only once the log entry is written.
        """
        payments, verdicts = self.arrivals.store(batch_df, batch_no)
        self._relabel(
            payments.select("txn_id").union(verdicts.select("txn_id")), batch_no
        )
        version, pending_count = self._state(before=batch_no)
        _, model_path = self.models.last(before=version + 1)
        champion = RiskModel.load(self.spark, model_path)
        scored_df = champion.score(payments).withColumn("model_version", F.lit(version))
        verdict_count = verdicts.count()
        pending_count += verdict_count
        retrain_due = pending_count >= self.min_verdicts
        scored_count, evaluation = run_concurrently(
            self.spark,
            lambda: self.scores.write(scored_df, batch_no).count(),
            lambda: (
                self._contest(champion, model_path, batch_no + 1)
                if retrain_due
                else _ChallengerEvaluation()
            ),
        )
        if evaluation.challenger_version is not None:
            pending_count = 0
        live_version = evaluation.challenger_version if evaluation.promoted else version
        entry = (
            batch_no,
            scored_count,
            verdict_count,
            pending_count,
            version,
            live_version,
            *evaluation,
        )
        self.log.write(create_small_table(self.spark, [entry], _LOG_SCHEMA), batch_no)
        self.log.compact(COMPACT_AT)
        self.scores.compact_recent()

    def _relabel(self, txn_ids_df: DataFrame, batch_no: int) -> None:
        """Upsert the latest label for each transaction with a payment or verdict in the batch.

        Joins on the same key run in one task, which holds all their sort buffers at once. The latest
        verdicts are therefore resolved first, so that the payments need only a single join.
        """
        key_filter = build_key_filter(txn_ids_df, "txn_id")
        with cached(
            latest_verdicts(key_filter(self.arrivals.verdicts.read()))
        ) as verdicts:
            columns = ["txn_id", *FEATURES]
            history_df = self.labels.read(before=1).selectExpr(
                *columns, "true AS is_old"
            )
            feed_df = self.arrivals.payments.read().selectExpr(
                *columns, "false AS is_old"
            )
            labelled_df = (
                history_df.union(feed_df)
                .filter(key_ranges(verdicts, "txn_id"))
                .join(verdicts, "txn_id")
                .withColumn(
                    "in_history", F.max("is_old").over(Window.partitionBy("txn_id"))
                )
            )
            # Offset the batch number because batch 0 of this table holds the history.
            self.labels.write(
                labelled_df.filter("is_old OR NOT in_history"), batch_no + 1
            )
        self.labels.compact_recent()

    def _contest(
        self, champion: RiskModel, model_path: str, challenger_version: int
    ) -> _ChallengerEvaluation:
        """Train and save a challenger, then evaluate it against the champion at `model_path`."""
        (coefs,) = (
            self.spark.read.schema(_COEFFICIENTS_SCHEMA)
            .parquet(f"{model_path}/point")
            .first()
        )
        split_df = with_split(filter_trainable(self.labels.read()))
        with cached_examples(split_df, keep=["data_split"]) as examples:
            train, test = examples.sides()
            if not train.has_both_classes:
                return _ChallengerEvaluation()

            def train_and_evaluate() -> float | None:
                fit = partial(self._train, train, tuple(coefs))
                challenger = RiskModel.load(
                    self.spark, self.models.commit(fit, challenger_version)
                )
                return SCORE_AUC.of(challenger.score(test.rows))

            new_auc, old_auc = run_concurrently(
                self.spark,
                train_and_evaluate,
                lambda: SCORE_AUC.of(champion.score(test.rows)),
            )
        promoted = new_auc is not None and new_auc > old_auc + self.min_gain
        return _ChallengerEvaluation(
            challenger_version, train.count, test.count, old_auc, new_auc, promoted
        )


def stream_model_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    periods: int = 3,
    min_verdicts: int = MIN_VERDICTS,
    min_gain: float = 0.0,
    verdicts: str = "label_updates",
) -> DataFrame:
    """Retrain as verdicts arrive, and promote each new model that outperforms the live one.

    Unlike the other streaming jobs, this one depends on arrival order, so the stored feed and
    verdicts are replayed chronologically in `periods` batches: `label_updates` by `decided_at`, or
    `verdict_feed` by `received_at`. See `ModelRefresh` for `min_verdicts` and `min_gain`.
    Returns the log, with one row per batch. Rerunning with the same `output` resumes the replay.
    """
    output = output or new_folder(spark, "model-refresh")
    history_df = read_table(spark, tables, "payments")
    refresh = ModelRefresh(spark, output, history_df, min_verdicts, min_gain)
    time_columns = {
        "payment_feed": "received_at",
        verdicts: _VERDICT_TIME_COLUMNS[verdicts],
    }
    for path in replay(spark, tables, time_columns, f"{output}/inbox", periods):
        refresh.start(
            *(stream_table(spark, path, name) for name in time_columns)
        ).awaitTermination()
    return refresh.log.read()
