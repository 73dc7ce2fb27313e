"""Streaming risk scoring of incoming payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.models.logistic import fit_converged
from txnrisk.models.model import RiskModel
from txnrisk.plans.inputs import cache_history_examples
from txnrisk.sources.tables import stream_table
from txnrisk.storage.batches import AppendTable, VersionedFolder
from txnrisk.storage.folders import new_folder
from txnrisk.streaming.micro_batches import append_deduplicated, start_query

# L2 penalty of the logistic regression model used for live scoring.
LIVE_PENALTY = 0.01

SCORES_SCHEMA = (
    "txn_id bigint, received_at timestamp_ntz, score double, prediction double"
)


class LiveScoring:
    """Scores payments with a fixed model and appends them to `scores`, deduplicated by `txn_id`."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.scores = AppendTable(spark, f"{output}/scores", SCORES_SCHEMA, "txn_id")

    def start(
        self, feed: DataFrame, model: RiskModel, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that scores a stream of payments."""

        def score_batch(batch: DataFrame, batch_no: int) -> None:
            append_deduplicated(self.scores, model.score(batch), "txn_id", batch_no)

        model_input = feed.select("txn_id", "received_at", *model.features)
        return start_query(model_input, self.output, score_batch, every)


def stream_score_feed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score the streaming feed with a logistic regression trained on the full labelled history.

    The model is trained on the first run and saved to `<output>/model`; every run scores with the
    saved model. Payments with a missing feature are kept with a null score.
    """
    output = output or new_folder(spark, "live-scores")

    def train(folder: str) -> None:
        with cache_history_examples(spark, tables) as history:
            fit_converged(history, LIVE_PENALTY).save(spark, folder)

    model = RiskModel.load(
        spark, VersionedFolder(spark, f"{output}/model").commit(train, number=0)
    )
    job = LiveScoring(spark, output)
    job.start(stream_table(spark, tables, "payment_feed"), model).awaitTermination()
    return job.scores.read()
