"""A common scoring interface for fitted models of any family."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.concurrency import run_concurrently
from txnrisk.functions.fields import all_not_null
from txnrisk.functions.literals import double_sql
from txnrisk.storage.intermediate import create_small_table

_METADATA_SCHEMA = "features array<string>, threshold double"


@dataclass(frozen=True)
class RiskModel:
    """A fitted MLlib pipeline with its feature columns and decision threshold."""

    pipeline: PipelineModel
    features: tuple[str, ...]
    threshold: float = 0.5

    @classmethod
    def of_formula(
        cls, score_sql: str, features: Sequence[str], threshold: float
    ) -> "RiskModel":
        """Create a model scored by a SQL expression, avoiding the cost of vector assembly."""
        stage = SQLTransformer(
            statement=f"SELECT *, {score_sql} AS prediction FROM __THIS__"
        )
        return cls(PipelineModel([stage]), tuple(features), threshold)

    @property
    def predictor(self) -> Transformer:
        """The final pipeline stage: the fitted MLlib model or the SQL formula."""
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a continuous `score` and a 0/1 `prediction`; both are null if any feature is null."""
        transformed_df = self.pipeline.transform(df)
        if self.predictor.hasParam("probabilityCol"):
            score = vector_to_array("probability")[1]
        else:
            score = F.col("prediction")
        return transformed_df.select(
            *df.columns, F.when(all_not_null(self.features), score).alias("score")
        ).withColumn(
            "prediction", F.expr(f"double(score > {double_sql(self.threshold)})")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including any scaling or binning stages, to a new directory."""
        metadata_df = create_small_table(
            spark, [(self.features, self.threshold)], _METADATA_SCHEMA
        )
        run_concurrently(
            spark,
            lambda: self.pipeline.save(f"{path}/pipeline"),
            lambda: metadata_df.write.parquet(f"{path}/card"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a model written by `save`."""
        metadata = spark.read.schema(_METADATA_SCHEMA).parquet(f"{path}/card").first()
        return cls(
            PipelineModel.load(f"{path}/pipeline"),
            tuple(metadata.features),
            metadata.threshold,
        )


def with_model_outputs(df: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Add an `outcomes` array with each model's `score` and `prediction`, computed in one pass."""
    output_cols = [f"_outcome_{i}" for i in range(len(models))]
    for name, model in zip(output_cols, models, strict=True):
        df = model.score(df).select(
            *df.columns, F.struct("score", "prediction").alias(name)
        )
    return df.withColumn("outcomes", F.array(*output_cols)).drop(*output_cols)


def linear_formula(
    intercept: float, weights: Sequence[float], terms: Sequence[str]
) -> str:
    """Build a SQL expression for the intercept plus the weighted sum of `terms`."""
    products = [
        f"{double_sql(w)} * {term}" for w, term in zip(weights, terms, strict=True)
    ]
    return " + ".join([double_sql(intercept), *products])
