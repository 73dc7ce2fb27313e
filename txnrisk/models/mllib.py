"""Model families that wrap MLlib estimators, with optimisations to reduce passes over the data."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.sql import DataFrame

from txnrisk.concurrency import parallel_map
from txnrisk.models.binning import WEIGHT_COL, aggregate_by_bins, fit_bucketizers
from txnrisk.models.examples import Examples
from txnrisk.models.family import ModelFamily, Settings
from txnrisk.models.model import RiskModel, linear_formula

# Each running MLlib fit caches its own copy of the data, so limit the concurrency of large fits.
# Small fits mostly wait on the scheduler and all run concurrently. Neither affects the results.
_LARGE_FIT_ROWS = 1_000_000
_LARGE_FIT_SEMAPHORE = threading.BoundedSemaphore(3)

# Declaring both classes saves MLlib a pass, and keeps its output binary if one class is missing.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class MLlibFamily(ModelFamily):
    """A model family that fits an MLlib `estimator` on the raw features.

    Both tunable and `fixed` settings are estimator parameters, named in snake case.

    MLlib generates random numbers per partition. For reproducibility, the training rows are always
    repartitioned by key into `partitions` and sorted within each partition, so the model depends
    only on the rows and the partition count. The default is one partition per `rows_per_task` rows.
    """

    estimator: type[Estimator]
    fixed: Settings = field(default_factory=dict)
    rows_per_task: int = 50_000
    partitions: int | None = None

    def _fit_all(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> list[RiskModel]:
        return [
            RiskModel(PipelineModel(stages), examples.features)
            for stages in self._fit_stages(examples, candidates)
        ]

    def _fit_stages(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> list[list[Transformer]]:
        """Return the vector assembler and fitted predictor for each candidate."""
        assembler = _build_assembler(examples, "features")
        is_large = examples.count > _LARGE_FIT_ROWS
        ordered_df = examples.in_fixed_order(
            self.partitions or examples.tasks(self.rows_per_task)
        )
        assembled_df = assembler.transform(
            ordered_df.withMetadata("label", _BINARY_LABEL_METADATA)
        )
        with _LARGE_FIT_SEMAPHORE if is_large else nullcontext(), self._held(
            assembled_df
        ) as train_df:

            def fit_candidate(settings: Settings) -> list[Transformer]:
                return [assembler, self._estimator_of(settings).fit(train_df)]

            if is_large:
                return list(map(fit_candidate, candidates))
            return parallel_map(examples.spark, fit_candidate, candidates)

    def _held(self, assembled_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding the training DataFrame shared by all candidates."""
        return nullcontext(assembled_df)

    def _estimator_of(self, settings: Settings) -> Estimator:
        params = {**self.fixed, **settings}
        return self.estimator(**{_to_camel_case(name): params[name] for name in params})


class ScaledFamily(MLlibFamily):
    """A model family that min-max scales its features using the training data's ranges."""

    def _fit_all(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> list[RiskModel]:
        scaler = MinMaxScaler(inputCol="unscaled", outputCol="scaled")
        scaling = Pipeline(stages=[_build_assembler(examples, "unscaled"), scaler]).fit(
            examples.rows
        )
        scaled = replace(
            examples, rows=scaling.transform(examples.rows), features=("scaled",)
        )
        return [
            RiskModel(PipelineModel([*scaling.stages, *stages]), examples.features)
            for stages in self._fit_stages(scaled, candidates)
        ]


class MarginFamily(MLlibFamily):
    """A linear classifier that uses its margin as the score, with a decision threshold of 0."""

    def _fit_all(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> list[RiskModel]:
        terms = [f"double(`{name}`)" for name in examples.features]
        margins = [
            linear_formula(model.intercept, model.coefficients.toArray(), terms)
            for _, model in self._fit_stages(examples, candidates)
        ]
        return [
            RiskModel.of_formula(margin, examples.features, 0.0) for margin in margins
        ]


class BinnedFamily(MLlibFamily):
    """A tree family trained on weighted rows pre-aggregated by feature bins.

    Candidates with the same `max_bins` share the aggregated data.
    """

    def _fit_all(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> list[RiskModel]:
        bin_counts = frozenset(settings["max_bins"] for settings in candidates)
        bucketizers = examples.once(
            ("bins", bin_counts), lambda: fit_bucketizers(examples, bin_counts)
        )

        def fit_with_bins(num_bins: int) -> Iterator[RiskModel]:
            # Add one bin to account for the one the bucketizer leaves empty.
            overrides = {"max_bins": num_bins + 1, "weight_col": WEIGHT_COL}
            bin_candidates = [
                {**c, **overrides} for c in candidates if c["max_bins"] == num_bins
            ]
            binned = examples.once(
                ("cells", num_bins),
                lambda: aggregate_by_bins(examples, bucketizers[num_bins]),
            )
            fitted_stages = self._fit_stages(binned, bin_candidates)
            return (
                RiskModel(
                    PipelineModel([bucketizers[num_bins], *stages]), examples.features
                )
                for stages in fitted_stages
            )

        models = parallel_map(examples.spark, fit_with_bins, bucketizers)
        models_by_bins = dict(zip(bucketizers, models, strict=True))
        return [next(models_by_bins[settings["max_bins"]]) for settings in candidates]


def _build_assembler(examples: Examples, output: str) -> VectorAssembler:
    """Build the feature assembler. Nulls become NaN; `RiskModel.score` scores those rows as null."""
    features = list(examples.features)
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid="keep")


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
