"""Random forest grid search reuses fits across depths without changing the validation metrics."""

from pyspark.ml.regression import RandomForestRegressor

from tests.test_models import generate_examples
from txnrisk.models.families import FOREST
from txnrisk.models.family import HOLDOUT
from txnrisk.models.metrics import SCORE_AUC
from txnrisk.models.mllib import MLlibFamily
from txnrisk.models.tuning import GridSearch


def test_validation_reuses_deepest_forest_with_identical_metrics(spark, monkeypatch):
    examples = generate_examples(
        spark,
        3000,
        from_bank="id % 97",
        to_bank="id % 13 - 6",
        amount_paid="hash(id)",
        label="id % 97 + id % 13 * 4 + pmod(hash(id, 1), 60) > 130",
    )
    candidates = GridSearch(
        FOREST, {"max_depth": (2, 4), "max_bins": (5, 10)}
    ).candidates()
    (expected,) = MLlibFamily(**vars(FOREST)).validate(
        examples, candidates, HOLDOUT, SCORE_AUC
    )
    fitted_depths = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(estimator, df):
        fitted_depths.append(estimator.getMaxDepth())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    assert FOREST.validate(examples, candidates, HOLDOUT, SCORE_AUC) == [expected]
    assert len(set(expected)) == 4 and fitted_depths == [4, 4]
