"""The six model families and their default hyperparameters.

The random forest, gradient-boosted trees and factorization machine are regressors fitted to the 0/1
label; the other three are classifiers.
"""

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.ml.regression import FMRegressor, GBTRegressor, RandomForestRegressor

from txnrisk.models.factorization import FactorizationFamily
from txnrisk.models.forest import ForestFamily
from txnrisk.models.logistic import LogisticFamily
from txnrisk.models.mllib import BinnedFamily, MarginFamily
from txnrisk.models.tree_search import SingleTreeFamily

SEED = 42

_TREE_DEFAULTS = {"max_depth": 5, "max_bins": 32, "min_info_gain": 0.0}

FOREST = ForestFamily(
    "rf",
    defaults={"num_trees": 20, **_TREE_DEFAULTS},
    estimator=RandomForestRegressor,
    fixed={"seed": SEED},
    rows_per_task=25_000,
)

BOOSTED_TREES = BinnedFamily(
    "gbt",
    defaults={"max_iter": 20, "step_size": 0.1, **_TREE_DEFAULTS},
    estimator=GBTRegressor,
    fixed={"seed": SEED},
)

DECISION_TREE = SingleTreeFamily(
    "dt",
    defaults={**_TREE_DEFAULTS, "min_weight_fraction_per_node": 0.0},
    estimator=DecisionTreeClassifier,
    fixed={"seed": SEED, "cache_node_ids": True},
    rows_per_task=250_000,
)

# MLlib's default solver initially updates all weights equally, regardless of feature relevance, and
# its default step size overshoots. Plain gradient descent ranks well after a few iterations.
FACTORIZATION = FactorizationFamily(
    "fm",
    defaults={"factor_size": 8, "max_iter": 10, "step_size": 0.3},
    estimator=FMRegressor,
    fixed={"seed": SEED, "solver": "gd"},
    rows_per_task=20_000,
)

LOGISTIC = LogisticFamily(
    "lr", defaults={"penalty": 0.3, "l1_share": 0.0, "max_iter": 10}
)

SVM = MarginFamily(
    "svm",
    defaults={"max_iter": 50, "reg_param": 0.0},
    estimator=LinearSVC,
    rows_per_task=250_000,
)

FAMILIES = (FOREST, BOOSTED_TREES, DECISION_TREE, FACTORIZATION, LOGISTIC, SVM)
