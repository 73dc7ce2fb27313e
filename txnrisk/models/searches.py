"""Predefined grid searches per model family: 80/20 holdout and three-fold cross-validation."""

from txnrisk.models.families import (
    BOOSTED_TREES,
    DECISION_TREE,
    FACTORIZATION,
    FOREST,
    LOGISTIC,
    SVM,
)
from txnrisk.models.family import HOLDOUT, THREE_FOLDS
from txnrisk.models.metrics import HARD_AUC, HARD_RMSE, SCORE_AUC
from txnrisk.models.tuning import GridSearch

# Hyperparameter grids.
ENSEMBLE_GRID = {"max_depth": (3, 5), "max_bins": (10, 15)}
SMALL_FOREST_GRID = {"max_depth": (2, 3), "max_bins": (5, 10)}
FACTORIZATION_GRID = {"max_iter": (5, 10)}
LOGISTIC_GRID = {
    "penalty": (0.01, 0.1, 0.5, 1.0, 2.0),
    "l1_share": (0.0, 0.25, 0.5, 0.75, 1.0),
    "max_iter": (1, 5, 10, 20, 50),
}
TREE_GRID = {"max_depth": (2, 5, 10, 20, 30), "max_bins": (10, 20, 40, 80, 100)}

FOREST_HOLDOUT = GridSearch(FOREST, ENSEMBLE_GRID, HOLDOUT, SCORE_AUC)
FOREST_KFOLD = GridSearch(FOREST, SMALL_FOREST_GRID, THREE_FOLDS, SCORE_AUC)
BOOSTED_TREES_HOLDOUT = GridSearch(BOOSTED_TREES, ENSEMBLE_GRID, HOLDOUT, SCORE_AUC)
BOOSTED_TREES_KFOLD = GridSearch(BOOSTED_TREES, ENSEMBLE_GRID, THREE_FOLDS, SCORE_AUC)
FACTORIZATION_HOLDOUT = GridSearch(
    FACTORIZATION, FACTORIZATION_GRID, HOLDOUT, SCORE_AUC
)
FACTORIZATION_KFOLD = GridSearch(
    FACTORIZATION, FACTORIZATION_GRID, THREE_FOLDS, SCORE_AUC
)
SVM_HOLDOUT = GridSearch(SVM, {}, HOLDOUT, HARD_AUC)
SVM_KFOLD = GridSearch(SVM, {}, THREE_FOLDS, HARD_AUC)
LOGISTIC_HOLDOUT = GridSearch(LOGISTIC, LOGISTIC_GRID, HOLDOUT, HARD_RMSE)
LOGISTIC_KFOLD = GridSearch(LOGISTIC, LOGISTIC_GRID, THREE_FOLDS, HARD_RMSE)
DECISION_TREE_HOLDOUT = GridSearch(DECISION_TREE, TREE_GRID, HOLDOUT, HARD_RMSE)
DECISION_TREE_KFOLD = GridSearch(DECISION_TREE, TREE_GRID, THREE_FOLDS, HARD_RMSE)
