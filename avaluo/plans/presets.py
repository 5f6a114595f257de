"""Holdout fractions and model hyperparameters shared across jobs."""

from dataclasses import replace

from avaluo.models.trees import Boosting, Forest, ModelSize, Tree

# Holdout fractions. The 20% holdout contains the keys whose MD5 hex digest sorts below "3333".
HOLDOUT_20_PERCENT = 0x3333 / 0x10000
HOLDOUT_25_PERCENT = 0.25
NUM_FOLDS = 5

# Full-size tuned models. Spark's GBT has no leaf regularization and applies no shrinkage to its
# first tree, so the price models need a minimum leaf size to keep deep trees from overfitting.
TUNED_BOOSTING = Boosting(
    trees=500, depth=10, rate=0.1, row_share=0.8, column_share=0.8, smallest_leaf=20
)
FINAL_BOOSTING = replace(TUNED_BOOSTING, trees=1000)
SHALLOW_BOOSTING = replace(TUNED_BOOSTING, trees=1000, depth=5)
ZONE_BOOSTING = replace(TUNED_BOOSTING, trees=600)
TERM_BOOSTING = Boosting(trees=700, depth=5, rate=0.3, row_share=0.8, column_share=0.8)
VOCABULARY_BOOSTING = Boosting(trees=200, depth=10, rate=0.3)
AREA_BOOSTING = Boosting(trees=400, depth=5, rate=0.1, column_share=0.3)
TUNED_FOREST = Forest(
    743,
    depth=60,
    features_per_split="sqrt",
    smallest_leaf=2,
    smallest_split=5,
    bootstrap=False,
)
TEXT_FOREST = replace(TUNED_FOREST, trees=1000)
BLEND_FOREST = Forest(trees=929, depth=80, features_per_split="all", smallest_leaf=2)
UNTUNED_FOREST = Forest(trees=10)
RANDOMIZED_TREES = Forest(trees=5, features_per_split="sqrt", bootstrap=False)
SINGLE_TREE = Tree(smallest_leaf=10)
ADABOOST_NUM_TREES = 50

BLEND_WEIGHTS = {"forest": 0.4, "boosting": 0.6}
EQUAL_WEIGHTS = {"forest": 0.5, "boosting": 0.5}

# Jobs cap the models above using their ``size`` argument. Each level of each boosted tree takes
# one pass over the data, so jobs default to QUICK_SIZE; FULL_SIZE leaves the models unchanged.
FULL_SIZE = ModelSize()
QUICK_SIZE = ModelSize(
    boosted_trees=10, boosted_depth=6, forest_trees=10, forest_depth=10
)
# For jobs that fit dozens of models.
QUICK_SEARCH_SIZE = ModelSize(
    boosted_trees=4, boosted_depth=5, forest_trees=10, forest_depth=7
)
