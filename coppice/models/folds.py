"""Cross-validation of boosted trees. All folds' models are fitted in the same passes over one copy of the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.models.binning import PART_COLUMN, TrainingSet, build_training_set
from coppice.models.booster import FitSpec
from coppice.models.params import BoostingParams
from coppice.models.tasks import Task


def build_fold_fit_specs(
    df: DataFrame,
    key: str,
    task: Task,
    num_features: int,
    num_folds: int,
    params: BoostingParams,
) -> tuple[TrainingSet, list[FitSpec]]:
    """Build the training set and one spec per ``fold_no``, holding that fold out for validation. Binning ignores labels."""
    folds = range(num_folds)
    data = build_training_set(
        df.withColumn(PART_COLUMN, col("fold_no")),
        key,
        task,
        num_features,
        params.max_bin,
        folds,
    )
    return data, [
        FitSpec(params, tuple(other for other in folds if other != fold), (fold,))
        for fold in folds
    ]
