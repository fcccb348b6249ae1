"""A trained model and the metadata required for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from coppice.functions.columns import feature_vector
from coppice.models.tasks import Task
from coppice.models.trees import Ensemble
from coppice.operators.selection import require_columns
from coppice.operators.timeseries import PivotLayout
from coppice.operators.treatments import Preprocessor

FEATURES = "feature_vector"


@dataclass(frozen=True)
class Model:
    """A trained learner with its task, input columns and preprocessing.

    ``input_names`` lists the input columns in model order, and ``class_labels`` is indexed by class code.
    For time series models, ``pivot`` is the layout that produces the input columns.
    """

    task: Task
    input_names: tuple[str, ...]
    learner: Ensemble | PipelineModel
    class_labels: tuple[str, ...] = ()
    positive_code: int = 1
    preprocessor: Preprocessor | None = None
    model_id: str = ""
    version_id: str = ""
    tenant_id: str = ""
    algorithm_key: str = "boosted_trees"
    pivot: PivotLayout | None = None

    @property
    def ref(self) -> str:
        return f"{self.model_id}-{self.version_id}"

    @property
    def is_boosted(self) -> bool:
        return isinstance(self.learner, Ensemble)

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The feature names after preprocessing, which differ from the inputs if any are one-hot encoded."""
        return self.preprocessor.output_names if self.preprocessor else self.input_names


def with_features(
    df: DataFrame, input_names: Sequence[str], preprocessor: Preprocessor | None = None
) -> DataFrame:
    """Add a feature vector column containing the preprocessed inputs as an array of 32-bit floats."""
    require_columns(df, input_names)
    if preprocessor:
        return preprocessor.with_vector(df, FEATURES)
    return df.withColumn(FEATURES, feature_vector(input_names))
