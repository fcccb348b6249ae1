"""Process pending scoring runs from the scheduler's table using models from the registry."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coppice.events.control import due_ms
from coppice.events.lifecycle import RUN_KEY
from coppice.events.progress import REPORT_INTERVAL_ROWS
from coppice.events.writing import build_accepted_events
from coppice.models.model import Model
from coppice.models.results import due_rows, result_rows
from coppice.models.runs import local_runs, model_inputs, with_input_counts
from coppice.models.scoring import RowCounter
from coppice.plans.scoring_sets import PROGRESS_KEY, Clock, ScoringSet, wall_clock
from coppice.plans.service import Service
from coppice.session import checkpoint


def process_pending_runs(
    service: Service,
    read_runs: Callable[[], DataFrame],
    source_df: DataFrame,
    target: str,
    clock: Clock = wall_clock,
) -> None:
    """Execute every local run with no terminal event in ``service``, appending its results to the ``target`` table.

    A run is cancelled by its own ``cancel_ms``, which is re-read before the append, or by the service's cancel marker.
    """

    def read_cancel_markers() -> DataFrame:
        markers_df = (
            read_runs()
            .select(*RUN_KEY, "cancel_ms")
            .dropna()
            .union(service.cancel_markers.read())
        )
        return markers_df.groupBy(*RUN_KEY).agg(F.min("cancel_ms").alias("cancel_ms"))

    def with_total_rows(runs_df: DataFrame) -> DataFrame:
        return with_input_counts(runs_df, source_df).withColumnRenamed(
            "input_rows", "total_rows"
        )

    def score_runs(runs_df: DataFrame, counter: RowCounter) -> DataFrame:
        def score_with_models(models: Sequence[Model]) -> DataFrame:
            scored_df = due_rows(
                model_inputs(runs_df, source_df, models, PROGRESS_KEY), models, counter
            )
            return result_rows(scored_df, models, col("entity_id"), explained=True)

        return service.registry.in_passes(runs_df, score_with_models)

    runs_df = service.unended(
        local_runs(read_runs().drop("driver_log"), service.registry.versions)
    )
    settings = {
        "due_ms": due_ms(),
        "digest": lit(None).cast("string"),
        "report_every": lit(REPORT_INTERVAL_ROWS),
    }
    runs_df = checkpoint(
        runs_df.withColumns(settings).drop("task_type", "labels", "feature_names")
    )
    service.report(build_accepted_events(runs_df))
    ScoringSet(
        service, target, with_total_rows, score_runs, read_cancel_markers, clock
    ).run(runs_df)
