"""Incrementally maintain the latest score per tenant, model and entity from the append-only result table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from coppice.events.lifecycle import COMPLETED, ending
from coppice.operators.skew import salted_join
from coppice.sources.location import Location
from coppice.sources.sinks import UpsertTable

KEY_COLUMNS = ["tenant_id", "model_id", "entity_id"]
SCHEMA = (
    "tenant_id string, model_id string, entity_id string, version_id string, execution_id string, "
    "inferred_at timestamp_ntz, pred_label string, pred_probability double, pred_probabilities string, "
    "pred_value double"
)


class CurrentScores:
    """The latest-score table and a companion table that tracks the completed runs included in each batch."""

    def __init__(self, folder: Location):
        self.table = UpsertTable(folder / "scores", SCHEMA, KEY_COLUMNS)
        self._runs = UpsertTable(
            folder / "completed_runs", "execution_id string", ["execution_id"]
        )

    def update(self, results_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Upsert scores from runs completed since the last call and return the updated table.

        Only those runs' rows are shuffled. If a late-arriving event shows that a run did not complete, its scores are
        recomputed from the remaining runs.
        """
        if (batch_id := self.table.next_batch()) < self._runs.next_batch():
            self._apply(results_df, batch_id)
            batch_id += 1
        terminal_events_df = events_df.groupBy(col("op_id").alias("execution_id")).agg(
            ending("event_type").alias("ending")
        )
        self._runs.mirror(
            terminal_events_df.filter(col("ending.event_type") == COMPLETED), batch_id
        )
        self._apply(results_df, batch_id)
        return self.table.read()

    def _apply(self, results_df: DataFrame, batch_id: int) -> None:
        def filter_by_runs(df: DataFrame, runs_df: DataFrame) -> DataFrame:
            return salted_join(
                df, runs_df, ["execution_id"], "left_semi", spread_by="entity_id"
            )

        columns = self.table.schema.names
        valid_df = results_df.filter(col("entity_id") != "").select(*columns)
        completed_df = self._runs.read(batch_id + 1)
        prev_completed_df = self._runs.read(batch_id)
        candidates_df = filter_by_runs(
            valid_df, completed_df.subtract(prev_completed_df)
        )
        stale_keys_df = None
        if batch_id:
            existing_df = self.table.read(
                batch_id, within=candidates_df.select(*KEY_COLUMNS).distinct()
            )
            if not (revoked_df := prev_completed_df.subtract(completed_df)).isEmpty():
                stale_keys_df = filter_by_runs(
                    self.table.read(batch_id), revoked_df
                ).select(*KEY_COLUMNS)
                fallback_df = salted_join(
                    valid_df,
                    stale_keys_df,
                    KEY_COLUMNS,
                    "left_semi",
                    spread_by="execution_id",
                )
                existing_df = filter_by_runs(
                    existing_df.unionByName(fallback_df), completed_df
                )
            candidates_df = candidates_df.unionByName(existing_df)
        order_columns = ["inferred_at", "execution_id"]
        latest_score = F.max(
            struct(
                *order_columns,
                *(name for name in columns if name not in KEY_COLUMNS + order_columns),
            )
        ).alias("newest")
        self.table.upsert(
            candidates_df.groupBy(*KEY_COLUMNS)
            .agg(latest_score)
            .select(*KEY_COLUMNS, "newest.*"),
            batch_id,
            replacing=stale_keys_df,
        )
