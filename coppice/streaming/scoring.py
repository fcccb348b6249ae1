"""Score source rows as they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from coppice.functions.columns import entity_key_string, named
from coppice.models.model import Model
from coppice.models.results import RunOptions, due_rows
from coppice.operators.selection import require_columns
from coppice.sources.location import Location


def append_scores(
    stream_df: DataFrame,
    row_key: str,
    entity: str,
    model: Model,
    options: RunOptions,
    table: Location,
    state: Location,
) -> DataStreamWriter:
    """Append each row's prediction. The file sink's commit log guarantees exactly-once output across restarts.

    The schema is validated against the model's inputs before the stream starts.
    """
    require_columns(stream_df, [row_key, entity, *model.input_names])
    scored_df = due_rows(stream_df.withColumns(options.columns()), [model])
    prediction_columns = [
        "pred_label",
        "pred_probability",
        "probabilities",
        "pred_value",
    ]
    scores = scored_df.select(
        named(row_key),
        entity_key_string(named(entity)).alias("entity_id"),
        *prediction_columns
    )
    return scores.writeStream.format("parquet").options(
        path=table.path, checkpointLocation=(state / "progress").path
    )
