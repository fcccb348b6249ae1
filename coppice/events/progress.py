"""Track the progress of running jobs: metrics per boosting round and row counts summed from worker batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    bround,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from coppice.events.lifecycle import is_event_type
from coppice.events.public_log import accumulate_by_run
from coppice.functions.json_values import Json
from coppice.operators.ordered import SLICE_COLUMN, CumulativeAggregate
from coppice.session import checkpoint, ship_package

REPORT_INTERVAL_ROWS = 5_000
MAX_OPEN_RUN_PERCENT = 99.9
EVENTS_PER_SLICE = 100_000


def metric_fields(payload: Json) -> dict[str, Column]:
    """Extract the boosting round and metrics array from a METRICS event."""

    def parse_metric(metric: Json) -> Column:
        return struct(
            lower(metric["metric_name"].string).alias("metric_name"),
            metric["train"].number.alias("train_value"),
            metric["eval"].number.alias("eval_value"),
        )

    fields = {
        "round_no": payload["current_round"].integer,
        "metrics": payload["metrics"].each(parse_metric),
    }
    return {
        name: when(is_event_type("METRICS"), value) for name, value in fields.items()
    }


def get_latest_round_metrics(live_events: DataFrame) -> DataFrame:
    """Return the latest reported values for each run, boosting round and metric."""
    entries = live_events.filter(col("round_no").isNotNull()).select(
        "*", posexplode("metrics").alias("entry_no", "entry")
    )
    grouped = entries.filter(col("entry.metric_name").isNotNull()).groupBy(
        "op_id", "round_no", "entry.metric_name"
    )
    latest_entry = max_by("entry", struct("event_id", "entry_no")).alias("last")
    return grouped.agg(latest_entry).select("op_id", "round_no", "last.*")


def counter_fields(payload: Json) -> dict[str, Column]:
    """Extract BATCH row counts and STARTED row totals. ``reported_rows`` is a placeholder for resumed runs."""
    row_count = payload["rows"].integer
    return {
        "batch_rows": when(is_event_type("BATCH") & (row_count > 0), row_count),
        "total_rows": when(is_event_type("STARTED"), payload["total_rows"].integer),
        "reported_rows": lit(None).cast("bigint"),
    }


def open_run_percent(processed: Column, total: Column) -> Column:
    """Return an open run's percent complete, rounded half-even to one decimal and capped below 100."""
    percent = processed.cast("decimal(19,0)") * 100 / greatest(total, lit(1))
    return least(bround(percent, 1).cast("double"), lit(MAX_OPEN_RUN_PERCENT))


def build_progress_payload(processed: int, total: int) -> dict:
    """Build the payload of a PROGRESS event emitted before any result rows are appended."""
    percent = min(round(100 * processed / total, 1), MAX_OPEN_RUN_PERCENT)
    return {
        "processed_rows": processed,
        "result_rows": 0,
        "total_rows": total,
        "percent": percent,
    }


def _iter_report_positions(
    running_sums: np.ndarray, last_reported: int, interval: int
) -> Iterator[int]:
    while (position := running_sums.searchsorted(last_reported + interval)) < len(
        running_sums
    ):
        yield position
        last_reported = running_sums[position]


def _compute_slice_outcomes(
    running_sums: np.ndarray, interval: int
) -> list[tuple[int, int]]:
    """Return (first, last) running sums for each possible first report in a slice and the resulting last report.

    When consecutive first reports lead to the same last report, only the highest is kept.
    """
    last_positions = running_sums.searchsorted(running_sums + interval)
    last_positions = np.where(
        last_positions < len(running_sums), last_positions, np.arange(len(running_sums))
    )
    while not np.array_equal(
        last_positions, next_positions := last_positions[last_positions]
    ):
        last_positions = next_positions
    last_positions = last_positions[
        : running_sums.searchsorted(running_sums[0] + interval) + 1
    ]
    first_positions = np.flatnonzero(
        np.append(last_positions[1:] != last_positions[:-1], True)
    )
    return list(
        zip(
            running_sums[first_positions].tolist(),
            running_sums[last_positions[first_positions]].tolist(),
        )
    )


def _slice_running_sums(live_events: DataFrame, interval: int) -> DataFrame:
    """Split each run's running sums into bounded slices, collecting the candidate report points in ``steps``."""
    counters = ["batch_rows", "total_rows", "reported_rows"]
    aggregates = {
        "processed_rows": CumulativeAggregate("sum", col("batch_rows")),
        "events": CumulativeAggregate("sum", lit(1).cast("bigint")),
        "total_rows": CumulativeAggregate("last", col("total_rows")),
        "reported_rows": CumulativeAggregate("last", col("reported_rows")),
    }
    cumulative = accumulate_by_run(
        live_events.select("op_id", "event_id", *counters).dropna(
            how="all", subset=counters
        ),
        aggregates,
    )
    candidates = cumulative.filter(
        col("batch_rows").isNotNull() & (col("processed_rows") >= interval)
    )
    sliced = candidates.withColumn(
        SLICE_COLUMN, col(SLICE_COLUMN) + expr(f"events DIV {EVENTS_PER_SLICE}")
    )
    return sliced.groupBy("op_id", SLICE_COLUMN).agg(
        sort_array(
            collect_list(struct("event_id", "processed_rows", "total_rows"))
        ).alias("steps"),
        coalesce(F.max("reported_rows"), lit(0)).alias("resumed_at"),
    )


def _propagate_last_reported(slices: DataFrame, interval: int) -> DataFrame:
    """Fold over each run's slice ``outcomes`` in order to find the last ``reported`` sum before each slice."""

    def append_last_reported(acc: Column, outcomes: Column) -> Column:
        last_reported = element_at(acc, -1)
        matched_outcome = get(
            F.filter(
                outcomes, lambda outcome: outcome["first"] - last_reported >= interval
            ),
            0,
        )
        return array_append(acc, coalesce(matched_outcome["last"], last_reported))

    run_outcomes = slices.groupBy("op_id").agg(
        sort_array(collect_list(struct(SLICE_COLUMN, "outcomes"))).alias("chain"),
        F.max("resumed_at").alias("start"),
    )
    reported_sums = aggregate(
        "chain.outcomes", array("start").cast("array<bigint>"), append_last_reported
    ).alias("reported")
    return run_outcomes.select(
        "op_id",
        inline(
            arrays_zip(col("chain")[SLICE_COLUMN].alias(SLICE_COLUMN), reported_sums)
        ),
    )


def build_progress_reports(
    live_events: DataFrame, interval: int = REPORT_INTERVAL_ROWS
) -> DataFrame:
    """Emit a report at each BATCH event where a run has processed at least ``interval`` rows since its last report.

    Each report depends on the previous one. To avoid scanning a long run in a single task, each slice precomputes its
    last report for every possible first report. Folding over this small set of outcomes gives the last report before
    each slice, so the slices can then compute their reports in parallel.
    """
    ship_package(live_events.sparkSession)

    @arrow_udf("array<struct<first:bigint,last:bigint>>")
    def compute_outcomes(slices: pa.Array) -> pa.Array:
        outcome_type = pa.struct({"first": pa.int64(), "last": pa.int64()})
        return pa.array(
            [
                _compute_slice_outcomes(sums.values.to_numpy(), interval)
                for sums in slices
            ],
            pa.list_(outcome_type),
        )

    @arrow_udf("array<bigint>")
    def find_report_positions(slices: pa.Array, reported_sums: pa.Array) -> pa.Array:
        slice_inputs = zip(slices, reported_sums.to_pylist())
        positions = [
            list(
                _iter_report_positions(sums.values.to_numpy(), last_reported, interval)
            )
            for sums, last_reported in slice_inputs
        ]
        return pa.array(positions, pa.list_(pa.int64()))

    sums_column = "steps.processed_rows"
    slices = checkpoint(
        _slice_running_sums(live_events, interval).withColumn(
            "outcomes", compute_outcomes(sums_column)
        )
    )
    with_last_reported = slices.join(
        _propagate_last_reported(slices, interval), ["op_id", SLICE_COLUMN]
    )
    with_positions = with_last_reported.withColumn(
        "positions", find_report_positions(sums_column, "reported")
    )
    reports = with_positions.select(
        "op_id", inline(transform("positions", lambda position: col("steps")[position]))
    )
    reports = reports.fillna(0, ["total_rows"])
    return reports.withColumn(
        "row_percent", open_run_percent(col("processed_rows"), col("total_rows"))
    )
