"""Pivot long-format time series into one wide row per entity, and forecast the next period from those rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
    year,
)

from coppice.errors import require
from coppice.functions.columns import named

TIME, SERIES = "reading_time", "series_name"
MAX_CELLS = 65_536
_RIDGE_PENALTY = 1e-4
_DAYS_PER_UNIT = {"DAY": 1, "WEEK": 7}

# The aggregate function for a cell's readings, and the fill value for cells with no readings.
_AGGREGATIONS = {
    "SUM": (F.sum, 0.0),
    "COUNT": (count, 0.0),
    "ANY": (lambda value: signum(count(value)), 0.0),
    "AVG": (avg, None),
    "MIN": (F.min, None),
    "MAX": (F.max, None),
}


@dataclass(frozen=True)
class PivotLayout:
    """The pivot columns (cells) of a time window: one per combination of value, series (if any) and period.

    Periods are numbered from the window's start, so a layout can be reused for any window. Each period is
    ``period_length`` days, weeks or calendar months long.
    """

    values: tuple[str, ...]
    series: tuple[str, ...]
    granularity: str
    periods: int
    aggregation: str = "SUM"
    period_length: int = 1

    def __post_init__(self):
        is_supported = (
            self.granularity in (*_DAYS_PER_UNIT, "MONTH")
            and self.aggregation in _AGGREGATIONS
        )
        require(is_supported, "timeseries_pivot: unknown granularity or aggregation")
        require(
            all(isinstance(name, str) for name in self.series),
            "timeseries_pivot.series_values: must be text",
        )
        num_cells = len(self.values) * max(len(self.series), 1) * self.periods
        require(
            0 < num_cells <= MAX_CELLS and self.period_length > 0,
            f"timeseries_pivot: needs 1 to {MAX_CELLS} cells",
        )
        require(
            len({name.lower() for name in self.cells}) == num_cells,
            "timeseries_pivot: two cells have one name",
        )

    @classmethod
    def from_json(cls, data: Mapping) -> "PivotLayout":
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in data.items()
            }
        )

    @property
    def cells(self) -> dict[str, tuple[str, str | None, int]]:
        """A mapping from each output column name to its value column, series and one-based period."""
        cells = product(self.values, self.series or [None], range(1, self.periods + 1))
        return {
            "_".join(str(part) for part in cell if part is not None): cell
            for cell in cells
        }

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self.cells)

    def end(self, start: date) -> date:
        """Return the window's exclusive end date."""
        units = self.periods * self.period_length
        if self.granularity in _DAYS_PER_UNIT:
            return start + timedelta(units * _DAYS_PER_UNIT[self.granularity])
        require(
            start.day == 1, "timeseries_pivot.start: must be the first day of a month"
        )
        years, month = divmod(start.month - 1 + units, 12)
        return date(start.year + years, month + 1, 1)

    def period_of(self, time: Column, start: date) -> Column:
        if self.granularity in _DAYS_PER_UNIT:
            units = datediff(time, lit(start)) / _DAYS_PER_UNIT[self.granularity]
        else:
            units = 12 * (year(time) - start.year) + F.month(time) - start.month
        return 1 + floor(units / self.period_length)


def pivot_window(
    entities_df: DataFrame,
    readings_df: DataFrame,
    key: str,
    layout: PivotLayout,
    start: date,
) -> DataFrame:
    """Pivot the window beginning at ``start`` into the layout's columns, one row per distinct key of ``entities_df``.

    ``readings_df`` needs the key, ``reading_time``, the layout's value columns and, if it has series, ``series_name``.
    """
    agg_fn, fill_value = _AGGREGATIONS[layout.aggregation]
    time = col(TIME)
    window_df = readings_df.filter((time >= start) & (time < layout.end(start)))
    window_df = window_df.withColumn(TIME, layout.period_of(time, start))

    def aggregate_cell(value_col: str, series: str | None, period: int) -> Column:
        in_cell = (
            (time == period)
            if series is None
            else (time == period) & (col(SERIES) == series)
        )
        return agg_fn(when(in_cell, named(value_col).cast("double"))).cast("double")

    pivoted_df = window_df.groupBy(key).agg(
        *(aggregate_cell(*cell).alias(name) for name, cell in layout.cells.items())
    )
    wide_df = entities_df.select(key).distinct().join(pivoted_df, key, "left")
    return wide_df.withColumns(
        {name: coalesce(named(name), lit(fill_value)) for name in layout.names}
    )


def pivot_series(
    entities_df: DataFrame,
    series_df: DataFrame,
    key: str,
    value_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per distinct key of ``entities_df`` with the sum of ``value_col`` per condition, or 0 if empty."""
    sums_df = series_df.groupBy(key).agg(
        *(
            F.sum(when(condition, named(value_col))).alias(name)
            for name, condition in conditions.items()
        )
    )
    wide_df = entities_df.select(key).distinct().join(sums_df, key, "left")
    return wide_df.withColumns(
        {name: coalesce(named(name), lit(0.0)) for name in conditions}
    )


def _history_features(period_cols: Sequence[str]) -> Column:
    """Build a feature array from the ``log1p`` of the last, mean and maximum period totals."""
    totals = [named(period_col) for period_col in period_cols]
    mean = reduce(Column.__add__, totals) / len(totals)
    return array(log1p(totals[-1]), log1p(mean), log1p(greatest(*totals)))


def forecast_next(wide_df: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Add ``forecast``, the next period's predicted total, from the consecutive, non-negative totals in ``period_cols``.

    A single log-scale linear model is fitted across all entities, on every period with at least three preceding periods.
    """
    require(
        len(period_cols) >= 4,
        "timeseries_pivot: a forecast needs at least four periods",
    )
    if wide_df.isEmpty():
        return wide_df.withColumn("forecast", lit(0.0))
    examples = (
        struct(
            _history_features(period_cols[:target_index]).alias("history"),
            log1p(named(period_cols[target_index])).alias("label"),
        )
        for target_index in range(3, len(period_cols))
    )
    training_df = wide_df.select(inline(array(*examples))).select(
        array_to_vector("history").alias("features"), "label"
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training_df)
    terms = (
        _history_features(period_cols)[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return wide_df.withColumn(
        "forecast", greatest(expm1(sum(terms, lit(model.intercept))), lit(0.0))
    )
