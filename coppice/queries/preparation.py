"""Read, join and reshape source rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, date_format

from coppice.errors import require
from coppice.functions.columns import feature_vector, finite, is_finite
from coppice.functions.echo import echo_json, to_json_safe
from coppice.operators.entities import (
    DUPLICATE_ENTITIES_WARNING,
    SOURCE_ROWS_COLUMN,
    encode_labels,
    deduplicate_entities,
)
from coppice.operators.joins import Relation
from coppice.operators.skew import spread
from coppice.operators.timeseries import forecast_next, pivot_series
from coppice.plans.query_text import parse_read_specs
from coppice.plans.reading import LOAD_ORDER, DeclaredColumn, ReadSpec
from coppice.protocol.composing import Source
from coppice.protocol.triage import bind_parameters
from coppice.queries.tables import SOURCE_TABLE, TABLE_ORDERS, TIER_LABELS, source_rows
from coppice.session import checkpoint, resolve_output_folder
from coppice.sources.catalog import FolderCatalog, read_table
from coppice.sources.load_table import generate_synthetic_rows
from coppice.sources.schemas import FEATURES

JOINED_SOURCE = Source(
    [SOURCE_TABLE, "accounts", "price_bands"],
    "entity_id",
    relations=[
        Relation("t0", "t1", "INNER", (("account_id", "account_id"),)),
        Relation("t1", "t2", "LEFT", (("region", "region"), ("segment", "segment"))),
    ],
)
HISTORY_MONTHS = ("202501", "202502", "202503", "202504", "202505")
TARGET_MONTH = "202506"

_log = logging.getLogger(__name__)


def _extract(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    params: dict[str, str],
    column_map: dict[str, str],
) -> DataFrame:
    """Run a request's query against the source table. Its output column names must match the ``column_map`` keys."""
    columns = [DeclaredColumn(*names) for names in column_map.items()]
    base_spec = ReadSpec.of_tables(Source([SOURCE_TABLE], "entity_id").scope())
    (read_spec,) = parse_read_specs(
        sql, base_spec, columns, bind_parameters(spark, sql, params)
    )
    return read_spec.rows(FolderCatalog(spark, data_dir, TABLE_ORDERS), column_map)


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export a tier training set: filter, rename, deduplicate to each entity's first row, then encode labels.

    Valid rows are written to ``training_set``. Entities with a null or unknown label are written to ``quarantine``
    without the label, or fail the job if ``strict`` is set. The result includes both valid and invalid rows;
    ``problem`` is null for valid ones.
    """
    column_map = {"entity_id": "t0__entity_id"} | {
        f"t0__{name}": f"t0__{name}" for name in ("f1", "f2", "f10", "f11", "tier")
    }
    sql = """
        SELECT entity_id, f1 AS t0__f1, f2 AS t0__f2, f10 AS t0__f10, f11 AS t0__f11, tier AS t0__tier
        FROM feature_rows WHERE stat_month >= {month:String} AND tariff != {tariff:String} AND f9 < {cap:Float64}
    """
    df = _extract(
        spark,
        data_dir,
        sql,
        {"month": "202502", "tariff": "legacy", "cap": "10000"},
        column_map,
    )
    deduped_df = deduplicate_entities(df, "entity_id", LOAD_ORDER).select(*column_map)
    encoded_df = checkpoint(
        encode_labels(
            deduped_df,
            "t0__tier",
            {label: code for code, label in enumerate(TIER_LABELS)},
        )
    )
    invalid_df = encoded_df.filter(col("problem").isNotNull()).select(
        "entity_id", "problem"
    )
    require(
        not strict or invalid_df.isEmpty(),
        "target: some labels are null or unknown",
        "DATA_QUERY_FAILED",
    )
    folder = resolve_output_folder(spark, output_dir)
    (folder / "training_set").save(
        encoded_df.filter(col("problem").isNull()).drop("problem")
    )
    (folder / "quarantine").save(invalid_df)
    return encoded_df


def filter_limit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 rows, in load order, that match six filters.

    Filter values are passed as strings and bound to named, typed query parameters.
    """
    sql = """
        SELECT row_id, entity_id, f2 AS t0__f2, f3 AS t0__f3 FROM feature_rows
        WHERE stat_month = {month:String} AND tariff != {tariff:String} AND f1 > {floor:Float64}
            AND f9 <= {cap:Float64} AND f18 >= {least:Int32} AND fraud < {codes:UInt8}
        LIMIT 500
    """
    params = {
        "month": "202503",
        "tariff": "legacy",
        "floor": "-2.5",
        "cap": "500",
        "least": "1",
        "codes": "2",
    }
    column_map = {
        "row_id": "t0__row_id",
        "entity_id": "t0__entity_id",
        "t0__f2": "t0__f2",
        "t0__f3": "t0__f3",
    }
    return _extract(spark, data_dir, sql, params, column_map).select(*column_map)


def join_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join source rows to accounts, then left join price bands to add the unit price."""
    column_map = {"row_id": "t0__row_id", "entity_id": "t0__entity_id"}
    column_map |= {
        name: name for name in ("t0__f1", "t1__region", "t1__seats", "t2__unit_price")
    }
    read_spec = ReadSpec.of_tables(JOINED_SOURCE.scope())
    return read_spec.rows(
        FolderCatalog(spark, data_dir, TABLE_ORDERS), column_map
    ).select(*column_map)


def pivot_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each account's monthly data and call totals for January to May, with June data usage as ``target``."""
    amount, metric = col("amount"), col("metric")
    readings = read_table(spark, data_dir, "meter_readings").filter(
        is_finite(amount) & (amount >= 0)
    )
    month = date_format("read_at", "yyyyMM").alias("month")
    readings = readings.filter(metric.isin("data", "calls")).select(
        "reading_id", "account_id", metric, month, amount
    )
    pivot_columns = {
        f"{name}_{month}": (name, month)
        for name in ("data", "calls")
        for month in HISTORY_MONTHS
    }
    pivot_columns["target"] = ("data", TARGET_MONTH)
    filters = {
        column: (metric == name) & (col("month") == month)
        for column, (name, month) in pivot_columns.items()
    }
    return pivot_series(
        read_table(spark, data_dir, "accounts"),
        readings.distinct(),
        "account_id",
        "amount",
        filters,
    )


def forecast_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's June data usage from its January-May history, alongside the May and June actuals."""
    history_columns = [f"data_{month}" for month in HISTORY_MONTHS]
    pivoted_df = checkpoint(
        pivot_timeseries(spark, data_dir).select(
            "account_id", *history_columns, "target"
        )
    )
    return forecast_next(pivoted_df, history_columns).selectExpr(
        "account_id",
        f"{history_columns[-1]} AS last_total",
        "target AS actual_total",
        "forecast",
    )


def entity_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each entity's first loaded row, with all columns, to ``entities`` and warn if duplicates were found."""
    deduped_df = deduplicate_entities(
        source_rows(spark, data_dir), "entity_id", "row_id"
    )
    saved_df = (resolve_output_folder(spark, output_dir) / "entities").save(deduped_df)
    if not saved_df.filter(col(SOURCE_ROWS_COLUMN) > 1).isEmpty():
        _log.warning(DUPLICATE_ENTITIES_WARNING)
    return saved_df.select(
        "entity_id",
        "row_id",
        "account_id",
        "stat_month",
        "f10",
        "churn",
        SOURCE_ROWS_COLUMN,
    )


def echo_values_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise a decimal, date, timestamp, float and string from each row to strict JSON without precision loss."""
    df = spread(source_rows(spark, data_dir))
    text_aliases = {
        "balance": "balance_text",
        "joined_on": "joined_text",
        "observed_at": "observed_text",
    }
    return df.select(
        "row_id",
        *(
            to_json_safe(df.schema[name]).alias(alias)
            for name, alias in text_aliases.items()
        ),
        finite(col("f12")).alias("f12_value"),
        echo_json(df.schema[name] for name in (*text_aliases, "f12", "tariff")).alias(
            "echo_json"
        ),
    )


def build_load_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a synthetic ``load_table`` with the source's row and feature counts, and verify the write is complete."""
    row_count = source_rows(spark, data_dir).count()
    saved_df = (resolve_output_folder(spark, output_dir) / "load_table").save(
        generate_synthetic_rows(spark, row_count, len(FEATURES))
    )
    counts = saved_df.agg(count("*"), count_distinct("entity_id")).first()
    require(
        tuple(counts) == (row_count, row_count),
        "the load table wasn't written whole",
        "RESULT_WRITE_FAILED",
    )
    label_columns = ["binary_label", "class_label", "value_label"]
    return saved_df.select(
        "entity_id",
        feature_vector(FEATURES).alias("features"),
        *label_columns,
        "stat_month",
    )
