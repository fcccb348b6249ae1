"""Resolve the table names in requests to DataFrames."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coppice.errors import require
from coppice.functions.columns import quote_identifier
from coppice.sources.location import Location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream, processing any backlog in size-limited micro-batches."""
    # A file stream source must be a folder or a glob; the braces form a glob that also matches a single file.
    pattern = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(pattern)
    )


@dataclass(frozen=True)
class TableOrder:
    """A table's ordering columns, which cannot be specified in a request.

    ``load_order`` determines each entity's first row and which rows a limit keeps; ``event_time`` is the sort key for
    time-ordered splits.
    """

    load_order: str | None = None
    event_time: str | None = None


class Catalog(ABC):
    """The tables that requests may read. Connections and credentials are configured on the session, not in requests."""

    def __init__(
        self, spark: SparkSession, orders: Mapping[str, TableOrder] | None = None
    ):
        self.spark = spark
        self._orders = dict(orders or {})

    @abstractmethod
    def _find(self, database: str, name: str) -> DataFrame | None:
        """Return the table, or None if it doesn't exist."""

    def table(self, database: str, name: str) -> DataFrame:
        require(
            re.fullmatch(r"\w+", database) and re.fullmatch(r"\w+", name),
            "tables: names must be identifiers",
        )
        df = self._find(database, name)
        require(
            df is not None,
            "tables: a declared table doesn't exist",
            "DATA_SOURCE_UNREACHABLE",
        )
        return df

    def order(self, name: str) -> TableOrder:
        return self._orders.get(name, TableOrder())

    def forward_results(self, database: str, name: str, results_df: DataFrame) -> None:
        """Write the complete results of one or more runs to the named table, if it exists in this catalog."""


class FolderCatalog(Catalog):
    """A single database with tables at ``<folder>/<name>.<format>``, in a self-describing format such as ORC."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        orders: Mapping[str, TableOrder] | None = None,
        file_format: str = "parquet",
    ):
        super().__init__(spark, orders)
        self._folder = Location(spark, folder)
        self._format = file_format

    def _find(self, database: str, name: str) -> DataFrame | None:
        location = self._folder / f"{name}.{self._format}"
        return (
            self.spark.read.load(location.path, self._format)
            if location.exists()
            else None
        )


class SessionCatalog(Catalog):
    """Tables in the session's current catalog: a metastore, or a database registered as a JDBC catalog."""

    def _find(self, database: str, name: str) -> DataFrame | None:
        qualified_name = f"{quote_identifier(database)}.{quote_identifier(name)}"
        return (
            self.spark.table(qualified_name)
            if self.spark.catalog.tableExists(qualified_name)
            else None
        )

    def forward_results(self, database: str, name: str, results_df: DataFrame) -> None:
        """Append results to the named table if it exists, skipping runs that it already contains."""
        if (target_df := self._find(database, name)) is not None:
            run_ids_df = results_df.select("execution_id").distinct()
            # The ID range filter is pushed down to the scan, and the semi join limits the shuffle to these runs.
            min_id, max_id = run_ids_df.agg(
                F.min("execution_id"), F.max("execution_id")
            ).first()
            in_range_df = target_df.filter(
                col("execution_id").between(lit(min_id), lit(max_id))
            )
            existing_ids_df = (
                in_range_df.join(run_ids_df, "execution_id", "left_semi")
                .select("execution_id")
                .distinct()
            )
            new_df = (
                results_df
                if existing_ids_df.isEmpty()
                else results_df.join(existing_ids_df, "execution_id", "left_anti")
            )
            new_df.select(*target_df.columns).write.insertInto(
                f"{quote_identifier(database)}.{quote_identifier(name)}"
            )
