"""File-based tables with idempotent writes, so retrying a job or micro-batch doesn't duplicate rows.

Each write atomically commits one ``batch=<name>`` partition. A batch whose partition already exists is skipped.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from coppice.functions.columns import quote_identifier, null_safe_join_condition
from coppice.sources.location import Location, to_strict_json

BATCH = "batch"
_IS_DELETED = "is_deleted"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _cast_to_field(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``, preventing schema drift in all-null columns."""
    return df.selectExpr(
        *(_cast_to_field(quote_identifier(field.name), field) for field in schema)
    )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(*(_cast_to_field("NULL", field) for field in schema))
        .limit(0)
    )


class AppendTable:
    """An append-only table that any Spark reader can load by path."""

    def __init__(
        self, location: Location, schema: StructType | str, file_format: str = "parquet"
    ):
        self.location = location
        self.schema = _to_struct_type(schema)
        self._format = file_format

    def folder(self, batch_id: int | str) -> Location:
        return self.location / f"{BATCH}={batch_id}"

    def batches(self, prefix: str = "") -> list[str]:
        return [
            name.removeprefix(f"{BATCH}=")
            for name in self.location.names(f"{BATCH}={prefix}*")
        ]

    def append(
        self,
        df: DataFrame,
        batch_id: int | str,
        before_commit: Callable[[], None] = lambda: None,
    ) -> DataFrame:
        """Append ``df`` unless ``batch_id`` already exists, and return the stored rows for that batch.

        ``before_commit`` runs after the rows are staged. If it raises, nothing is committed.
        """

        def write(staging: Location) -> None:
            conform_to_schema(df, self.schema).write.save(staging.path, self._format)
            before_commit()

        self.folder(batch_id).publish(write)
        return self.read([batch_id])

    def append_record(self, record: dict, batch_id: str, name: str = "record") -> bool:
        """Add a record to a JSON table's batch as ``<name>.json`` without a Spark job. Return False if it exists."""
        return self.append_records([record], batch_id, name)

    def append_records(
        self, records: Iterable[dict], batch_id: str, name: str = "records"
    ) -> bool:
        """Like ``append_record``, but write a small number of records to one file."""
        json_lines = "".join(f"{to_strict_json(record)}\n" for record in records)
        return (self.folder(batch_id) / f"{name}.json").create(json_lines.encode())

    def read_batches(self, batch_ids: Sequence[int | str]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType(list(self.schema)).add(BATCH, "string")
        if not batch_ids:
            return _create_empty_df(self.location.spark, schema)
        reader = self.location.spark.read.schema(schema).option(
            "basePath", self.location.path
        )
        return reader.load(
            [self.folder(batch_id).path for batch_id in batch_ids], self._format
        )

    def read(self, batch_ids: Sequence[int | str] | None = None) -> DataFrame:
        """Read the given batches, or all currently committed batches by default."""
        if batch_ids is None and self.location.exists():
            return self.location.spark.read.load(
                self.location.path, self._format, self.schema
            ).drop(BATCH)
        return self.read_batches(batch_ids or []).drop(BATCH)


class UpsertTable:
    """A merge-on-read table with one row per key, stored as numbered batches of changes.

    Batch IDs are consecutive from 0. Every ``snapshot_every``-th batch is a full snapshot, which limits how many
    batches a read merges. Batches before a snapshot are no longer needed once a batch after it is committed.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        key: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.schema = _to_struct_type(schema)
        self.key = list(key)
        self._snapshot_every = snapshot_every
        self._changes = AppendTable(
            location, StructType(list(self.schema)).add(_IS_DELETED, "boolean")
        )

    def next_batch(self) -> int:
        """Return the next batch ID, for non-streaming writers."""
        return max(map(int, self._changes.batches()), default=-1) + 1

    def _current_batches(self, before_batch_id: int | None) -> list[int]:
        """Return the batch IDs from the latest snapshot onward. Lists the table only if ``before_batch_id`` is None."""
        last_id = (
            self.next_batch() if before_batch_id is None else before_batch_id
        ) - 1
        return (
            list(range(last_id - last_id % self._snapshot_every, last_id + 1))
            if last_id >= 0
            else []
        )

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._changes.schema.names if name not in self.key
        ]
        latest_values = max_by(struct(*value_columns), col(BATCH).cast("bigint")).alias(
            "newest"
        )
        return (
            changes_df.groupBy(*self.key)
            .agg(latest_values)
            .select(*self.key, "newest.*")
            .filter(~col(_IS_DELETED))
        )

    def read(
        self, before_batch_id: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table or its state before a batch, optionally filtered to the keys in ``within``."""
        batch_ids = self._current_batches(before_batch_id)
        changes_df = self._changes.read_batches(batch_ids)
        if within is not None:
            changes_df = changes_df.join(within, within.columns, "left_semi")
        return (self._merge(changes_df) if len(batch_ids) > 1 else changes_df).select(
            *self.schema.names
        )

    def upsert(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete any other existing rows that match ``replacing``."""
        self._write(
            df,
            (
                None
                if replacing is None
                else self._without(self.read(batch_id, replacing), df)
            ),
            batch_id,
        )

    def mirror(self, df: DataFrame, batch_id: int) -> None:
        """Sync the table to match ``df``, writing only the differences."""
        existing_df = self.read(batch_id)
        df = conform_to_schema(df, self.schema)
        self._write(df.subtract(existing_df), self._without(existing_df, df), batch_id)

    def keys_changed_by(self, batch_id: int) -> DataFrame:
        """Return the keys inserted, updated or deleted in a batch written by ``mirror``."""
        if batch_id % self._snapshot_every or not batch_id:
            return self._changes.read([batch_id]).select(*self.key)
        old_df = self.read(batch_id)
        new_df = self.read(batch_id + 1)
        return (
            old_df.subtract(new_df)
            .union(new_df.subtract(old_df))
            .select(*self.key)
            .distinct()
        )

    def _without(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return old_df.alias("old").join(
            new_df.alias("new"),
            null_safe_join_condition("old", "new", self.key),
            "left_anti",
        )

    def _write(
        self, upserts_df: DataFrame, deletes_df: DataFrame | None, batch_id: int
    ) -> None:
        changes_df = conform_to_schema(upserts_df, self.schema).withColumn(
            _IS_DELETED, lit(False)
        )
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.withColumn(_IS_DELETED, lit(True))
            )
        previous_batch_ids = self._current_batches(batch_id)
        if previous_batch_ids and batch_id % self._snapshot_every == 0:
            current_batch_df = changes_df.withColumn(BATCH, lit(str(batch_id)))
            changes_df = self._merge(
                self._changes.read_batches(previous_batch_ids).unionByName(
                    current_batch_df
                )
            )
        self._changes.append(changes_df, batch_id)
