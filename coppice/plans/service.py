"""Runtime environment for jobs: the source catalog, published models and the output workspace."""

import re
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame

from coppice.errors import require
from coppice.events.lifecycle import RUN_KEY, TERMINAL_TYPES, is_event_type
from coppice.models.registry import REGISTRY_STORAGE, Registry
from coppice.plans.settings import ModelLimits, StorageLocation
from coppice.sources import schemas
from coppice.sources.catalog import Catalog
from coppice.sources.location import Location
from coppice.sources.sinks import AppendTable

# Event table batch prefixes for the terminal and non-terminal events, respectively, of runs executed together.
SHARED_ENDINGS = "shared."
SHARED_REPORTS = "reports."


def safe_folder_name(*parts: str) -> str:
    """Build a readable, filesystem-safe and collision-resistant name from arbitrary request strings."""
    slug = re.sub("[^A-Za-z0-9]+", "-", parts[-1])[:64].strip("-")
    return f"{slug}-{sha256(ascii(parts).encode()).hexdigest()[:16]}".lstrip("-")


@dataclass(frozen=True)
class Service:
    """All output is written under ``workspace``, except models whose bucket is mapped elsewhere by ``buckets``.

    A scoring request is served from ``registry`` if and only if its storage is within ``registry_storage``.
    Its bucket may also be an absolute path, as in a manifest, within this service's storage or one of ``model_roots``.
    """

    catalog: Catalog
    workspace: Location
    registry: Registry | None = None
    registry_storage: StorageLocation = StorageLocation(*REGISTRY_STORAGE)
    buckets: Mapping[str, str] = field(default_factory=dict)
    model_roots: Sequence[str] = ()
    limits: ModelLimits = ModelLimits()

    @property
    def events(self) -> AppendTable:
        """The raw events of all runs, as JSON lines."""
        return AppendTable(self.workspace / "events", schemas.RUN_EVENTS_SCHEMA, "json")

    @property
    def receipts(self) -> AppendTable:
        schema = "result_id string, op_id string, digest string, target string, result_rows bigint"
        return AppendTable(self.workspace / "receipts", schema, "json")

    @property
    def cancel_markers(self) -> AppendTable:
        return AppendTable(
            self.workspace / "cancel_markers",
            "op_type string, op_id string, cancel_ms bigint",
            "json",
        )

    def cancel(self, op_type: str, op_id: str) -> None:
        """Set a run's cancel marker. The run stops at its next check, whether it has started or not."""
        marker = {
            "op_type": op_type,
            "op_id": op_id,
            "cancel_ms": time.time_ns() // 1_000_000,
        }
        self.cancel_markers.append_record(marker, safe_folder_name(op_type, op_id))

    def unended(self, runs_df: DataFrame) -> DataFrame:
        """Return the runs that have no terminal event in this service's event table."""
        terminal_events_df = self.events.read().filter(is_event_type(*TERMINAL_TYPES))
        return runs_df.join(terminal_events_df, list(RUN_KEY), "left_anti").select(
            *runs_df.columns
        )

    def report(self, events: DataFrame) -> None:
        """Append non-terminal events for multiple runs in one batch."""
        self.events.append(events, f"{SHARED_REPORTS}{uuid.uuid4().hex}")

    def end_runs(self, events: DataFrame) -> None:
        """Append terminal events for multiple runs in one batch."""
        self.events.append(events, f"{SHARED_ENDINGS}{uuid.uuid4().hex}")

    def results(self, table_name: str) -> AppendTable:
        require(
            re.fullmatch(r"[A-Za-z]\w*", table_name),
            "output.table_name: must be an identifier",
        )
        return AppendTable(
            self.workspace / "results" / table_name, schemas.RESULTS_SCHEMA
        )

    def run_folder(self, op_type: str, op_id: str) -> Location:
        return self.workspace / "runs" / safe_folder_name(op_type, op_id)

    def model_folder(self, bucket: str, prefix: str) -> Location:
        """Return the folder to write a model to. A request names a bucket, but only the service controls its path."""
        if bucket in self.buckets:
            return Location(self.workspace.spark, self.buckets[bucket]) / prefix.rstrip(
                "/"
            )
        return (
            self.workspace / "storage" / safe_folder_name(bucket) / prefix.rstrip("/")
        )

    def published_folder(self, storage: StorageLocation) -> Location:
        """Return the folder to read a model from. Resolve the bucket by name, then as a path under an allowed root."""
        model_dir = self.model_folder(storage.bucket, storage.prefix)
        spark = self.workspace.spark
        if model_dir.exists() or re.search(
            r"^//|(^|/)\.\.(/|$)|[*?\[\]{}\\]", storage.bucket
        ):
            return model_dir
        roots = (
            (self.workspace / "storage").path,
            *self.buckets.values(),
            *self.model_roots,
        )
        is_allowed = f"{storage.bucket}/".startswith(
            tuple(f"{Location(spark, r).address.rstrip('/')}/" for r in roots)
        )
        return (
            Location(spark, storage.bucket) / storage.prefix.rstrip("/")
            if is_allowed
            else model_dir
        )

    def is_in_registry(self, storage: StorageLocation) -> bool:
        root = self.registry_storage
        return (
            self.registry is not None
            and storage.bucket == root.bucket
            and storage.prefix.startswith(root.prefix)
        )
