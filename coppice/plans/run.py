"""Lifecycle of a single run: event reporting, cancellation, timeouts and exactly one terminal event."""

import json
import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql.functions import col

from coppice.errors import JobError, require
from coppice.events.lifecycle import CANCELLED, COMPLETED, FAILED, TRAINING
from coppice.events.vocabulary import SCORING_VOCABULARY, TRAINING_VOCABULARY
from coppice.events.writing import build_event_record
from coppice.plans.service import SHARED_ENDINGS, Service, safe_folder_name
from coppice.protocol.triage import Request

WATCH_INTERVAL_SECONDS = 5.0
CANCEL_MESSAGE = "stopped at its cancel marker"
TIMEOUT_MESSAGE = "the time limit was reached"
_ROW_COUNTS = ("processed_rows", "result_rows", "total_rows")

Result = TypeVar("Result")

# Maps each phase to the error code reported for an unexpected failure.
_FAILURE_CODES = {
    **TRAINING_VOCABULARY.code_by_phase,
    **SCORING_VOCABULARY.code_by_phase,
    "ADMITTED": "INVALID_PAYLOAD",
    "DATA_SPLITTING": "DATA_QUERY_FAILED",
    "FEATURE_ENGINEERING": "FEATURE_ENGINEERING_FAILED",
}

_log = logging.getLogger(__name__)


class _Cancelled(Exception):
    pass


@contextmanager
def periodically(action: Callable[[], None]) -> Iterator[None]:
    """Call ``action`` every few seconds on a background thread while the ``with`` block waits for Spark."""
    stop_event = threading.Event()

    def poll() -> None:
        while not stop_event.wait(WATCH_INTERVAL_SECONDS):
            action()

    thread = threading.Thread(target=poll, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def sanitize_error(error: Exception, code: str) -> JobError:
    """Convert an unexpected error to a publishable ``JobError``. Its message may contain data, so it is only logged."""
    _log.error("a run failed with %s", code, exc_info=error)
    return JobError(code, f"unexpected {type(error).__name__}")


@dataclass(frozen=True)
class TerminalEvent:
    """A run's terminal event."""

    event_type: str
    payload: dict

    def result(self) -> dict:
        """Return the payload of a completed run, or raise if the run failed or was cancelled."""
        code = self.payload.get("error_code", CANCELLED)
        message = self.payload.get("sanitized_message", "cancelled")
        require(self.event_type == COMPLETED, message, code)
        return self.payload


class Run:
    """One execution of a request. Its terminal event uses a fixed, write-once name, so restarts can't duplicate it."""

    def __init__(
        self, service: Service, request: Request, received_ms: int | None = None
    ):
        self.service = service
        self.request = request
        self.folder = service.run_folder(request.op_type, request.op_id)
        self._batch = safe_folder_name(request.op_type, request.op_id)
        self._events = service.events
        self._cancel_marker = service.cancel_markers.folder(self._batch)
        self._names = (
            TRAINING_VOCABULARY if request.op_type == TRAINING else SCORING_VOCABULARY
        )
        self._received = time.time() if received_ms is None else received_ms / 1000
        self._deadline = float("inf")
        self._phase, self._last_event_id = "ADMITTED", 0
        self.row_counts: dict[str, int] = {}

    def report(self, event_type: str, **payload) -> None:
        """Write an event. The latest reported row counts are also included in the terminal event."""
        self.row_counts |= {
            name: payload[name] for name in _ROW_COUNTS if name in payload
        }
        self._write(event_type, payload)

    def warn(self, message: str) -> None:
        self.report("LOG", level="warning", message=message)

    def enter(self, phase: str) -> None:
        """Start a phase, or raise if the run was cancelled or has timed out."""
        self.stop_if_due()
        self._phase = phase
        self.report("PHASE")

    def restart_clock(self) -> None:
        """Measure time limits from now, excluding the time the run spent queued."""
        self._received = time.time()

    def limit_time(self, seconds: int | None) -> None:
        """Set the deadline relative to when the request was received. An earlier deadline takes precedence."""
        self._deadline = min(self._deadline, self._received + (seconds or float("inf")))

    def stop_if_due(self) -> None:
        if reason := self._reason_to_stop():
            raise reason

    def earlier_ending(self) -> TerminalEvent | None:
        """Return the run's existing terminal event, if any. Reject a different request that reuses the run id."""
        if terminal_event := self._ending() or self._shared_ending():
            digest_matches = (
                terminal_event.payload.get("request_digest", self.request.digest)
                == self.request.digest
            )
            require(
                digest_matches, "the run id was already used by a different request"
            )
        return terminal_event

    def execute(self, job: Callable[["Run"], dict]) -> TerminalEvent:
        """Accept the request, run ``job``, and write a terminal event with its result, failure or cancellation."""
        if self.request.refusal:
            self._end(*self._failure(self.request.refusal))
            return self._ending()
        self.report("ACCEPTED")
        return self.complete(partial(job, self))

    def attempt(self, step: Callable[[], Result]) -> Result | None:
        """Run one step. If it fails, or the run is cancelled or times out meanwhile, end the run and return None."""
        try:
            with self._watched():
                result = step()
            self.stop_if_due()
            return result
        except Exception as error:
            self._end(*self._failure(self._reason_to_stop() or error))
            return None

    def complete(self, final_step: Callable[[], dict]) -> TerminalEvent:
        """Run the final step through ``attempt``, and complete the run with its result if there is one."""
        if (payload := self.attempt(final_step)) is not None:
            self._end(COMPLETED, payload)
        return self._ending()

    def _end(self, event_type: str, payload: dict) -> None:
        self._write(
            event_type,
            {**self.row_counts, **payload, "request_digest": self.request.digest},
            name="ending",
        )

    def _write(self, event_type: str, payload: dict, name: str | None = None) -> None:
        event_id = self._last_event_id = max(time.time_ns(), self._last_event_id + 1)
        event = build_event_record(
            event_id,
            self.request.op_type,
            self.request.op_id,
            event_type,
            self._phase,
            payload,
        )
        self._events.append_record(event, self._batch, name or str(event_id))

    def _ending(self) -> TerminalEvent | None:
        file = self._events.folder(self._batch) / "ending.json"
        event = file.read_json() if file.exists() else None
        return event and TerminalEvent(
            event["event_type"], json.loads(event["payload"])
        )

    def _shared_ending(self) -> TerminalEvent | None:
        batches = self._events.batches(SHARED_ENDINGS)
        matches_run = (col("op_id") == self.request.op_id) & (
            col("op_type") == self.request.op_type
        )
        event = batches and self._events.read(batches).filter(matches_run).first()
        return (
            TerminalEvent(event.event_type, json.loads(event.payload))
            if event
            else None
        )

    def _reason_to_stop(self) -> Exception | None:
        if self._cancel_marker.exists():
            return _Cancelled()
        return (
            JobError(self._names.timeout_code, TIMEOUT_MESSAGE)
            if time.time() >= self._deadline
            else None
        )

    def _failure(self, error: Exception) -> tuple[str, dict]:
        if isinstance(error, _Cancelled):
            return CANCELLED, {"message": CANCEL_MESSAGE}
        default_code = _FAILURE_CODES.get(self._phase, self._names.other_failure)
        if not isinstance(error, JobError):
            error = sanitize_error(error, default_code)
        return FAILED, {
            "error_code": self._names.codes.get(error.code, default_code),
            "sanitized_message": error.message,
        }

    @contextmanager
    def _watched(self) -> Iterator[None]:
        """Cancel this thread's Spark jobs if the run is cancelled or times out, as a single job may take hours."""
        spark_context = self.folder.spark.sparkContext

        def cancel_jobs_if_needed() -> None:
            if self._reason_to_stop():
                spark_context.cancelJobsWithTag(self._batch)

        spark_context.addJobTag(self._batch)
        try:
            with periodically(cancel_jobs_if_needed):
                yield
        finally:
            spark_context.removeJobTag(self._batch)
