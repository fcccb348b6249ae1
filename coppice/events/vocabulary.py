"""The protocol's public phases and error codes, and how internal names map to them."""

from collections.abc import Mapping
from dataclasses import dataclass

UNKNOWN_CODE = "UNKNOWN"

# Internal codes that are all published as INVALID_PAYLOAD.
INVALID_PAYLOAD_CODES = (
    "INVALID_JSON",
    "INVALID_REQUEST",
    "INVALID_ENVELOPE",
    "INVALID_OPERATION_ID",
    "IDENTITY_MISMATCH",
    "OPERATION_CHANNEL_MISMATCH",
    "PAYLOAD_TOO_LARGE",
    "DRIVER_INPUT_TOO_LARGE",
    "UNSUPPORTED_EXECUTION_PROFILE",
)
# Public codes shared by training and scoring runs.
SHARED_CODES = (
    "INVALID_PAYLOAD",
    "UNSUPPORTED_PROTOCOL_VERSION",
    "DATA_SOURCE_UNREACHABLE",
)
# Failure codes with no specific cause; the public code is derived from the phase in which the job failed.
GENERIC_FAILURE_CODES = (
    "EXECUTION_FAILED",
    "JOB_FAILED",
    "JOB_STOPPED",
    "TERMINAL_EVENT_MISSING",
)


@dataclass(frozen=True)
class Vocabulary:
    """Public phases, event types and error codes for one run type. Unmapped phases are published unchanged."""

    first_phase: str
    last_phase: str
    phases: Mapping[str, str]
    event_types: Mapping[str, str]
    own_codes: tuple[str, ...]
    timeout_code: str
    code_by_phase: Mapping[str, str]
    other_failure: str

    @property
    def codes(self) -> dict[str, str]:
        """The mapping from internal to public error codes, for codes that don't depend on the phase."""
        passthrough_codes = {code: code for code in (*SHARED_CODES, *self.own_codes)}
        return (
            dict.fromkeys(INVALID_PAYLOAD_CODES, "INVALID_PAYLOAD")
            | passthrough_codes
            | {"EXECUTION_TIMEOUT": self.timeout_code}
        )


TRAINING_VOCABULARY = Vocabulary(
    first_phase="QUEUED",
    last_phase="COMPLETED",
    phases={
        "ADMISSION": "QUEUED",
        "ADMITTED": "QUEUED",
        "PREPARING": "LOADING_DATA",
        "EXECUTING": "TRAINING",
        "MATERIALIZING": "EVALUATING",
        "PUBLISHING": "EVALUATING",
    },
    event_types={"ACCEPTED": "PHASE", "PHASE": "PHASE", "METRICS": "METRICS"},
    own_codes=(
        "DATA_QUERY_FAILED",
        "EMPTY_DATASET",
        "FEATURE_ENGINEERING_FAILED",
        "TRAINING_FAILED",
        "TRAINING_OOM",
        "TRAINING_TIMEOUT",
        "EVALUATION_FAILED",
        "MODEL_EXPORT_FAILED",
        "ARTIFACT_UPLOAD_FAILED",
    ),
    timeout_code="TRAINING_TIMEOUT",
    code_by_phase={
        "LOADING_DATA": "DATA_QUERY_FAILED",
        "EVALUATING": "EVALUATION_FAILED",
        "EXPORTING": "MODEL_EXPORT_FAILED",
    },
    other_failure="TRAINING_FAILED",
)

SCORING_VOCABULARY = Vocabulary(
    first_phase="INIT",
    last_phase="CLEANUP",
    phases={
        "QUEUED": "INIT",
        "ADMISSION": "INIT",
        "ADMITTED": "INIT",
        "PREPARING": "INIT",
        "FAILED": "INIT",
        "EXECUTING": "PREDICT",
        "CANCELLED": "PREDICT",
        "MATERIALIZING": "WRITE_RESULT",
        "PUBLISHING": "CLEANUP",
        "COMPLETED": "CLEANUP",
    },
    event_types={"PHASE": "PROGRESS", "PROGRESS": "PROGRESS", "STARTED": "STARTED"},
    own_codes=(
        "MODEL_ARTIFACT_NOT_FOUND",
        "MODEL_ARTIFACT_CORRUPTED",
        "MODEL_LOAD_FAILED",
        "MODEL_FORMAT_UNSUPPORTED",
        "MODEL_SCHEMA_MISMATCH",
        "INPUT_QUERY_FAILED",
        "INPUT_COLUMN_MISSING",
        "EMPTY_INPUT",
        "PREDICTION_FAILED",
        "RESULT_WRITE_FAILED",
        "EXECUTION_TIMEOUT",
    ),
    timeout_code="EXECUTION_TIMEOUT",
    code_by_phase={
        "LOAD_MODEL": "MODEL_LOAD_FAILED",
        "READ_INPUT": "INPUT_QUERY_FAILED",
        "WRITE_RESULT": "RESULT_WRITE_FAILED",
    },
    other_failure="PREDICTION_FAILED",
)
