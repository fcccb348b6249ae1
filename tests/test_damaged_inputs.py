"""Fuzz tests for jobs that read untrusted JSON or nested manifests, using randomly corrupted inputs.

All corruption here is synthetic.
"""

import contextlib
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coppice.errors import JobError
from coppice.events.lifecycle import TRAINING
from coppice.plans.scoring_spec import ScoringSpec
from coppice.plans.training_spec import TrainingSpec
from coppice.protocol.triage import Request, validate_entries
from coppice.queries import artifacts, events
from coppice.sources.catalog import read_table
from tests.helpers import read_rows

EDGE_CASE_JSON_VALUES = [
    None,
    True,
    False,
    0,
    1,
    -1,
    1.0,
    2.5,
    100,
    2**63,
    "",
    " ",
    "1",
    "t0",
    "../",
    "AUTO",
    [],
    [1],
    {},
    {"a": 1},
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "onnx",
    "UBJ",
    "model_weights",
    "a//b.onnx",
    "c:.ubj",
    "./x.UBJ",
    "leave",
    "007",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -0.0, 1.0, 1e300]


def walk_nested_keys(value):
    """Recursively yield a (container, key) pair for every dict entry and list element."""
    for key in (
        value.keys()
        if isinstance(value, dict)
        else range(len(value)) if isinstance(value, list) else ()
    ):
        yield value, key
        yield from walk_nested_keys(value[key])


def corrupt_json(text, rng):
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return text
    if isinstance(document, dict) and document:
        section = rng.choice(list(document))
        container, key = rng.choice(
            [(document, section), *walk_nested_keys(document[section])]
        )
        container[key] = rng.choice(EDGE_CASE_JSON_VALUES)
    return json.dumps(document)


def corrupt_bundle(row, rng):
    container, key = rng.choice(
        [(row, "artifacts"), *walk_nested_keys(row["artifacts"])]
    )
    value = container[key]
    replacements_by_type = {
        str: EDGE_CASE_TEXTS,
        int: [None, -1],
        bool: [None, not value],
    }
    container[key] = rng.choice(
        [None, [], value * 2]
        if isinstance(value, list)
        else replacements_by_type.get(type(value), [None])
    )
    return row | {"storage_properties": corrupt_json(row["storage_properties"], rng)}


def corrupt_result(row, rng):
    column = rng.choice(
        [
            "entity_id",
            "pred_label",
            "pred_probability",
            "pred_value",
            "pred_probabilities",
            "pred_extra",
        ]
    )
    if column in ("pred_probabilities", "pred_extra"):
        return row | {
            column: rng.choice(
                [corrupt_json(row[column], rng)] * 3 + ["[1,0,0,0]", '[1,0,0,"0"]']
            )
        }
    if column in ("pred_probability", "pred_value"):
        perturbed = (
            [row[column] + delta for delta in (9e-6, -1.1e-5, 9e-5, -1.1e-4)]
            if row[column] is not None
            else []
        )
        return row | {column: rng.choice(EDGE_CASE_NUMBERS + perturbed * 3)}
    return row | {column: rng.choice(EDGE_CASE_TEXTS[column == "entity_id" :])}


@pytest.fixture(scope="module")
def damaged_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = random.Random(17)

    def replicate_rows(table, num_copies):
        return enumerate(
            row for _ in range(num_copies) for row in read_rows(data_dir, table)
        )

    def corrupt_event(row):
        event_rng = random.Random(row["event_id"])
        return (
            row | {"payload": corrupt_json(row["payload"], event_rng)}
            if event_rng.random() < 0.4
            else row
        )

    tables = {
        "task_requests": [
            row | {"entry_id": index, "payload": corrupt_json(row["payload"], rng)}
            for index, row in replicate_rows("task_requests", 10)
        ],
        "bundles": [
            corrupt_bundle(row, rng) | {"bundle_id": str(index)}
            for index, row in replicate_rows("bundles", 10)
        ],
        "predictions": [
            corrupt_result(row, rng) for _, row in replicate_rows("predictions", 3)
        ],
        "run_events": [corrupt_event(row) for row in read_rows(data_dir, "run_events")],
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(f"{data_dir}/{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    for name in (
        "runs",
        "feature_rows",
        "model_versions",
        "model_nodes",
        "stored_files",
    ):
        (output_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    return str(output_dir)


def test_validated_requests_build_spec_or_raise_job_error(spark, damaged_dir):
    for row in (
        validate_entries(read_table(spark, damaged_dir, "task_requests"))
        .filter("code IS NULL")
        .collect()
    ):
        with contextlib.suppress(JobError):
            (TrainingSpec if row.op_type == TRAINING else ScoringSpec).from_request(
                Request.from_triage(row)
            )
