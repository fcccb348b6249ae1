"""Checkpoint a boosting run so that a new run can resume it and produce the same model."""

from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
import pyarrow.parquet as pq

from coppice.errors import require
from coppice.models.binning import Bins
from coppice.models.booster import BoostingState, RoundMetrics
from coppice.models.trees import Ensemble
from coppice.sources.location import Location


def write_trees(ensemble: Ensemble, file: Location) -> None:
    buffer = pa.BufferOutputStream()
    pq.write_table(ensemble.to_table(), buffer)
    file.create(buffer.getvalue().to_pybytes())


def read_trees(file: Location, base_margins: list[float]) -> Ensemble:
    return Ensemble.from_table(
        pq.read_table(pa.BufferReader(file.read_bytes())), base_margins
    )


def save_checkpoint(
    folder: Location, feature_names: Sequence[str], bins: Bins, progress: BoostingState
) -> None:
    """Write a new checkpoint with the current trees, metric history, feature names and bins."""

    def write_checkpoint(staging_dir: Location) -> None:
        write_trees(progress.ensemble, staging_dir / "trees.parquet")
        state = {
            "feature_names": list(feature_names),
            "base_margins": progress.ensemble.base_margins,
            "cuts": bins.cuts,
            "history": [asdict(metrics) for metrics in progress.history],
        }
        (staging_dir / "state.json").create_json(state)

    (folder / f"after-{len(progress.history):06d}").publish(write_checkpoint)


def load_checkpoint(
    folder: Location, feature_names: Sequence[str]
) -> tuple[Bins, BoostingState] | None:
    """The newest checkpoint in ``folder``, if any. One that was made for other features is refused."""
    if not (checkpoints := folder.names()):
        return None
    state = (folder / checkpoints[-1] / "state.json").read_json()
    require(
        state["feature_names"] == list(feature_names),
        "the checkpoint has other features",
        "TRAINING_FAILED",
    )
    ensemble = read_trees(
        folder / checkpoints[-1] / "trees.parquet", state["base_margins"]
    )
    return Bins.from_cuts(state["cuts"]), BoostingState(
        ensemble, tuple(RoundMetrics(**entry) for entry in state["history"])
    )
