"""Model checkpoints. Each table row stores a network's weights and feature scaling parameters."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hearthcast.model.features import FEATURES, Scaling
from hearthcast.model.network import PARAMETER_SIZES, split_layers
from hearthcast.sources.schemas import SCHEMAS, SchemaError
from hearthcast.sources.tables import read_table, create_small_dataframe, write_table

CHECKPOINT_SCHEMA = SCHEMAS["model_checkpoints"]

_SCALING_COLUMNS = ["fills", "centers", "spreads"]
_WEIGHT_COLUMNS = ["w1", "b1", "w2", "b2", "w3", "b3"]
_SIZES = dict.fromkeys(_SCALING_COLUMNS, len(FEATURES))
_SIZES |= dict(zip(_WEIGHT_COLUMNS, PARAMETER_SIZES, strict=True))


@dataclass(frozen=True)
class Checkpoint:
    epoch: int
    scaling: Scaling
    weights: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> "Checkpoint":
        """Parse a row, validating that sizes match, values are finite and spreads are positive."""
        arrays = {
            column: np.array(row[column], dtype=float, ndmin=1) for column in _SIZES
        }
        for column, size in _SIZES.items():
            if len(arrays[column]) != size or not np.isfinite(arrays[column]).all():
                raise SchemaError(
                    f"checkpoint {row.epoch}: {column} must be {size} finite numbers"
                )
        if arrays["spreads"].min() <= 0:
            raise SchemaError(f"checkpoint {row.epoch}: spreads must be positive")
        scaling = Scaling(*(row[column] for column in _SCALING_COLUMNS))
        return cls(
            row.epoch, scaling, np.concatenate([arrays[c] for c in _WEIGHT_COLUMNS])
        )

    def to_row(self) -> tuple:
        params = [
            param.ravel().tolist()
            for layer in split_layers(self.weights)
            for param in layer
        ]
        scaling = [getattr(self.scaling, column) for column in _SCALING_COLUMNS]
        return (self.epoch, *scaling, *params[:-1], *params[-1])

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, [self.to_row()], CHECKPOINT_SCHEMA)


def latest_checkpoint(checkpoints: DataFrame) -> Checkpoint:
    row = checkpoints.orderBy(F.desc("epoch")).head()
    if row is None:
        raise ValueError("the table of checkpoints is empty")
    return Checkpoint.from_row(row)


def save_model(spark: SparkSession, checkpoint: Checkpoint, path: str) -> None:
    write_table(checkpoint.to_table(spark), path)


def load_model(spark: SparkSession, path: str) -> Checkpoint:
    """Load the latest checkpoint from the table at ``path``."""
    return latest_checkpoint(read_table(spark, path, CHECKPOINT_SCHEMA))
