"""Job settings, their defaults, and loading of overrides from a TOML file."""

from __future__ import annotations

import math
import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from pathlib import Path

from holdfast.errors import HoldfastError, MissingInput
from holdfast.schema import DEFAULT_FEATURE_ROLES, Roles

# Classifiers to train, in tie-breaking order.
MODEL_TYPES = ("logistic_regression", "random_forest", "boosted_trees")
# Maximum values accepted by Spark ML.
_UPPER_BOUNDS = {"max_depth": 30, "learning_rate": 1, "subsample": 1}


def _require_in_range(section: object, section_name: str) -> None:
    for key, value in vars(section).items():
        if value <= 0:
            raise HoldfastError(f"{section_name}.{key} must be above 0")
        if value > _UPPER_BOUNDS.get(key, value):
            raise HoldfastError(
                f"{section_name}.{key} must be at most {_UPPER_BOUNDS[key]}"
            )


@dataclass(frozen=True)
class DataSettings:
    """Settings for splitting, encoding and balancing the export."""

    test_share: float = 0.2
    seed: int = 42
    neighbours: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise HoldfastError("data.test_share must lie between 0 and 1")
        if self.neighbours < 1:
            raise HoldfastError("data.neighbours must be at least 1")


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    `c` is the inverse L2 regularization strength: it scales the summed log loss relative to half
    the sum of squared weights.
    """

    c: float = 0.1
    max_iterations: int = 1000

    def __post_init__(self) -> None:
        _require_in_range(self, "logistic_regression")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and training parallelism.

    Training sets larger than `max_rows` are randomly downsampled to about that size. Trees are
    trained in `groves` sub-forests, each using `partitions` tasks. All three settings affect random
    sampling, whereas `groves_at_once` only trades memory for parallelism.

    Above `branch_rows` examples, sub-forests are not used: each node with at most that many
    examples is grown to full depth by a single task. This setting also affects random sampling.
    """

    trees: int = 200
    max_depth: int = 15
    min_split_rows: int = 3
    max_rows: int = 2_000_000
    partitions: int = 4
    groves: int = 4
    groves_at_once: int = 2
    branch_rows: int = 200_000

    def __post_init__(self) -> None:
        _require_in_range(self, "random_forest")

    def tasks(self, num_rows: int) -> int:
        """Return the task count per sub-forest.

        The count stays low regardless of `num_rows` because each task shuffles every node's counts.
        """
        return self.partitions


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree hyperparameters and training parallelism.

    Training sets larger than `max_rows` are randomly downsampled to about that size. Training uses
    one task per `rows_per_task` examples, and at least `partitions` tasks. All three settings
    affect random sampling.

    Above `unpacked_rows` examples, the data is packed into binary blocks with one task per core,
    unless the trees are very deep or the encoding is very wide. This also affects random sampling.
    """

    trees: int = 300
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.9
    max_rows: int = 2_000_000
    partitions: int = 4
    rows_per_task: int = 175_000
    unpacked_rows: int = 700_000

    def __post_init__(self) -> None:
        _require_in_range(self, "boosted_trees")

    def tasks(self, num_rows: int) -> int:
        """Return the task count for training on `num_rows` examples.

        Boosting rounds are sequential, so only additional tasks increase parallelism.
        """
        return max(self.partitions, math.ceil(num_rows / self.rows_per_task))


@dataclass(frozen=True)
class GateSettings:
    """Minimum metrics a model must reach to be registered and promoted."""

    min_auc: float = 0.78
    min_f1: float = 0.58
    min_recall: float = 0.55


@dataclass(frozen=True)
class DriftSettings:
    """Thresholds for feature-level and dataset-level drift.

    With `adaptive`, the drift metric is chosen per feature from the data, and small reference
    datasets use significance tests instead of distances.
    """

    distance_limit: float = 0.1
    p_value_limit: float = 0.05
    psi_limit: float = 0.10
    dataset_share: float = 0.5
    adaptive: bool = False


@dataclass(frozen=True)
class ServingSettings:
    """The model to serve and the maximum number of records per request."""

    model_name: str = "churn-prediction-model"
    stage: str = "Production"
    max_batch_records: int = 500


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size and trigger interval.

    With an interval of 0, the stream processes all available data and then stops.
    """

    max_files_per_batch: int = 1000
    interval_seconds: int = 0


@dataclass(frozen=True)
class Settings:
    """All settings. Each attribute is one section of the settings file."""

    data: DataSettings = DataSettings()
    features: Roles = DEFAULT_FEATURE_ROLES
    logistic_regression: LogisticSettings = LogisticSettings()
    random_forest: ForestSettings = ForestSettings()
    boosted_trees: BoostingSettings = BoostingSettings()
    gate: GateSettings = GateSettings()
    drift: DriftSettings = DriftSettings()
    serving: ServingSettings = ServingSettings()
    streams: StreamSettings = StreamSettings()

    def __post_init__(self) -> None:
        invalid_features = set(self.features.numeric) - set(
            DEFAULT_FEATURE_ROLES.numeric
        )
        invalid_features |= set(self.features.categorical) - set(
            DEFAULT_FEATURE_ROLES.categorical
        )
        if invalid_features:
            raise HoldfastError(
                f"features has no place for {', '.join(sorted(invalid_features))}"
            )


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Merge a TOML file into the default settings, raising on unknown keys or wrong types."""
    if not Path(path).is_file():
        raise MissingInput(f"there is no settings file at {path}")
    try:
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except tomllib.TOMLDecodeError as error:
        raise HoldfastError(f"{path} is not valid TOML: {error}") from error
    return _apply_overrides(DEFAULTS, overrides, "settings")


def _apply_overrides(default, override, key_path: str):
    if is_dataclass(default) and isinstance(override, dict):
        unknown_keys = sorted(set(override) - {field.name for field in fields(default)})
        if unknown_keys:
            raise HoldfastError(f"{key_path} has no key {', '.join(unknown_keys)}")
        values = {
            key: _apply_overrides(getattr(default, key), value, f"{key_path}.{key}")
            for key, value in override.items()
        }
        return replace(default, **values)
    expected_type = type(default)
    if type(override) is expected_type or (type(override), expected_type) in (
        (int, float),
        (list, tuple),
    ):
        return expected_type(override)
    raise HoldfastError(f"{key_path} must be of type {expected_type.__name__}")
