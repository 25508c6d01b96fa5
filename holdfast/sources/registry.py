"""The model registry, which tracks model versions, their stages and their storage locations.

Every change commits a full snapshot of the versions table, so promotions are atomic. A registry
can be seeded from a directory of exported tables (model_versions, model_terms, model_trees),
which it treats as read-only.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from holdfast.errors import MissingModel
from holdfast.models.model import Model, load_model, read_models
from holdfast.operators.versions import (
    SERVING_ORDER,
    IS_PROMOTION_CANDIDATE,
    promote_versions,
    stage_versions,
)
from holdfast.schema import to_ddl
from holdfast.sources import files
from holdfast.sources.commits import AppendTable
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import (
    collect_bounded,
    create_local_df,
    collect_single_row,
    table_path,
)

log = logging.getLogger(__name__)

# Jobs that collect versions to the driver fail above this limit.
MAX_VERSIONS = 100_000
VERSION_TYPES = {
    "version_id": "bigint",
    "model_name": "string",
    "version_no": "int",
    "stage": "string",
    "model_type": "string",
    "round_id": "bigint",
    "intercept": "double",
    "created_at": "timestamp_ntz",
    "description": "string",
    "location": "string",
    "replaced": "array<int>",
}
_LOAD_FAILURES = (MissingModel, PySparkException, Py4JJavaError)


def _error_summary(error: Exception) -> str:
    return str(error).partition("\n")[0]


@dataclass(frozen=True)
class ServedModel:
    """The model used to serve requests. A stored fallback model has no version."""

    model: Model
    model_name: str
    version_no: int | None = None
    stage: str = "Production"
    source: str = "local"

    @property
    def origin(self) -> dict:
        """The model's name, version, stage and source (`registry`, or `local` for a fallback)."""
        return {
            "model_name": self.model_name,
            "model_version": self.version_no,
            "model_stage": self.stage,
            "model_source": self.source,
        }


class Registry:
    """A model registry stored at `path`. Reads versions from `exported` until its first commit."""

    def __init__(
        self, spark: SparkSession, path: str, exported: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.fallback_path = f"{path}/fallback"
        self.versions_path = f"{path}/versions"
        self._exported = exported or path
        self._history = AppendTable(spark, self.versions_path)

    def versions(self) -> DataFrame:
        """Return the current snapshot of all versions."""
        if commits := self._history.numbers():
            snapshot_path = self._history.folder(commits[-1])
        else:
            snapshot_path = table_path(self._exported, "model_versions")
        if files.exists(self.spark, snapshot_path):
            return self.spark.read.schema(to_ddl(VERSION_TYPES)).parquet(snapshot_path)
        return create_local_df(self.spark, [], to_ddl(VERSION_TYPES))

    def matching(self, **filters) -> DataFrame:
        """Return the versions that match all `column=value` filters."""
        versions_df = self.versions()
        for column, value in filters.items():
            versions_df = versions_df.filter(col(column) == value)
        return versions_df

    def find(self, **filters) -> dict | None:
        """Return the highest version that matches the filters, or None."""
        return collect_single_row(
            self.matching(**filters).orderBy(desc("version_no")).limit(1)
        )

    def candidate(self, model_name: str) -> dict | None:
        """Return the highest version in Staging, or None."""
        return self.find(model_name=model_name, stage="Staging")

    def served(self, model_name: str) -> dict | None:
        """Return the highest version in Production, falling back to the most recently trained."""
        sort_cols = (expr(key).desc() for key in SERVING_ORDER)
        return collect_single_row(
            self.matching(model_name=model_name).orderBy(*sort_cols).limit(1)
        )

    def load(self, version: dict) -> Model:
        """Load the model for a version."""
        return self.load_all([version])[version["version_id"]]

    def load_all(self, versions: list[dict]) -> dict[int, Model]:
        """Load the models for several versions, keyed by `version_id`."""
        models, exported = {}, {}
        for version in versions:
            if version["location"]:
                models[version["version_id"]] = load_model(
                    self.spark, version["location"]
                )
            elif version["intercept"] is None:
                name = f"version {version['version_no']} of {version['model_name']}"
                raise MissingModel(f"{name} was registered without a saved model")
            else:
                metadata = {
                    "model_type": version["model_type"],
                    "intercept": version["intercept"],
                }
                exported[version["version_id"]] = metadata
        return models | (
            read_models(self.spark, self._exported, exported) if exported else {}
        )

    def load_candidate(self, model_name: str) -> tuple[dict, Model] | None:
        """Return the highest loadable version that is eligible for promotion, and its model."""
        return self._highest_loadable(
            self.matching(model_name=model_name).filter(IS_PROMOTION_CANDIDATE)
        )

    def load_served(self, model_name: str, stage: str = "Production") -> ServedModel:
        """Load the highest version in `stage`, or log a warning and use a local fallback.

        The fallback is the highest loadable version or, if there is none, the model that training
        saved at `fallback_path`.
        """

        def load_highest(versions_df: DataFrame, source: str) -> ServedModel:
            if not (loaded := self._highest_loadable(versions_df)):
                raise MissingModel("there is no such version")
            version, model = loaded
            return ServedModel(
                model, model_name, version["version_no"], version["stage"], source
            )

        def load_from_stage() -> ServedModel:
            stage_df = self.matching(model_name=model_name, stage=stage)
            return load_highest(
                stage_df.orderBy(desc("version_no")).limit(1), "registry"
            )

        def load_fallback() -> ServedModel:
            return ServedModel(load_model(self.spark, self.fallback_path), model_name)

        loaders = {
            f"the {stage} version": load_from_stage,
            "another version": lambda: load_highest(
                self.matching(model_name=model_name), "local"
            ),
            "the stored fallback": load_fallback,
        }
        for label, loader in loaders.items():
            try:
                return loader()
            except _LOAD_FAILURES as error:
                log.warning(
                    "%s of %s cannot be served: %s",
                    label,
                    model_name,
                    _error_summary(error),
                )
        raise MissingModel(
            f"{self._exported} has no usable model or fallback for {model_name}"
        )

    def _highest_loadable(self, versions_df: DataFrame) -> tuple[dict, Model] | None:
        """Return the highest loadable version and its model. If all fail, raise the last error."""
        versions = collect_bounded(
            versions_df.orderBy(desc("version_no")), MAX_VERSIONS, "versions"
        )
        for version in versions:
            try:
                return version, self.load(version)
            except _LOAD_FAILURES as error:
                if version is versions[-1]:
                    raise
                log.warning(
                    "version %s is passed over: %s",
                    version["version_no"],
                    _error_summary(error),
                )
        return None

    def stage(self, entries_df: DataFrame, model_name: str) -> DataFrame:
        """Register entries as the next versions in Staging. Return all versions, with `is_new`."""
        return self._history.commit(
            stage_versions(self.versions(), entries_df, model_name)
        )

    def promote(self, approved_df: DataFrame) -> DataFrame:
        """Promote versions with metrics to Production. Return all versions, with `old_stage`."""
        return self._history.commit(promote_versions(self.versions(), approved_df))


def create_scratch_registry(spark: SparkSession, exported: str) -> Registry:
    """Create a registry that is seeded from exported tables and writes to a scratch directory."""
    return Registry(spark, new_scratch_path(spark), exported)
