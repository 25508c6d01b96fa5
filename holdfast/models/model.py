"""Fitted model representation and persistence.

All model types share one structure: an intercept, weighted terms and decision trees over the raw
features. A model therefore includes its own encoding, is stored as plain tables that any tool can
read, and uses the same scorer regardless of how it was trained.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingInput, MissingModel, SizeLimitExceeded
from holdfast.functions.literals import literal
from holdfast.models.encoding import MAX_TERMS, TERMS_SCHEMA, Term, terms_table
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.tables import (
    collect_bounded,
    create_local_df,
    collect_single_row,
    save,
    table_path,
)

# A model is sent to every executor. 200 full trees of depth 15 have 13 million nodes.
MAX_NODES = 16_000_000
TREES_SCHEMA = (
    "tree_id bigint, tree_no int, nodes array<struct<feature: string, category: string, "
    "threshold: double, low: int, high: int, leaf: double>>"
)


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted model whose margin is the sum of its intercept, weighted terms and tree outputs.

    Traversal starts at a tree's first node and moves to the node at index `low` if x is below the
    threshold, otherwise to `high`. The 'logit' link converts the margin to a probability; with the
    'identity' link used by random forests, the margin is already a probability.
    """

    model_type: str
    intercept: float
    terms: tuple[Term, ...] = ()
    trees: DataFrame | None = None
    link: str = "logit"

    @property
    def is_linear(self) -> bool:
        """Whether the log-odds consist of only the intercept and the linear terms."""
        return self.trees is None and self.link == "logit"

    @cached_property
    def node_count(self) -> int:
        """The total number of nodes across all trees."""
        if self.trees is None:
            return 0
        return (
            collect_single_row(
                self.trees.selectExpr("sum(array_size(nodes)) AS nodes")
            )["nodes"]
            or 0
        )

    def fetch_trees(self) -> pa.Table:
        """Collect the trees ordered by training round, raising if they exceed `MAX_NODES`."""
        if self.node_count > MAX_NODES:
            raise SizeLimitExceeded(f"the model has more than {MAX_NODES:,} tree nodes")
        return self.trees.toArrow().sort_by(
            [("tree_no", "ascending"), ("tree_id", "ascending")]
        )

    def fill_numbers(self, df: DataFrame) -> DataFrame:
        """Impute null numeric features with their training means, as is done during training."""
        impute_exprs = {
            term.feature: f"coalesce({term.feature}, {literal(term.center)}) AS {term.feature}"
            for term in self.terms
            if term.is_numeric
        }
        return df.selectExpr(*(impute_exprs.get(name, name) for name in df.columns))


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a new folder under `path`. Readers get the previous save until it is done."""
    last_save_no = max(
        (
            int(save_path.rpartition("-")[2])
            for save_path in _list_save_paths(spark, path)
        ),
        default=0,
    )
    model_dir = f"{path}/save-{last_save_no + 1:06d}"
    trees_df = (
        create_local_df(spark, [], TREES_SCHEMA) if model.trees is None else model.trees
    )
    run_concurrently(
        spark,
        lambda: save(terms_table(spark, model.terms), model_dir, "model_terms"),
        lambda: save(trees_df, model_dir, "model_trees"),
    )
    metadata = {
        "model_type": model.model_type,
        "intercept": model.intercept,
        "link": model.link,
    }
    files.write_json(spark, f"{model_dir}/model.json", metadata)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest complete save under `path`, or the model stored directly in `path`."""
    for model_dir in reversed([path, *_list_save_paths(spark, path)]):
        with suppress(MissingInput):
            metadata = files.read_json(spark, f"{model_dir}/model.json")
            return read_models(spark, model_dir, {0: metadata})[0]
    raise MissingModel(f"there is no saved model at {path}")


def _list_save_paths(spark: SparkSession, path: str) -> list[str]:
    return files.matching(spark, f"{path}/save-*")


def read_models(
    spark: SparkSession, model_dir: str, metadata_by_version: dict[int, dict]
) -> dict[int, Model]:
    """Build a model for each `version_id` from its metadata and the terms and trees in `model_dir`.

    Tables without that column hold a single model, which is treated as version 0.
    """

    def read_table(name: str, schema: str) -> DataFrame:
        path = table_path(model_dir, name)
        if not files.exists(spark, path):
            raise MissingModel(f"there is no saved model at {path}")
        df = spark.read.schema(f"version_id bigint, {schema}").parquet(path)
        df = df.fillna({"version_id": 0})
        return df.filter(df.version_id.isin(*metadata_by_version))

    terms_df = read_table("model_terms", f"term_id bigint, {TERMS_SCHEMA}")
    trees_df = read_table("model_trees", TREES_SCHEMA)
    term_rows, versions_with_trees = run_concurrently(
        spark,
        lambda: collect_bounded(terms_df, MAX_TERMS, "model terms"),
        lambda: {
            row.version_id for row in trees_df.select("version_id").distinct().collect()
        },
    )
    terms_by_version = {version: [] for version in metadata_by_version}
    for row in sorted(term_rows, key=lambda row: row["term_id"]):
        terms_by_version[row["version_id"]].append(
            Term(*(row[name] for name in Term._fields))
        )
    trees_by_version = {
        version: trees_df.filter(trees_df.version_id == version).drop("version_id")
        for version in versions_with_trees
    }
    return {
        version: Model(
            terms=tuple(terms_by_version[version]),
            trees=trees_by_version.get(version),
            **metadata,
        )
        for version, metadata in metadata_by_version.items()
    }
