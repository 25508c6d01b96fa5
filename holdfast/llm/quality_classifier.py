"""A document quality classifier trained only on trusted documents and the unlabelled corpus."""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from holdfast.llm.per_text import map_text
from holdfast.llm.pu_learning import estimate_prior, fit_non_negative
from holdfast.models.batches import sigmoid
from holdfast.sources.scratch import materialize

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "|",
    "#*$%&<>=+^~_\\{}[]",
    "\n",
)
_IN_CLASS = np.array(
    [[chr(code) in members for members in _BYTE_CLASSES] for code in range(256)]
)
_LEXICAL_DIVERSITY_WORDS = 100
NUM_FEATURES = len(_BYTE_CLASSES) + 5
# Each feature uses a piecewise linear basis on these knots, so its effect can be non-monotonic.
_KNOTS = np.linspace(0, 1, 6)
_DESIGN_WIDTH = NUM_FEATURES * (len(_KNOTS) - 1) + 1


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights for `text_features` and the prior of the high-quality class."""

    weights: tuple[float, ...]
    prior: float


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    ridge: float = 0.5,
) -> QualityModel:
    """Fit a model using all `docs` as unlabelled examples and those in `trusted_ids` as positives.

    The class `prior` is estimated if not provided. Null ids are never trusted, and duplicate
    documents are counted separately. With no trusted documents, the model scores everything 0.5.
    """
    features = map_text("text", lambda: text_features, "array<float>")
    split_id = pmod(xxhash64("text"), lit(2))
    features_df = docs.select(
        "doc_id", features.alias("features"), split_id.alias("half")
    )
    trusted = trusted_ids.select("doc_id").distinct().withColumn("listed", lit(True))
    joined = features_df.join(materialize(trusted), "doc_id", "left")
    examples = materialize(
        joined.selectExpr("features", "half", "listed IS NOT NULL AS trusted")
    )
    if examples.filter("trusted").isEmpty():
        return QualityModel((0.0,) * _DESIGN_WIDTH, 0.5)
    if prior is None:
        prior = estimate_prior(examples, _build_design_matrix, _DESIGN_WIDTH, ridge)
    weights = fit_non_negative(
        examples, _build_design_matrix, _DESIGN_WIDTH, ridge, prior
    )
    return QualityModel(tuple(weights.tolist()), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that the full, untruncated text is high quality.

    Null text is scored as empty, identical texts get identical scores, and empty input gives empty
    output. Other columns pass through unchanged, including nulls, but an existing `score` column
    is replaced.
    """
    weights = np.array(model.weights)

    def score_text(text: str) -> float:
        return float(
            sigmoid(_build_design_matrix(text_features(text)[None])[0] @ weights)
        )

    return docs.withColumn("score", map_text("text", lambda: score_text, "double"))


def text_features(text: str) -> np.ndarray:
    """Extract character class, length and repetition features, each scaled to [0, 1].

    Character class ratios are square-root transformed to spread out small values.
    """
    data = text.encode()
    words = data.split()
    if not words:
        return np.zeros(NUM_FEATURES, np.float32)
    lines = [line for line in data.split(b"\n") if line.strip()]
    chunk_starts = range(0, len(words), _LEXICAL_DIVERSITY_WORDS)
    n_distinct = sum(
        len(set(words[i : i + _LEXICAL_DIVERSITY_WORDS])) for i in chunk_starts
    )
    class_ratios = (
        np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        @ _IN_CLASS
        / len(data)
    )
    return np.array(
        [
            *np.sqrt(class_ratios),
            min(math.log10(len(words)) / 4, 1),
            min(len(data) / len(words) / 20, 1),
            1 - n_distinct / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            1 - len(set(lines)) / len(lines),
        ],
        np.float32,
    )


def _build_design_matrix(features: np.ndarray) -> np.ndarray:
    basis = np.clip((features[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    return np.column_stack([basis.reshape(len(features), -1), np.ones(len(features))])
