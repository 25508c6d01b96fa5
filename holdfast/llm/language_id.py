"""Identify a text's language by finding the language dictionary that compresses it best."""

from __future__ import annotations

import string
from collections import defaultdict

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from holdfast.llm.documents import with_struct_fields
from holdfast.llm.per_text import map_text
from holdfast.sources.tables import collect_bounded

UNDETERMINED = "und"
MIN_MARGIN = 0.01
MAX_LANGUAGES = 256
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"
# Compress in blocks; otherwise matches within a long text would outweigh the language dictionary.
_BLOCK_BYTES = 4096
_EXCERPT_CHARS = 512
_OVERSAMPLING = 2
_COMPRESSION_LEVEL = 5
_IGNORED_BYTES = (string.punctuation + string.digits).encode()
_TO_SPACES = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))


def fit_dictionaries(
    docs: DataFrame, sample_documents: int = 800, dictionary_bytes: int = 2**18
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each value of `lang`, from excerpts of its documents.

    Excerpts come from at most `sample_documents` distinct texts per language, sampled by hash. Rows
    with a null `lang` or no letters are ignored. Raises an error for more than 256 languages, since
    prediction compresses every text once per language.
    """
    labelled = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text", shiftrightunsigned(xxhash64("text"), 1).alias("draw"))
    text_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    languages = collect_bounded(text_counts, MAX_LANGUAGES, "languages")
    if not languages:
        return {}
    count_by_lang = create_map(
        *(lit(row[field]) for row in languages for field in ("lang", "texts"))
    )
    is_sampled = (
        col("draw") / 2.0**63 * count_by_lang[col("lang")]
        < _OVERSAMPLING * sample_documents
    )
    start = col("draw") % greatest(length("text") - _EXCERPT_CHARS + 1, lit(1)) + 1
    sample = (
        labelled.filter(is_sampled)
        .select(
            "lang", "draw", substring("text", start, _EXCERPT_CHARS).alias("excerpt")
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= sample_documents)
    )
    excerpts = defaultdict(list)
    for row in sorted(sample.collect()):
        excerpts[row["lang"]].append(_normalise_text(row["excerpt"]))
    return {
        lang: b"".join(parts)[:dictionary_bytes] for lang, parts in excerpts.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns based on each document's full text.

    `lang_pred` is the language whose dictionary compresses the text best, with ties broken by name.
    `score`, from 0 to 1, is the fraction of bytes saved relative to the runner-up, or to using no
    dictionary if there is only one language. Scores below `min_margin` are `rejected`. If the text
    is null or has no letters, or there are no dictionaries, the row is rejected as `und` with score
    0. Long texts are compressed in blocks, duplicate rows get the same result, and empty input
    gives empty output. Existing columns with these names are overwritten; all others pass through.
    """
    return with_struct_fields(docs, _predict_language(docs, dictionaries, min_margin))


def drop_unidentified(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that `identify_language` rejects, leaving the rest unchanged."""
    return docs.filter(~_predict_language(docs, dictionaries, min_margin)["rejected"])


def _predict_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float
) -> Column:
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dictionaries)
    return map_text(
        "text",
        lambda: Classifier(broadcast_dicts.value, min_margin).predict,
        _PREDICTION_SCHEMA,
    )


class Classifier:
    """Language classifier with one dictionary-based compressor per language."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self.min_margin = min_margin
        self.compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self.unprimed = _build_compressor(b"")

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return (language, score, rejected) for a text."""
        if not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        data = _normalise_text(text)
        sizes = [
            (_compressed_size(compressor, data), lang)
            for lang, compressor in self.compressors.items()
        ]
        (best_size, lang), *others = sorted(sizes)
        margin = max(
            1
            - best_size
            / (others[0][0] if others else _compressed_size(self.unprimed, data)),
            0.0,
        )
        return lang, margin, margin < self.min_margin


def _normalise_text(text: str) -> bytes:
    return f" {text.lower()} ".encode().translate(_TO_SPACES, _IGNORED_BYTES)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    blocks = (
        data[offset : offset + _BLOCK_BYTES]
        for offset in range(0, len(data), _BLOCK_BYTES)
    )
    return sum(len(compressor.compress(block)) for block in blocks)
