"""Python functions of one text, run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_text(
    column: str, prepare: Callable[[], Callable[[str], object]], returns: str
) -> Column:
    """Apply a function to every text of a column, null being empty and broken UTF-8 replaced.

    `prepare` builds the function once in each task. Only one text at a time is a Python object.
    """
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for texts in batches:
            yield pa.array([function(text.as_py() or "") for text in texts], arrow_kind)

    return arrow_udf(apply, kind)(make_valid_utf8(column))
