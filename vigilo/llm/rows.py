"""Passing whole rows through a Python test without moving or changing them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(docs: DataFrame, test: Callable[[pa.RecordBatch], list[bool]]) -> DataFrame:
    """The rows of ``docs`` for which ``test`` says true, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(test(batch), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
