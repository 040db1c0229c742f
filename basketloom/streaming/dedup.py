"""Skew-tolerant deduplication for streams with heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from basketloom.plans.tasks import map_batches


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    On a stream, ``distinct`` shuffles every row, so all duplicates of a hot key would go to a single
    task. To avoid this skew, each Arrow batch is deduplicated map-side first.
    """
    return map_batches(stream, _deduplicate_per_batch, stream.schema).distinct()


def _deduplicate_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
