"""Applying a NumPy function to a large number of small groups."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 1000


def _runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at key boundaries, yielding ``(key, chunk)`` pairs."""
    for batch in batches:
        columns = [np.asarray(batch[key]) for key in keys]
        key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        for start, end in pairwise([0, *(np.flatnonzero(key_changed) + 1), len(batch)]):
            yield tuple(column[start] for column in columns), batch[start:end]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    result_schema: str,
) -> DataFrame:
    """Apply ``function`` to each group and prefix its output rows with the group's ``keys``.

    Keys must be non-null. Each group is streamed to the function in chunks, so it need not fit in
    memory. Unlike with ``applyInArrow``, groups share Arrow batches, saving 1-2 ms per group.
    """
    schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (*key, *result)
            for key, chunks in groupby(_runs(batches, keys), itemgetter(0))
            for result in function(map(itemgetter(1), chunks))
        )
        for batch_rows in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )
