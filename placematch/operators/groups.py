"""Apply sequential algorithms to many groups of rows. The caller must bound the group size."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placematch.operators.ranking import Order
from placematch.session import repartition_for_compute

_BATCH_ROWS = 10_000


def map_groups(
    rows: DataFrame,
    group: str,
    order: Order,
    process: Callable[[Iterator], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``process`` to each group and return the tuples it yields as a DataFrame.

    ``process`` receives the group's rows as named tuples, sorted by ``order``. Unlike
    ``applyInArrow``, this sends many small groups to Python in one batch.
    """
    column_names = rows.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", column_names)
        input_rows = (
            row
            for batch in batches
            for row in map(row_type, *batch.to_pydict().values())
        )
        results = (
            row
            for _, group_rows in groupby(input_rows, attrgetter(group))
            for row in process(group_rows)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    sorted_rows = repartition_for_compute(rows, group).sortWithinPartitions(
        group, *order
    )
    return sorted_rows.mapInArrow(process_partition, schema)
