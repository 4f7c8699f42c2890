"""Dense row numbering over a global order, without moving all rows into one task.

A global ``row_number()`` over an unpartitioned window sends every row to a single
partition. Instead the rows are range-partitioned on the order, sorted inside each
partition and tagged with ``monotonically_increasing_id`` (partition index in the upper
bits, position in the lower bits). The tagged rows are checkpointed so the tags are
computed exactly once: without that, two reads of the same range exchange could sample
different bounds and number rows inconsistently. The row count of each partition is
then read back (one number per partition, as ``zipWithIndex`` does) and turned into
running offsets, and each row's number is its partition's offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.session import checkpoint

_TAG = "__rm_tag"
_PART = "__rm_part"


def number_rows(
    df: DataFrame,
    order: list[Column],
    id_col: str,
    start=1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows start, start+1, ... in ``order``.

    ``order`` must be a total order (add a unique tie-breaker) for the numbering to be
    reproducible. ``start`` may be an int or a Column holding a constant (for example a
    stored high-water mark plus one).
    """
    # Without an explicit count, adaptive execution sizes the range partitions from the
    # data (coalescing keeps neighbouring ranges together, so the order holds).
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    tagged = ranged.sortWithinPartitions(*order).withColumn(_TAG, F.monotonically_increasing_id())
    tagged = checkpoint(tagged)
    part = F.shiftright(F.col(_TAG), 33)
    sizes = dict(tagged.groupBy(part.alias(_PART)).count().collect())
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    start_col = start if isinstance(start, Column) else F.lit(start)
    offset = F.element_at(F.lit(offsets or [0]).cast("array<bigint>"), part.cast("int") + 1)
    position = F.col(_TAG) - F.shiftleft(part, 33)
    return tagged.withColumn(id_col, (offset + position + start_col).cast("int")).drop(_TAG)
