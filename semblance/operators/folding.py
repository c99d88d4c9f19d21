"""Tree aggregation of one fixed-size array per partition, such as gradients or centroid sums."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semblance.workers import frees_memory

Summarize = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

# Maximum size of the partial results held by one task or collected to the driver.
GATHER_BYTES = 256 << 20


def fold_partitions(
    rows: DataFrame,
    num_partitions: int,
    summarize: Summarize,
    zero_value: np.ndarray,
    combine: np.ufunc = np.add,
    gather_bytes: int = GATHER_BYTES,
) -> np.ndarray:
    """Combine all arrays that ``summarize`` yields for the partitions of ``rows``, in partition order.

    ``num_partitions`` may be an estimate. ``zero_value`` defines the shape and dtype, and must be the
    identity for ``combine``. Adjacent partial results are merged on the executors until few enough
    remain to collect.
    """
    nodes = _fold(
        rows, num_partitions, summarize, zero_value, combine, gather_bytes, to_one=False
    ).toArrow()
    return reduce(
        combine, _unpack(nodes, zero_value.dtype), zero_value.ravel()
    ).reshape(zero_value.shape)


def sum_on_executors(
    rows: DataFrame, num_partitions: int, summarize: Summarize, template: np.ndarray
) -> DataFrame:
    """Sum like ``fold_partitions`` without collecting. Returns one row with the serialized sum in ``value``.

    ``num_partitions`` must be an upper bound on the partition count. The arrays must have the size
    and dtype of ``template``.
    """
    return _fold(
        rows, num_partitions, summarize, template, np.add, GATHER_BYTES, to_one=True
    ).select("value")


def _unpack(nodes: pa.Table, dtype: np.dtype) -> Iterator[np.ndarray]:
    return map(
        partial(np.frombuffer, dtype=dtype), nodes.sort_by("node")["value"].to_pylist()
    )


def _fold(
    rows: DataFrame,
    num_partitions: int,
    summarize: Summarize,
    template: np.ndarray,
    combine: np.ufunc,
    gather_bytes: int,
    to_one: bool,
) -> DataFrame:
    """Tree-reduce to rows of ``node`` and ``value``: a single row if ``to_one``, otherwise few enough to collect."""
    dtype = template.dtype
    fan_in = max(2, gather_bytes // max(template.nbytes, 1))

    def reduce_to_node(node_id: int, arrays: Iterator[np.ndarray]) -> pa.Table:
        first = next(arrays, None)
        values = (
            []
            if first is None
            else [reduce(combine, arrays, first.astype(dtype)).tobytes()]
        )
        return pa.table(
            {
                "node": pa.array([node_id] * len(values), pa.int64()),
                "value": pa.array(values, pa.binary()),
            }
        )

    @frees_memory
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from reduce_to_node(
            TaskContext.get().partitionId(), iter(summarize(batches))
        ).to_batches()

    def merge_children(children: pa.Table) -> pa.Table:
        return reduce_to_node(children["parent"][0].as_py(), _unpack(children, dtype))

    nodes = rows.mapInArrow(aggregate_partition, "node bigint, value binary")
    while num_partitions > (1 if to_one else fan_in):
        num_partitions = -(-num_partitions // fan_in)
        children = nodes.withColumn("parent", F.expr(f"node div {fan_in}"))
        nodes = children.groupBy("parent").applyInArrow(merge_children, nodes.schema)
    return nodes
