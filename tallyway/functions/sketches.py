"""Fixed-size sketches that can be merged across tasks, batches and windows."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, hll_sketch_agg, lit, xxhash64

from tallyway.functions.columns import ColumnOrName, as_column

# 2^14 registers take 16 KB at most and give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate function: build a HyperLogLog sketch of non-null values.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(xxhash64(value), _REGISTER_BITS)


def approx_top_k(value: ColumnOrName, k: int, max_error: float) -> Column:
    """Aggregate function: return the ``k`` most frequent values with approximate counts.

    The count error is less than ``max_error``, as a fraction of the total row count. For Spark's frequent-items
    sketch, that fraction is at most 3.5 divided by the number of tracked items.
    """
    return call_function(
        "approx_top_k",
        as_column(value),
        lit(k),
        lit(max(k, math.ceil(3.5 / max_error))),
    )
