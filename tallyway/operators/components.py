"""Connected components for graphs whose edges mostly connect nodes with nearby ids."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyway.operators.joins import lookup_join
from tallyway.session import register_module_by_value
from tallyway.workspace import materialize

register_module_by_value(__name__)

# Approximate number of edges that a task merges at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with its ``component``, the lowest reachable node id.

    Edges are sorted and split into chunks, and union-find runs on each chunk independently. A node with different
    roots in two chunks yields an edge between those roots. Only these edges carry over to the next pass, until they
    fit in a single chunk. When node ids follow a space-filling curve, few passes are needed regardless of the
    graph's diameter.
    """
    union_find = partial(_union_find_chunks, EDGES_PER_CHUNK)
    pass_labels = []
    edges = materialize(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    while edges.count() > EDGES_PER_CHUNK:
        node_roots = (
            edges.distinct()
            .orderBy("a", "b")
            .mapInArrow(union_find, "node long, root long")
        )
        node_roots = materialize(
            node_roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            ).distinct()
        )
        pass_labels.append(
            node_roots.filter("root = component").select("node", "component")
        )
        edges = node_roots.filter("root != component").selectExpr(
            "component AS a", "root AS b"
        )

    components = materialize(
        edges.coalesce(1).mapInArrow(union_find, "node long, component long")
    )
    for labels in reversed(pass_labels):
        joined = lookup_join(
            labels, components.toDF("component", "merged"), ["component"], "left"
        )
        components = materialize(
            joined.select("node", coalesce("merged", "component").alias("component"))
        )
    return components


def _union_find_chunks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk, attaching higher roots to lower ones and compressing paths until convergence."""
    for edges in _iter_chunks(size, batches):
        nodes, endpoints = np.unique(
            np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        parent = np.arange(len(nodes))
        while ((roots := parent[endpoints])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def _iter_chunks(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
