"""Exact top-k search over trained factors, pruning pairs that cannot reach the top k.

Targets are partitioned into cells. Each query is first scored against its most promising cell, which gives
``floor``, a lower bound on its k-th best score. It then searches only the other cells whose upper bound
reaches that threshold. Scores are computed as matrix products over tiles of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from tallyway.functions.numbers import int_div
from tallyway.operators.joins import TILE_COLUMNS, assign_tiles, lookup_join
from tallyway.operators.ranking import top_k_per_group, number_rows
from tallyway.session import register_module_by_value
from tallyway.workspace import materialize

register_module_by_value(__name__)

CELL_SIZE = 1024
MAX_CELLS = 4096

_QUERIES_PER_STEP = 128
# Slack added to the pruning bounds, well above their floating-point error.
_TOLERANCE = 1e-6


def recommend(
    users: DataFrame, movies: DataFrame, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` movies by dot product, excluding the pairs in ``ratings``.

    ``users`` and ``movies`` have ``id`` and ``factors``. A score cannot exceed the product of the two L2 norms, so
    movies are split into cells by descending norm, and each search stops at the first cell whose norms are too small.
    """
    movies, num_movies = number_rows(
        movies.withColumn("length", _l2_norm()), [desc("length"), "id"]
    )
    targets = movies.select(
        int_div("position", CELL_SIZE).alias("cell"), col("id").alias("b"), "factors"
    )
    users, ratings = users.withColumnRenamed("id", "a"), ratings.selectExpr(
        "user_id AS a", "movie_id AS b"
    )

    def search_cells(
        queries: DataFrame,
        first_cell: int,
        last_cell: int,
        cell_limits: DataFrame | None = None,
    ) -> DataFrame:
        candidates = materialize(
            targets.filter(col("cell").between(first_cell, last_cell))
        )
        exclusions = lookup_join(ratings, candidates.select("b", "cell"), ["b"])
        if cell_limits is not None:
            exclusions = lookup_join(
                exclusions, cell_limits, ["a"], same_keys=ratings
            ).filter("cell <= last")
        exclusions = materialize(
            exclusions.groupBy("a", "cell").agg(collect_set("b").alias("skip"))
        )
        return _top_k_in_cells(
            queries.join(exclusions, ["a", "cell"], "left"), candidates, k
        )

    results = materialize(
        _top_k_per_query(
            search_cells(users.withColumn("cell", lit(0).cast("long")), 0, 0), k
        )
    )
    # Sample the norm at the start of every ``stride``-th cell to cap the list at ``MAX_CELLS`` entries.
    stride = num_movies // (CELL_SIZE * MAX_CELLS) + 1
    cell_norms = movies.filter(col("position") % (CELL_SIZE * stride) == 0)
    cell_norms = cell_norms.agg(sort_array(collect_list("length"), asc=False)).scalar()
    queries = _with_score_threshold(users, results, k).withColumns(
        {"marks": cell_norms, "reach": _l2_norm() * (1 + _TOLERANCE)}
    )
    num_cells = (
        _bisect("marks", lambda norm: norm * col("reach") >= col("floor")) * stride
    )
    queries = queries.select(
        "a", "factors", "floor", (num_cells.cast("long") - 1).alias("last")
    )
    queries = materialize(queries.filter("last > 0"))
    if max_cell := queries.agg(F.max("last")).first()[0]:
        probe_queries = queries.select(
            "a", "factors", "floor", explode(sequence(lit(1), "last")).alias("cell")
        )
        results = _top_k_per_query(
            results.drop("rank").union(
                search_cells(probe_queries, 1, max_cell, queries.select("a", "last"))
            ),
            k,
        )
    return results.selectExpr("a AS user_id", "rank", "b AS movie_id", "score")


def _bisect(array_column: str, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the length of the array prefix that satisfies ``predicate``.

    The array must have at most ``MAX_CELLS`` elements, with all matching elements first.
    """

    def advance(count: Column, step: Column) -> Column:
        return when(
            predicate(try_element_at(array_column, count + step)), count + step
        ).otherwise(count)

    return aggregate(
        lit([2**bit for bit in reversed(range(MAX_CELLS.bit_length()))]),
        lit(0),
        advance,
    )


def recommend_popular(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular movies each user has not rated, using the rating count as the only factor."""
    users = (
        ratings.selectExpr("user_id AS id").distinct().withColumn("factors", lit([1.0]))
    )
    movies = ratings.groupBy(col("movie_id").alias("id")).agg(
        array(F.count("*").cast("double")).alias("factors")
    )
    return recommend(materialize(users), movies, ratings, k)


def nearest_by_cosine(
    vectors: DataFrame, k: int = 10, probes: int | None = None
) -> DataFrame:
    """Return the ``k`` nearest neighbours ``b`` of each vector ``a`` by cosine ``score``, excluding zero vectors.

    Each vector is assigned to the Voronoi cell of its nearest pivot. Any other cell lies beyond the hyperplane
    bisecting the two pivots, so it is searched only if that hyperplane is closer than the k-th neighbour in the
    query's own cell. This is exact, but leaves many cells to search in ten dimensions. Setting ``probes`` limits
    the search to that many of the nearest cells, making it approximate.
    """
    vectors = vectors.withColumn("length", _l2_norm()).filter("length > 0")
    normalized = vectors.selectExpr(
        "id AS a", "transform(factors, x -> x / length) AS factors"
    )
    pivot_sample = normalized.orderBy(xxhash64("a")).limit(
        min(math.isqrt(normalized.count()) // 2 + 1, MAX_CELLS)
    )
    pivots = np.unique([row.factors for row in pivot_sample.collect()], axis=0)

    @arrow_udf("long")
    def assign_cell(factors: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    (batch @ pivots.T).argmax(axis=1)
                    for batch in _iter_query_batches(_to_matrix(factors))
                ]
            )
        )

    assigned = materialize(normalized.withColumn("cell", assign_cell("factors")))
    targets = assigned.withColumnRenamed("a", "b")

    def search_cells(queries: DataFrame) -> DataFrame:
        return _top_k_in_cells(queries.withColumn("skip", array("a")), targets, k)

    results = materialize(_top_k_per_query(search_cells(assigned), k))
    probe_queries = _with_score_threshold(assigned, results, k).mapInArrow(
        partial(_expand_to_probe_cells, pivots, probes), assigned.schema
    )
    return _top_k_per_query(
        results.drop("rank").union(search_cells(materialize(probe_queries))), k
    )


def _expand_to_probe_cells(
    pivots: np.ndarray, probes: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each unit vector to every other cell whose hyperplane bound can reach its ``floor`` threshold."""
    for queries in (chunk for batch in batches for chunk in _iter_query_batches(batch)):
        query_cell = queries["cell"].to_numpy()
        threshold = queries["floor"].to_numpy()
        similarity = _to_matrix(queries["factors"]) @ pivots.T
        margin = (
            np.take_along_axis(similarity, query_cell[:, None], axis=1) - similarity
        )
        pivot_distance = np.sqrt(np.maximum(2 - 2 * pivots[query_cell] @ pivots.T, 0))
        # ``margin / pivot_distance`` is the sine of the angle to the hyperplane, and ``threshold`` is the cosine of
        # the angle to the current k-th neighbour.
        should_probe = (
            margin
            <= pivot_distance * np.sqrt(1 - threshold.clip(0, 1) ** 2)[:, None]
            + _TOLERANCE
        )
        if probes is not None and probes < len(pivots):
            should_probe &= (
                margin <= np.partition(margin, probes - 1, axis=1)[:, [probes - 1]]
            )
        np.put_along_axis(should_probe, query_cell[:, None], False, axis=1)
        query_idx, cell_idx = np.nonzero(should_probe)
        yield queries.select(["a", "factors"]).take(query_idx).append_column(
            "cell", pa.array(cell_idx)
        )


def _top_k_in_cells(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` targets per tile of its ``cell``, excluding the ids in its ``skip`` list.

    If the queries have a ``floor`` column, targets that score below it are dropped.
    """
    targets = targets.toDF(*targets.columns)
    left, right = (
        side.groupBy("cell", *TILE_COLUMNS)
        for side in assign_tiles(queries, targets, ["cell"], 4 * CELL_SIZE)
    )
    return left.cogroup(right).applyInArrow(
        lambda a, b: _score_tile(a, b, k), "a long, b long, score double"
    )


def _score_tile(queries: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "score": pa.float64()})
    if len(targets) == 0:
        return schema.empty_table()
    targets = targets.sort_by("b")
    target_ids = targets["b"].to_numpy()
    vectors = _to_matrix(targets["factors"].combine_chunks())
    kth = max(len(target_ids) - k, 0)

    def score_batch(batch: pa.Table) -> pa.RecordBatch:
        scores = _to_matrix(batch["factors"].combine_chunks()) @ vectors.T
        exclusions = batch["skip"].combine_chunks()
        excluded_ids = exclusions.flatten().to_numpy()
        parent_idx = exclusions.value_parent_indices().to_numpy()
        in_tile = np.isin(excluded_ids, target_ids)
        scores[
            parent_idx[in_tile], np.searchsorted(target_ids, excluded_ids[in_tile])
        ] = -np.inf

        threshold = (
            batch["floor"].to_numpy()
            if "floor" in batch.column_names
            else np.full(len(batch), -np.inf)
        )
        active_idx = np.flatnonzero(scores.max(axis=1) >= threshold)
        query_ids = batch["a"].to_numpy()[active_idx]
        scores = scores[active_idx]
        threshold = threshold[active_idx, None]
        min_score = np.maximum(
            np.partition(scores, kth, axis=1)[:, [kth]], threshold
        ).clip(np.finfo(float).min)
        query_idx, target_idx = np.nonzero(scores >= min_score)
        order = np.lexsort((-scores[query_idx, target_idx], query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        query_idx = query_idx[order]
        target_idx = target_idx[order]
        return pa.record_batch(
            [
                query_ids[query_idx],
                target_ids[target_idx],
                scores[query_idx, target_idx],
            ],
            schema=schema,
        )

    return pa.Table.from_batches(map(score_batch, _iter_query_batches(queries)), schema)


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(scored, ["a"], [desc("score"), "b"], k)


def _with_score_threshold(queries: DataFrame, results: DataFrame, k: int) -> DataFrame:
    thresholds = results.filter(col("rank") == k).selectExpr("a", "score AS floor")
    return queries.join(thresholds, "a", "left").fillna(-np.inf, ["floor"])


def _l2_norm() -> Column:
    return expr("sqrt(aggregate(factors, 0D, (sum, x) -> sum + double(x) * x))")


def _to_matrix(factors: pa.Array) -> np.ndarray:
    return factors.flatten().to_numpy().astype(float).reshape(len(factors), -1)


def _iter_query_batches(queries):
    return (
        queries[start : start + _QUERIES_PER_STEP]
        for start in range(0, len(queries), _QUERIES_PER_STEP)
    )
