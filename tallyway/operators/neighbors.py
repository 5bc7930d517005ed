"""Collaborative filtering: nearest neighbours by rating similarity, and predictions from their ratings.

``train`` and ``test`` have ``user_id``, ``movie_id`` and a non-null ``rating``. Duplicate rows are all counted.
Neighbour lists have a user ``u1``, a neighbour ``u2``, their ``sim`` and the neighbour's ``rank``.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyway.functions.ratings import rmse
from tallyway.operators import evaluation, sparse
from tallyway.operators.copies import bundle_copies
from tallyway.operators.joins import lookup_join, tiled_join
from tallyway.operators.ranking import top_k_per_group
from tallyway.operators.similarity import RatingMatrix, ShrunkCosine
from tallyway.operators.sparse import Columns, Leaders, Tile, below_grade, grade
from tallyway.session import register_module_by_value
from tallyway.workspace import materialize, target_partition_count

register_module_by_value(__name__)

DEFAULT_NUM_NEIGHBORS = 50

_COPIES_PER_BUNDLE = 32
_RATERS_PER_PART = 1024
_SWAPPED_IDS = ("movie_id AS user_id", "user_id AS movie_id")
# Large enough to outweigh any support from neighbours, which excludes already rated movies.
_EXCLUSION_PENALTY = -1e30
# Exceeds the floating-point error of a weighted mean rating.
_TOLERANCE = 1e-10


def co_ratings(train: DataFrame) -> DataFrame:
    """Return all pairs of ratings of the same movie by different users, with ``u1 < u2``.

    The output size is inherently quadratic; similarities are computed without building this table.
    """
    bundles = materialize(
        bundle_copies(train.select("movie_id", "user_id", "rating"), _COPIES_PER_BUNDLE)
    )
    # Use flat columns to avoid unpacking a struct for every pair. The hash is only used for tile assignment.
    ratings = bundles.select(
        "movie_id",
        "user_id",
        "rating",
        "copies",
        F.hash("user_id", "rating", "first_copy"),
    )
    left = ratings.toDF("movie_id", "u1", "u1_rating", "u1_copies", "a")
    right = ratings.toDF("movie_id", "u2", "u2_rating", "u2_copies", "b")
    return (
        tiled_join(left, right, ["movie_id"])
        .filter("u1 < u2")
        .withColumn("copy", _repeat(col("u1_copies") * col("u2_copies")))
        .select("movie_id", "u1", "u2", "u1_rating", "u2_rating")
    )


def user_similarity(
    train: DataFrame, measure: ShrunkCosine = ShrunkCosine()
) -> DataFrame:
    """Return the co-rating count ``n`` and ``sim`` for each user pair with enough co-ratings, with ``u1 < u2``."""
    pairs = RatingMatrix(train, "user_id", "movie_id", measure).pairs()
    return pairs.selectExpr("least(a, b) AS u1", "greatest(a, b) AS u2", "n", "sim")


def top_neighbors(
    train: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    measure: ShrunkCosine = ShrunkCosine(),
) -> DataFrame:
    """Return each user's ``k`` most similar users."""
    nearest = RatingMatrix(train, "user_id", "movie_id", measure).nearest(k)
    return nearest.selectExpr("a AS u1", "b AS u2", "sim", "rank")


def similar_movies(
    train: DataFrame, k: int = 10, measure: ShrunkCosine = ShrunkCosine()
) -> DataFrame:
    """Return each movie's ``k`` most similar movies, based on the users who rated both."""
    nearest = RatingMatrix(train, "movie_id", "user_id", measure).nearest(k)
    return nearest.withColumnsRenamed({"a": "movie_id", "b": "similar_movie_id"})


def neighbor_ratings(
    train: DataFrame, test: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Join each test row to its user's neighbours and all of their ratings of that movie.

    The rating is null if the neighbour has not rated the movie; all neighbour columns are null if the user has no
    neighbours. These rows make up most of the output, so they are generated after the last shuffle.
    """
    neighbor_lists = materialize(neighbors.selectExpr("u1 AS user_id", "u2", "sim"))
    join_keys = ["user_id", "movie_id"]
    ratings = train.selectExpr("user_id AS u2", "movie_id", "rating AS neighbor_rating")
    ratings = materialize(bundle_copies(ratings, _COPIES_PER_BUNDLE))
    matches = materialize(_neighbors_who_rated(ratings, test, neighbor_lists))
    raters = materialize(
        matches.groupBy(*join_keys).agg(collect_list("u2").alias("raters"))
    )
    queries = lookup_join(
        test.withColumnRenamed("rating", "actual_rating"), raters, join_keys, "left"
    )
    queries = materialize(
        queries.repartition(target_partition_count(test.sparkSession))
    )
    joined = lookup_join(queries, neighbor_lists, ["user_id"], "left")

    has_rated = coalesce(array_contains("raters", col("u2")), lit(False))
    rating_keys = queries.select(explode("raters").alias("u2"), "movie_id")
    with_rating = lookup_join(
        joined.filter(has_rated).drop("raters"),
        ratings,
        ["u2", "movie_id"],
        same_keys=rating_keys,
    )
    return (
        with_rating.withColumn("copy", _repeat(col("copies")))
        .unionByName(joined.filter(~has_rated), allowMissingColumns=True)
        .selectExpr(
            *join_keys, "actual_rating", "u2 AS neighbor_id", "sim", "neighbor_rating"
        )
    )


def predict_user_cf(
    train: DataFrame, test: DataFrame, neighbors: DataFrame, fill_missing: bool = False
) -> DataFrame:
    """Return distinct test rows with ``pred``, the similarity-weighted mean of the neighbours' ratings of the movie.

    Rows with no neighbour ratings are dropped, or fall back to the mean training rating if ``fill_missing`` is set.
    """
    predictions = _join_neighbor_ratings(
        train, test, neighbors, "left" if fill_missing else "inner"
    )
    predictions = predictions.groupBy("user_id", "movie_id", "rating").agg(
        _weighted_mean(col("sim")).alias("pred")
    )
    if fill_missing:
        return predictions.withColumn(
            "pred", coalesce("pred", evaluation.global_mean(train).scalar())
        )
    return predictions


def predict_item_cf(
    train: DataFrame, test: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Predict ratings with item-based CF, using the user's own ratings of the ``k`` most similar movies."""
    train, test = (df.selectExpr(*_SWAPPED_IDS, "rating") for df in (train, test))
    return predict_user_cf(train, test, top_neighbors(train, k)).selectExpr(
        *_SWAPPED_IDS, "rating", "pred"
    )


def evaluate_user_cf(
    train: DataFrame, test: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Return a single row comparing the RMSE of user-based CF with that of the global mean baseline."""
    baseline = evaluation.predict_baseline(train, test).selectExpr(
        "rating", "pred AS baseline", "false AS by_cf"
    )
    predictions = predict_user_cf(train, test, neighbors).selectExpr(
        "rating", "pred", "true AS by_cf"
    )
    metrics = baseline.unionByName(predictions, allowMissingColumns=True).agg(
        rmse("rating", "baseline").alias("baseline_rmse"),
        count_if(~col("by_cf")).alias("baseline_n"),
        rmse("rating", "pred").alias("cf_rmse"),
        count_if("by_cf").alias("cf_n"),
    )
    return metrics.withColumn(
        "improvement_pct",
        expr("try_divide(100 * (baseline_rmse - cf_rmse), baseline_rmse)"),
    )


def tune_neighbor_count(
    train: DataFrame, test: DataFrame, k_values: Sequence[int] = (10, 25, 50, 100)
) -> DataFrame:
    """Compute coverage and RMSE for each neighbourhood size ``k``, plus RMSE with the training mean as a fallback.

    Shorter neighbour lists are prefixes of the longest, so neighbours are computed and joined only once.
    """
    joined = _join_neighbor_ratings(
        train, test, top_neighbors(train, max(k_values)), "left"
    )
    pred_columns = (
        _weighted_mean(when(col("rank") <= k, col("sim"))).alias(f"pred_{k}")
        for k in k_values
    )
    predictions = joined.groupBy("user_id", "movie_id", "rating").agg(*pred_columns)
    metrics = (
        struct(
            lit(k).alias("k"),
            F.count(f"pred_{k}").alias("predicted"),
            count_if(isnull(f"pred_{k}")).alias("dropped"),
            rmse("rating", f"pred_{k}").alias("rmse"),
            rmse("rating", coalesce(f"pred_{k}", "pred")).alias("rmse_filled"),
        )
        for k in k_values
    )
    with_baseline = evaluation.predict_baseline(train, predictions)
    return with_baseline.agg(array(*metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def recommend_user_cf(train: DataFrame, neighbors: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` unrated movies by ``score``, the weighted mean of the neighbours' ratings.

    Ties are broken by higher ``support``, the number of neighbour ratings. Scores are the product of the neighbour
    and rating matrices. Each user is added to their own neighbour list with a penalty to exclude movies they rated.
    """
    neighbors = materialize(
        neighbors.selectExpr("bigint(u1) AS row", "u2 AS column", "sim", "rank")
    )
    exclusions = neighbors.filter("rank = 1").select(
        "row", "row", lit(0.0), lit(_EXCLUSION_PENALTY)
    )
    weights = neighbors.select("row", "column", "sim", lit(1.0).alias("vote")).union(
        exclusions
    )
    ratings = _aggregate_user_movie_ratings(train).selectExpr(
        "bigint(movie_id) AS row", "u2 AS column", "double(n) AS n", "total"
    )

    schema = "a long, b long, score double, support long"
    score_tile = partial(
        sparse.best_of_left_rows, _find_unrated_candidates, k, ["score", "support"]
    )
    candidates = sparse.multiply(weights, materialize(ratings), score_tile, schema, k)
    top_movies = top_k_per_group(
        candidates, ["a"], [grade(col("score")).desc(), desc("support"), "b"], k
    )
    return top_movies.selectExpr(
        "a AS user_id", "rank", "b AS movie_id", "score", "support"
    )


def _find_unrated_candidates(tile: Tile, leaders: Leaders) -> Iterator[Columns]:
    """Yield candidate movies that could enter a user's current top k, tracked in ``leaders``.

    With non-negative weights, a weighted mean cannot exceed its largest input. A candidate therefore needs a neighbour
    rating of at least the current k-th score. If no rating exceeds that score, it also needs the k-th result's support.
    """
    min_support, rating_filter = 1, None
    if tile.left.cells["sim"].min() >= 0:
        means = tile.right.cells["total"].astype(float) / tile.right.cells["n"]
        threshold = leaders.bar("score")
        min_support = np.where(
            threshold >= grade(means.max(keepdims=True) + _TOLERANCE),
            leaders.bar("support"),
            1,
        )
        rating_filter = means, below_grade(threshold)
    terms = {
        "support": ("vote", "n"),
        "stars": ("sim", "total"),
        "weight": ("sim", "n"),
    }
    for sums in tile.products(terms, min_support, rating_filter):
        scored = {
            "score": sums["stars"] / sums["weight"],
            "support": sums["support"].astype(np.int64),
        }
        yield {"a": sums["a"], "b": sums["b"], **scored}


def _join_neighbor_ratings(
    train: DataFrame, test: DataFrame, neighbors: DataFrame, how: str
) -> DataFrame:
    """Join distinct test rows to the ``sim``, ``rank``, ``n`` and ``total`` of each neighbour who rated the movie."""
    neighbor_lists = materialize(neighbors.withColumnRenamed("u1", "user_id"))
    ratings = materialize(_aggregate_user_movie_ratings(train))
    matches = materialize(_neighbors_who_rated(ratings, test, neighbor_lists))
    joined = lookup_join(
        lookup_join(matches, neighbor_lists, ["user_id", "u2"]),
        ratings,
        ["u2", "movie_id"],
        same_keys=matches,
    )
    return (
        test.select("user_id", "movie_id", "rating")
        .distinct()
        .join(joined, ["user_id", "movie_id"], how)
    )


def _neighbors_who_rated(
    ratings: DataFrame, test: DataFrame, neighbor_lists: DataFrame
) -> DataFrame:
    """Return each distinct ``user_id`` and ``movie_id`` in ``test`` with every neighbour ``u2`` who rated the movie.

    Most neighbours have not rated it. To avoid generating rows for them, each user's neighbour ids are joined as one
    array and intersected with the movie's raters. For heavily rated movies, both arrays are split into hash buckets.
    """

    def hash_bucket(rater_id: Column) -> Column:
        return pmod(xxhash64(rater_id), coalesce("parts", lit(1)))

    rater_id = col("u2").cast("long")
    is_unsplit = isnull("parts")
    bucket_counts = ratings.groupBy("movie_id").agg(
        ceil(F.count("*") / _RATERS_PER_PART).alias("parts")
    )
    bucket_counts = materialize(bucket_counts.filter("parts > 1"))
    raters = lookup_join(
        ratings.select("movie_id", "u2"), bucket_counts, ["movie_id"], "left"
    ).withColumn("part", hash_bucket(rater_id))
    raters = materialize(
        raters.groupBy("movie_id", "part").agg(collect_list(rater_id).alias("raters"))
    )
    neighbor_ids = materialize(
        neighbor_lists.groupBy("user_id").agg(
            sort_array(collect_list(rater_id)).alias("ids")
        )
    )

    queries = test.select("user_id", "movie_id").repartition(
        target_partition_count(test.sparkSession), "user_id", "movie_id"
    )
    queries = lookup_join(
        queries.distinct(), bucket_counts, ["movie_id"], "left", same_keys=test
    )
    buckets = when(is_unsplit, array(lit(0))).otherwise(
        array_distinct(transform("ids", hash_bucket))
    )
    ids_in_bucket = when(is_unsplit, col("ids")).otherwise(
        F.filter("ids", lambda x: hash_bucket(x) == col("part"))
    )
    queries = lookup_join(
        queries, neighbor_ids, ["user_id"], same_keys=test
    ).withColumn("part", explode(buckets))
    joined = lookup_join(
        queries.withColumn("ids", ids_in_bucket), raters, ["movie_id", "part"]
    )
    return joined.select(
        "user_id", "movie_id", explode(array_intersect("raters", "ids")).alias("u2")
    )


def _aggregate_user_movie_ratings(train: DataFrame) -> DataFrame:
    grouped = train.groupBy(col("user_id").alias("u2"), "movie_id")
    return grouped.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))


def _weighted_mean(weight: Column) -> Column:
    return F.sum(weight * col("total")) / F.sum(weight * col("n"))


def _repeat(count: Column) -> Column:
    """Repeat each row ``count`` times, at least once. No array is allocated in the common case of a single copy."""
    return explode_outer(when(count > 1, array_repeat(lit(True), count.cast("int"))))
