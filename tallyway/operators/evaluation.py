"""Train/test splits, baseline predictors and evaluation metrics for rating models."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from tallyway.functions.ratings import is_held_out, rmse
from tallyway.operators.copies import bundle_copies
from tallyway.operators.iteration import Step, iterate, repeated_join
from tallyway.operators.joins import lookup_join
from tallyway.workspace import materialize

TEST_SHARE = 0.2
SEED = 42

BASELINE = "baseline"
COLD_START_STATUSES = ("known", "new_user", "new_movie", "both_new")


class TrainTestSplit(NamedTuple):
    """Training and test sets, each with ``user_id``, ``movie_id`` and a non-null ``rating``."""

    train: DataFrame
    test: DataFrame


def hold_out(ratings: DataFrame, is_test: Column | None = None) -> TrainTestSplit:
    """Split ratings by ``is_test``. The default predicate uses the user and movie ids and needs no shuffle or storage."""
    is_test = is_held_out() if is_test is None else is_test
    rated = ratings.filter("rating IS NOT NULL")
    return TrainTestSplit(
        *(
            rated.filter(predicate).select("user_id", "movie_id", "rating")
            for predicate in (~is_test, is_test)
        )
    )


def train_test_split(
    ratings: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``subset`` column that randomly assigns each row to ``train`` or ``test``."""
    subset = when(col("draw") < test_share, "test").otherwise("train")
    return with_random_draw(ratings, seed).select(
        *ratings.columns, subset.alias("subset")
    )


def with_random_draw(df: DataFrame, seed: int) -> DataFrame:
    """Add a pseudorandom ``draw`` column in the range [0, 1).

    The value is a hash of the row and its index among duplicates. Unlike ``rand``, it does not depend
    on the input partitioning. Duplicate rows still get independent values.
    """
    last_copy = col("first_copy") + col("copies") - 1
    indexed = bundle_copies(df, 256).withColumn(
        "copy", explode(sequence("first_copy", last_copy))
    )
    draw = pmod(xxhash64(lit(seed), *df.columns, "copy"), lit(2**53)) / 2**53
    return indexed.select(*df.columns, draw.alias("draw"))


def global_mean(train: DataFrame) -> DataFrame:
    """Return a single row with the ``mean`` rating, which is null if there are no ratings."""
    return train.agg(avg("rating").alias("mean"))


def user_means(train: DataFrame) -> DataFrame:
    return train.groupBy("user_id").agg(
        count("*").alias("n"), avg("rating").alias("user_mean")
    )


def item_means(train: DataFrame) -> DataFrame:
    return train.groupBy("movie_id").agg(
        count("*").alias("n"), avg("rating").alias("item_mean")
    )


def predict_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add the mean training rating to every test row as ``pred``."""
    return test.withColumn("pred", global_mean(train).scalar())


def mean_predictor_errors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute test RMSE for the global, user and movie mean predictors. Unseen ids fall back to the global mean.

    The error of a constant prediction for a group of ratings can be derived from their count, mean and
    variance, so the test rows never need a join.
    """
    combined = train.withColumnRenamed("rating", "learnt").unionByName(
        test, allowMissingColumns=True
    )
    unpivot_expr = "stack(3, 'global_mean', 0L, 'user_mean', bigint(user_id), 'item_mean', bigint(movie_id)) AS (model, id)"
    group_stats = (
        combined.selectExpr(unpivot_expr, "learnt", "rating")
        .groupBy("model", "id")
        .agg(
            avg("learnt").alias("own_mean"),
            count("rating").alias("n"),
            avg("rating").alias("test_mean"),
            var_pop("rating").alias("variance"),
        )
        .withColumn("pred", coalesce("own_mean", global_mean(train).scalar()))
        .withColumn(
            "squared_error", expr("n * (variance + power(pred - test_mean, 2))")
        )
        .withColumn(
            "fallbacks", expr("if(own_mean IS NULL AND model != 'global_mean', n, 0)")
        )
    )

    def build_metrics(model: str) -> Column:
        squared_error, n, fallbacks = (
            F.sum(when(col("model") == model, col(name)))
            for name in ("squared_error", "n", "fallbacks")
        )
        counts = zeroifnull(n).alias("n"), zeroifnull(fallbacks).alias("fallbacks")
        return struct(
            lit(model).alias("model"),
            sqrt(try_divide(squared_error, n)).alias("rmse"),
            *counts,
        )

    metrics = array(*map(build_metrics, ("global_mean", "user_mean", "item_mean")))
    return group_stats.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def cold_start_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test rows, users and movies for each of ``COLD_START_STATUSES``, based on which ids appear in training."""
    flagged = test
    for entity in ("user", "movie"):
        known_ids = materialize(
            train.selectExpr(f"{entity}_id", f"true AS known_{entity}").distinct()
        )
        flagged = lookup_join(
            flagged, known_ids, [f"{entity}_id"], "left", same_keys=test
        )
    statuses = lit(list(COLD_START_STATUSES))
    status = statuses[expr("int(known_user IS NULL) + 2 * int(known_movie IS NULL)")]
    # Placeholder rows with null ids make every status appear without affecting the counts.
    placeholders = test.sparkSession.range(1, numPartitions=1).select(
        explode(statuses), lit(None), lit(None)
    )
    return (
        flagged.select(status.alias("status"), "user_id", "movie_id")
        .union(placeholders)
        .groupBy("status")
        .agg(
            count("user_id").alias("test_rows"),
            count_distinct("user_id").alias("users"),
            count_distinct("movie_id").alias("movies"),
        )
    )


def fit_rating_biases(
    train: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit movie and user biases relative to the global mean rating.

    Updates alternate between movies and users. Each ``bias`` is the mean residual of its ``n`` ratings with the
    other side held fixed, shrunk towards zero as if it had ``damping`` extra ratings with zero residual.
    """
    pair_totals = materialize(
        train.groupBy("user_id", "movie_id").agg(
            count("*").alias("repeats"), F.sum("rating").alias("total")
        )
    )
    mean = lit(pair_totals.agg(F.sum("total") / F.sum("repeats")).first()[0])
    residual = col("total") - col("repeats") * (mean + col("bias"))
    bias_aggs = F.sum("repeats").alias("n"), (
        F.sum(residual) / (F.sum("repeats") + damping)
    ).alias("bias")

    def make_update_step(key: str, join_biases: Step) -> Step:
        return lambda biases: join_biases(biases).groupBy(key).agg(*bias_aggs)

    with repeated_join(pair_totals, "user_id") as join_users, repeated_join(
        pair_totals, "movie_id"
    ) as join_movies:
        steps = [
            make_update_step("movie_id", join_users),
            make_update_step("user_id", join_movies),
        ] * iterations
        movie_biases = iterate(
            pair_totals.selectExpr("user_id", "0D AS bias").distinct(), steps[:-1]
        )
        user_biases = iterate(movie_biases, steps[-1:])
    return movie_biases.selectExpr(
        "'movie' AS side", "movie_id AS id", "n", "bias"
    ).union(user_biases.selectExpr("'user'", "*"))


def compare_models(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each model's ``rmse`` over its ``n`` rows of ``rating`` and ``pred``, and improvement over ``BASELINE``."""
    errors = (
        df.agg(
            lit(model).alias("model"),
            rmse("rating", "pred").alias("rmse"),
            count("*").alias("n"),
        )
        for model, df in predictions.items()
    )
    baseline = F.max(when(col("model") == BASELINE, col("rmse"))).alias("baseline")
    comparison = reduce(DataFrame.union, errors).agg(
        baseline, collect_list(struct("*")).alias("models")
    )
    improvement = try_divide(100 * (col("baseline") - col("rmse")), "baseline").alias(
        "improvement_pct"
    )
    return comparison.select("baseline", inline("models")).select(
        "model", "rmse", improvement, "n"
    )


def compare_recommendations(
    recommendations: Mapping[str, DataFrame], test: DataFrame, min_rating: float = 4.0
) -> DataFrame:
    """Compute precision and recall for each model's recommended (``user_id``, ``movie_id``) pairs.

    A test pair is relevant if it is rated at least ``min_rating``, and only users with a relevant pair are
    evaluated. ``precision`` is the fraction of their recommendations that are relevant (``hits``), and
    ``recall`` is the fraction of relevant pairs that were recommended.
    """
    relevant = materialize(
        test.filter(col("rating") >= min_rating)
        .select("user_id", "movie_id")
        .distinct()
    )
    eval_users = relevant.select("user_id").distinct()
    relevant_count = lit(relevant.count())
    counts = (
        df.join(eval_users, "user_id")
        .join(relevant.withColumn("hit", lit(True)), ["user_id", "movie_id"], "left")
        .agg(
            lit(model).alias("model"),
            count("*").alias("recommended"),
            count("hit").alias("hits"),
        )
        for model, df in recommendations.items()
    )
    metrics = {
        "precision": try_divide("hits", "recommended"),
        "recall": try_divide("hits", relevant_count),
    }
    return reduce(DataFrame.union, counts).withColumns(metrics)
