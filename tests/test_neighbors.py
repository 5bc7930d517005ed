import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyway.operators import evaluation, neighbors
from tallyway.plans.baselines import standard_split
from tests.odd_tables import write_tables
from tests.support import get_executed_plan, sorted_rows, shuffled_bytes

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"


@pytest.fixture
def example(spark):
    ratings_by_user = {
        1: {1: 4, 2: 2},
        2: {1: 2, 2: 1, 3: 5},
        3: {1: 2, 2: 4, 3: 3},
        4: {1: 5, 4: 1},
    }
    train = [
        (user_id, movie_id, float(rating))
        for user_id, ratings in ratings_by_user.items()
        for movie_id, rating in ratings.items()
    ]
    return spark.createDataFrame(train, RATINGS_SCHEMA), spark.createDataFrame(
        [(1, 3, 4.0), (4, 2, 3.0)], RATINGS_SCHEMA
    )


def test_co_ratings_avoid_structs_and_use_arrays_only_for_duplicates(example):
    plan = get_executed_plan(neighbors.co_ratings(example[0]))
    assert "struct(" not in plan
    assert plan.count("array_repeat") == plan.count("> 1) THEN array_repeat")


def test_user_cf_predictions_and_errors_match_worked_example(example):
    train, test = example
    neighbors_df = neighbors.top_neighbors(train)
    predictions_df = neighbors.predict_user_cf(
        train, test, neighbors_df, fill_missing=True
    )
    assert sorted_rows(predictions_df.select("user_id", F.round("pred", 6))) == [
        (1, 4.111111),
        (4, 2.9),
    ]
    metrics_df = evaluation.compare_models(
        {
            "baseline": evaluation.predict_baseline(train, test),
            "user_cf": neighbors.predict_user_cf(train, test, neighbors_df),
        }
    )
    rounded_df = metrics_df.select(
        "model", F.round("rmse", 6), F.round("improvement_pct", 2), "n"
    )
    assert sorted_rows(rounded_df) == [
        ("baseline", 0.781025, 0.0, 2),
        ("user_cf", 0.111111, 85.77, 1),
    ]


def test_item_cf_predictions_match_worked_example(example):
    """User 1 gave 4 and 2 stars to the two movies similar to movie 3. User 4 gave 5 to the one similar to movie 2."""
    sim_to_movie_1 = 16 / math.sqrt(8 * 34)
    sim_to_movie_2 = 17 / math.sqrt(17 * 34)
    weighted_mean = (4 * sim_to_movie_1 + 2 * sim_to_movie_2) / (
        sim_to_movie_1 + sim_to_movie_2
    )
    expected = [(1, pytest.approx(weighted_mean)), (4, pytest.approx(5))]
    assert (
        sorted_rows(neighbors.predict_item_cf(*example), "user_id", "pred") == expected
    )


def test_users_sharing_only_one_popular_movie_are_not_paired(spark):
    """Every user rated movie 0, so a self-join on that hot key would generate five billion pairs."""
    train = spark.range(100_000).selectExpr(
        "id AS user_id", "explode(array(0, id div 2 + 1)) AS movie_id"
    )
    pairs = neighbors.user_similarity(train.withColumn("rating", lit(4.0)))
    assert sorted_rows(pairs.groupBy(col("u2") - col("u1"), "n").count()) == [
        (1, 2, 50_000)
    ]


@pytest.fixture
def hits_dir(tmp_path):
    """Write ratings with realistic skew: a few popular movies and highly active users."""
    rng = random.Random(9)
    weights = [1 / (movie_id + 3) for movie_id in range(600)]
    rating_counts = {
        user_id: 2 + int(rng.lognormvariate(2.3, 1.1)) for user_id in range(1200)
    }
    ratings = [
        (user_id, movie_id, rng.randrange(4, 11) / 2, 0)
        for user_id, num_ratings in rating_counts.items()
        for movie_id in rng.choices(range(600), weights, k=num_ratings)
    ]
    return write_tables(tmp_path, {"ratings": ratings})


@pytest.fixture
def islands_dir(tmp_path):
    """Write ratings for user groups with disjoint movies, so the most active users cannot neighbor the least active."""
    ratings = [
        (user_id, user_id // 12 * 100 + offset, 3.0, 0)
        for user_id in range(360)
        for offset in range(4 + user_id // 12)
    ]
    return write_tables(tmp_path, {"ratings": ratings})


@pytest.fixture
def equals_dir(tmp_path):
    """Write uniformly random ratings from equally active users, with each movie's raters spanning several buckets."""
    rng = random.Random(10)
    user_movie_pairs = [
        (user_id, movie_id)
        for user_id in range(1000)
        for movie_id in rng.sample(range(100), 30)
    ]
    ratings = [(*ids, rng.randrange(1, 11) / 2, 0) for ids in user_movie_pairs]
    return write_tables(tmp_path, {"ratings": ratings})


def make_uniform_ratings(spark, output_dir, num_users: int):
    """Generate random ratings for 30 of 100 movies per user and return the training split."""
    rng = random.Random(10)
    user_movie_pairs = [
        (user_id, movie_id)
        for user_id in range(num_users)
        for movie_id in rng.sample(range(100), 30)
    ]
    data_dir = write_tables(
        output_dir,
        {"ratings": [(*ids, rng.randrange(1, 11) / 2, 0) for ids in user_movie_pairs]},
    )
    return standard_split(spark, data_dir).train


def make_sparse_ratings(spark, num_users: int, num_movies: int):
    columns = (
        "id div 20 AS user_id",
        f"pmod(xxhash64(id), {num_movies}) AS movie_id",
        "1D + pmod(hash(id), 5) AS rating",
    )
    return spark.range(20 * num_users).selectExpr(*columns)


def make_neighbor_ring(spark, num_users: int, k: int):
    columns = (
        f"id div {k} AS u1",
        f"(id div {k} + 1 + id % {k} * 7) % {num_users} AS u2",
        f"int(1 + id % {k}) AS rank",
    )
    return spark.range(num_users * k).selectExpr(*columns, "1 / (2 + sqrt(id)) AS sim")


def make_prediction_requests(spark, num_users: int, num_movies: int):
    columns = (
        "id div 100 AS user_id",
        f"id * 13 % {num_movies} AS movie_id",
        "3D AS rating",
    )
    return spark.range(100 * num_users).selectExpr(*columns)


def test_predict_user_cf_does_not_shuffle_neighbors_without_ratings(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    train = make_sparse_ratings(spark, 400, 2000)
    test = make_prediction_requests(spark, 400, 2000)
    neighbors_df = make_neighbor_ring(spark, 400, 50)
    assert (
        shuffled_bytes(
            spark, lambda: neighbors.predict_user_cf(train, test, neighbors_df)
        )
        < 4 * 50 * test.count()
    )


def test_neighbor_ratings_does_not_shuffle_neighbors_without_ratings(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    train = make_sparse_ratings(spark, 400, 2000)
    test = make_prediction_requests(spark, 400, 2000)
    neighbors_df = make_neighbor_ring(spark, 400, 50)
    assert (
        shuffled_bytes(
            spark, lambda: neighbors.neighbor_ratings(train, test, neighbors_df)
        )
        < 4 * 50 * test.count()
    )
