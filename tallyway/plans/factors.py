"""Jobs that train, tune, apply and compare the ALS model.

Jobs that apply a model reuse the one an earlier job saved in ``out_dir`` if it was fitted on the same rows
with the same hyperparameters. Otherwise they train their own.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from tallyway.functions.ratings import rmse
from tallyway.operators import evaluation, neighbors, vector_search
from tallyway.operators.als import (
    FACTOR_COUNTS,
    REGULARISATIONS,
    FactorModel,
    Setting,
    Trainer,
    best_als_params,
    grid_of,
)
from tallyway.operators.evaluation import SEED, TEST_SHARE
from tallyway.operators.joins import lookup_join
from tallyway.plans import baselines
from tallyway.plans.baselines import standard_split
from tallyway.plans.filtering import Neighborhood
from tallyway.sources import models
from tallyway.sources.csv_files import get_valid_rows, validate_lines
from tallyway.sources.folder import DataFolder
from tallyway.sources.layouts import RATING_FIELDS
from tallyway.sources.store import Store
from tallyway.streaming import ratings as rating_streams
from tallyway.workspace import materialize, new_scratch_path

FACTORS, REG = Setting()

_log = logging.getLogger(__name__)


def fit_als(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    factors: int = FACTORS,
    reg: float = REG,
    blocks: int | None = None,
) -> DataFrame:
    """Train and save the ALS model, and return its user and movie factors."""
    train = standard_split(spark, data_dir).train
    model = models.fit_and_save(
        Store(spark, out_dir), train, Setting(factors, reg), blocks
    )
    return model.factors.select("side", "id", "factors")


def extend_als_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fold in unseen users and movies from new rating files so they can be scored without retraining.

    The first run trains a base model on all stored ratings and saves it in ``trained`` under ``out_dir``. Every run
    loads that model, extends it with the incoming files, and saves the result in ``out_dir`` itself.
    """
    data = DataFolder(spark, data_dir)
    store = Store(spark, out_dir)
    base_model = models.deployed_model(
        Store(spark, f"{store.path}/trained"), data.ratings
    )
    new_ratings = get_valid_rows(
        validate_lines(data.lines("rating_lines"), RATING_FIELDS)
    ).filter("rating IS NOT NULL")
    with store.commit():
        models.save_model(store, base_model.extend(new_ratings))
    return models.load_model(store).factors


def predict_als(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    factors: int = FACTORS,
    reg: float = REG,
) -> DataFrame:
    """Predict test ratings with the ALS model, dropping cold-start users and movies."""
    train, test = standard_split(spark, data_dir)
    return (
        models.model_of(train, out_dir, Setting(factors, reg))
        .predict(test)
        .withColumnRenamed("pred", "prediction")
    )


def recommend_als(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    factors: int = FACTORS,
    reg: float = REG,
) -> DataFrame:
    """Return each user's top ten unrated movies by ALS score."""
    train = standard_split(spark, data_dir).train
    model = models.model_of(train, out_dir, Setting(factors, reg))
    return vector_search.recommend(model.vectors("user"), model.vectors("movie"), train)


def similar_movies_als(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    factors: int = FACTORS,
    reg: float = REG,
    probes: int | None = None,
) -> DataFrame:
    """Return each movie's ten nearest neighbours by cosine similarity of ALS factors, for related-title lists.

    The search is exact unless ``probes`` limits the cells searched per movie; eight probes give near-complete recall.
    """
    model = models.model_of(
        standard_split(spark, data_dir).train, out_dir, Setting(factors, reg)
    )
    nearest = vector_search.nearest_by_cosine(model.vectors("movie"), probes=probes)
    return nearest.selectExpr(
        "a AS movie_id", "rank", "b AS similar_movie_id", "score AS cosine"
    )


def tune_als(
    spark: SparkSession,
    data_dir: str,
    *,
    factors: Sequence[int] = FACTOR_COUNTS,
    regs: Sequence[float] = REGULARISATIONS,
    blocks: int | None = None,
) -> DataFrame:
    """Return the cross-validated RMSE of each ALS hyperparameter combination, flagging the best one."""
    trainer = Trainer(standard_split(spark, data_dir).train, blocks=blocks)
    return _build_tuning_table(spark, trainer.cross_validate(grid_of(factors, regs)))


def select_als_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    factors: Sequence[int] = FACTOR_COUNTS,
    regs: Sequence[float] = REGULARISATIONS,
    blocks: int | None = None,
) -> DataFrame:
    """Tune ALS, refit and save the best model, and evaluate it on the test set."""
    train, test = standard_split(spark, data_dir)
    model, cv_errors = _tune_and_save(
        train, Store(spark, out_dir), grid_of(factors, regs), blocks
    )
    best_params = best_als_params(cv_errors)
    predictions = model.predict(test).withColumn("mean", lit(model.mean_rating))
    return predictions.agg(
        *_tuning_result_columns(best_params, cv_errors[best_params]),
        rmse("rating", "pred").alias("test_rmse"),
        rmse("rating", "mean").alias("mean_rmse"),
        count("*").alias("n"),
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    nearby: Neighborhood = Neighborhood(),
    factors: Sequence[int] = FACTOR_COUNTS,
    regs: Sequence[float] = REGULARISATIONS,
) -> DataFrame:
    """Return the test error and gain of the training-mean baseline, user-based CF and the tuned ALS model.

    The best hyperparameters are logged, and flagged in the ``tuning`` table next to the saved model.
    """
    train, test = standard_split(spark, data_dir)
    model, _ = _tune_and_save(train, Store(spark, out_dir), grid_of(factors, regs))
    neighbor_lists = nearby.lists(train)
    return evaluation.compare_models(
        {
            evaluation.BASELINE: evaluation.predict_baseline(train, test),
            "user_cf": neighbors.predict_user_cf(train, test, neighbor_lists),
            "als": model.predict(test),
        }
    )


def evaluate_random_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    nearby: Neighborhood = Neighborhood(),
    factors: Sequence[int] = FACTOR_COUNTS,
    regs: Sequence[float] = REGULARISATIONS,
) -> DataFrame:
    """Evaluate all three models on a random split; return each rating with its subset and, if held out, predictions.

    Uses the split that ``train_test_split`` saved in ``split_dir`` if given, or else creates and saves one. The
    ``errors`` table holds each model's test error and gain, and ``tuning`` flags the best ALS hyperparameters.
    """
    out_dir = out_dir or new_scratch_path(spark)
    if split_dir is None:
        split = baselines.train_test_split(
            spark, data_dir, out_dir, test_share=test_share, seed=seed
        )
    else:
        split = Store(spark, split_dir).read("split")
    store = Store(spark, out_dir)
    id_columns = ["user_id", "movie_id"]
    train, test = evaluation.hold_out(split, col("subset") == "test")
    model, _ = _tune_and_save(train, store, grid_of(factors, regs))
    neighbor_lists = nearby.lists(train)
    cf_preds = materialize(
        neighbors.predict_user_cf(train, test, neighbor_lists).withColumnRenamed(
            "pred", "cf_pred"
        )
    )

    is_rated_test = expr("subset = 'test' AND rating IS NOT NULL")
    preds = evaluation.predict_baseline(
        train, split.filter(is_rated_test)
    ).withColumnRenamed("pred", "baseline_pred")
    preds = lookup_join(
        preds, cf_preds, [*id_columns, "rating"], "left", same_keys=test
    )
    preds = model.predict(preds, keep_unseen=True).withColumnRenamed("pred", "als_pred")
    columns = {
        evaluation.BASELINE: "baseline_pred",
        "user_cf": "cf_pred",
        "als": "als_pred",
    }
    with store.commit():
        store.replace(
            "predictions",
            split.filter(~is_rated_test).unionByName(preds, allowMissingColumns=True),
        )
        saved_df = store.read("predictions")
        scored = {
            name: saved_df.selectExpr("rating", f"{column} AS pred").dropna()
            for name, column in columns.items()
        }
        store.replace("errors", evaluation.compare_models(scored))
    return saved_df


def compare_models_same_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models on only the test rows that user-based CF, and therefore every model, can predict."""
    train, test = standard_split(spark, data_dir)
    cf_preds = materialize(
        neighbors.predict_user_cf(train, test, neighbors.top_neighbors(train))
    )
    common_test_rows = cf_preds.drop("pred")
    return evaluation.compare_models(
        {
            evaluation.BASELINE: evaluation.predict_baseline(train, common_test_rows),
            "user_cf": cf_preds,
            "als": Trainer(train).fit().predict(common_test_rows),
        }
    )


def compare_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision@10 and recall@10 for three recommenders, as low rating error need not mean useful rankings."""
    train, test = standard_split(spark, data_dir)
    recommendations = {
        "most_rated": vector_search.recommend_popular(train),
        "user_cf": neighbors.recommend_user_cf(train, neighbors.top_neighbors(train)),
        "als": recommend_als(spark, data_dir),
    }
    return evaluation.compare_recommendations(recommendations, test)


def stream_als_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track a saved model's error on each incoming rating file. The first run trains it on the stored ratings."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark)
    model = models.deployed_model(Store(spark, f"{out_dir}/model"), data.ratings)
    incoming = get_valid_rows(
        validate_lines(data.stream("rating_lines"), RATING_FIELDS)
    )
    return rating_streams.model_errors(incoming, model, f"{out_dir}/errors").catch_up()


def _tune_and_save(
    train: DataFrame,
    store: Store,
    param_grid: Sequence[Setting],
    blocks: int | None = None,
) -> tuple[FactorModel, dict[Setting, float | None]]:
    trainer = Trainer(train, blocks=blocks)
    cv_errors = trainer.cross_validate(param_grid)
    best_params = best_als_params(cv_errors)
    _log.info(
        "Cross-validation chose %d factors and a regularisation of %g", *best_params
    )
    with store.commit():
        models.save_model(store, trainer.fit(best_params), train)
        store.replace("tuning", _build_tuning_table(store.spark, cv_errors))
    return models.load_model(store), cv_errors


def _build_tuning_table(
    spark: SparkSession, errors: dict[Setting, float | None]
) -> DataFrame:
    best_params = best_als_params(errors)
    rows = (
        struct(
            *_tuning_result_columns(params, cv_rmse),
            lit(params == best_params).alias("is_best"),
        )
        for params, cv_rmse in errors.items()
    )
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def _tuning_result_columns(params: Setting, cv_rmse: float | None) -> list[Column]:
    return [
        lit(params.factors).alias("factors"),
        lit(float(params.reg)).alias("reg"),
        lit(cv_rmse).cast("double").alias("cv_rmse"),
    ]
