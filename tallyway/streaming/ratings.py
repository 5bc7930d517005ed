"""Incrementally compute movie statistics and model errors from a stream of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, sqrt, try_divide, when

from tallyway.operators.als import FactorModel
from tallyway.operators.catalog import item_rating_stats
from tallyway.sources.store import Merge, Store
from tallyway.streaming.jobs import StreamJob, stream_to_store, stream_to_table

_ERROR_SUMS_MERGE = Merge(
    ["file_name"], summed=["scored", "cold", "model_error", "mean_error"]
)


def item_stats(ratings: DataFrame, path: str | None = None) -> StreamJob:
    """Maintain each movie's rating count and mean, upserting only the movies that changed in each batch."""
    return stream_to_table(
        item_rating_stats(ratings),
        path,
        "stats",
        Merge(["movie_id"], latest_by=["rating_cnt"]),
    )


def model_errors(
    ratings: DataFrame, model: FactorModel, path: str | None = None
) -> StreamJob:
    """Track the RMSE of the model and of its mean-rating baseline for each ``file_name``.

    ``cold`` counts cold-start ratings, whose user or movie the model has not seen. Retrain when that count
    grows or the model's error approaches the baseline's.
    """
    store = Store(ratings.sparkSession, path)

    def process_batch(batch: DataFrame) -> None:
        has_prediction = isnotnull("pred")
        errors = model.predict(batch, keep_unseen=True).select(
            "file_name",
            has_prediction.cast("int").alias("scored"),
            (~has_prediction).cast("int").alias("cold"),
            F.pow(col("pred") - col("rating"), 2).alias("model_error"),
            when(
                has_prediction, F.pow(lit(model.mean_rating) - col("rating"), 2)
            ).alias("mean_error"),
        )
        store.upsert("errors", _ERROR_SUMS_MERGE(errors), _ERROR_SUMS_MERGE)

    def finish() -> DataFrame:
        sums = store.read(
            "errors",
            "file_name string, scored long, cold long, model_error double, mean_error double",
        )
        rmse_cols = (
            sqrt(try_divide(f"{name}_error", "scored")).alias(f"{name}_rmse")
            for name in ("model", "mean")
        )
        return sums.select("file_name", "scored", "cold", *rmse_cols)

    return stream_to_store(
        ratings.filter("rating IS NOT NULL"), store, process_batch, finish
    )
