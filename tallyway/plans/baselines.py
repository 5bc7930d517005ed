"""Jobs that split the ratings into training and test sets and evaluate the baseline predictors."""

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators import evaluation
from tallyway.operators.evaluation import SEED, TEST_SHARE, TrainTestSplit
from tallyway.sources.folder import DataFolder
from tallyway.sources.store import Store


def standard_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Return the train/test split shared by all rating jobs, so that their error metrics are comparable."""
    return evaluation.hold_out(DataFolder(spark, data_dir).ratings())


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED
) -> DataFrame:
    """Randomly hold out ``test_share`` of the ratings (20% by default) and persist the split for downstream jobs."""
    store = Store(spark, out_dir)
    with store.commit():
        store.replace(
            "split",
            evaluation.train_test_split(
                DataFolder(spark, data_dir).ratings(), test_share, seed
            ),
        )
    return store.read("split")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating."""
    return evaluation.global_mean(standard_split(spark, data_dir).train)


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating per user."""
    return evaluation.user_means(standard_split(spark, data_dir).train)


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating per movie."""
    return evaluation.item_means(standard_split(spark, data_dir).train)


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean training rating for every test row."""
    return evaluation.predict_baseline(*standard_split(spark, data_dir))


def mean_predictor_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the global, user and movie mean predictors."""
    return evaluation.mean_predictor_errors(*standard_split(spark, data_dir))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows whose user or movie is missing from training, which no factor model can score."""
    return evaluation.cold_start_report(*standard_split(spark, data_dir))


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie bias terms on the training ratings."""
    return evaluation.fit_rating_biases(standard_split(spark, data_dir).train)
