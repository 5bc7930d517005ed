"""Column expressions for movies and their star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, split, sqrt

from tallyway.functions.columns import ColumnOrName, as_column

STAR_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))


def on_star_scale(rating: Column) -> Column:
    return rating.isin(*STAR_SCALE)


def split_genres(genres: ColumnOrName) -> Column:
    """Split a pipe-delimited genre string, keeping tokens verbatim, including empty and duplicate ones."""
    return split(genres, r"\|", -1)


def is_held_out(
    user_id: ColumnOrName = "user_id", movie_id: ColumnOrName = "movie_id"
) -> Column:
    """Check whether a (user, movie) pair belongs to the 20% test split.

    The split uses plain arithmetic so it is reproducible across jobs and engines: ``7919*user + 104729*movie +
    user*movie``, modulo 10007, must be divisible by 5. IDs are reduced modulo 10007 first to avoid 64-bit overflow.
    """
    user, movie = (pmod(key, lit(10007)).cast("long") for key in (user_id, movie_id))
    return (7919 * user + 104729 * movie + user * movie) % 10007 % 5 == 0


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Aggregate function: return the root mean squared error over rows with a prediction, or null if there are none."""
    return sqrt(avg(F.pow(as_column(predicted) - as_column(actual), 2)))
