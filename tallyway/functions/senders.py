"""Resolve the sender name used to aggregate chat messages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, isnull, lit, nullif, when

from tallyway.functions.columns import ColumnOrName, as_column

# Placeholder for messages with no sender, and the prefix added to the ID of a sender with no name.
UNKNOWN_SENDER = "unknown"
FALLBACK_NAME_PREFIX = "user_"


def sender_name(
    sender_id: ColumnOrName, username: ColumnOrName, first_name: ColumnOrName
) -> Column:
    """Return the username, falling back to the first name, then the prefixed ID. Empty names count as missing."""
    candidates = (nullif(name, lit("")) for name in (username, first_name))
    fallback_name = concat(
        lit(FALLBACK_NAME_PREFIX), as_column(sender_id).cast("string")
    )
    return when(isnull(sender_id), UNKNOWN_SENDER).otherwise(
        coalesce(*candidates, fallback_name)
    )
