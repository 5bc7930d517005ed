"""Expressions for splitting single-line CSV records and strictly parsing their fields.

Spark's CSV reader pads short rows, truncates long ones and accepts ``nan`` or ``1d`` as numbers. Deliveries
are validated against exact field counts and strict formats, so these expressions are used instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from tallyway.functions.columns import ColumnOrName, as_column
from tallyway.functions.numbers import all_finite

# A field is quoted only if it starts with a quote. Quoting ends at the closing quote or the end of the line.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES})?[^,]*+)'
_QUOTED_PART = rf'\A"({_INSIDE_QUOTES})"?'

# Lines in which quotes appear only as pairs enclosing an entire field.
_SIMPLY_QUOTED_LINE = r'\A(?:,(?:"[^"]*+"|[^",]*+))*+\z'
_SIMPLY_QUOTED_FIELD = r',"?+((?<=")[^"]*+|[^,]*+)"?+'

_INTEGER = r"\A *[+-]?\d++ *\z"
_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_TIME = r"\A *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)? *\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into string fields. Most lines take one of two fast paths equivalent to the general case."""
    line = as_column(line)
    prefixed = concat(lit(","), line)
    return (
        when(~line.contains('"'), split(line, ",", -1))
        .when(
            prefixed.rlike(_SIMPLY_QUOTED_LINE),
            regexp_extract_all(prefixed, lit(_SIMPLY_QUOTED_FIELD), 1),
        )
        .otherwise(
            transform(
                regexp_extract_all(prefixed, lit(_FIELD_AFTER_COMMA), 1), _unquote
            )
        )
    )


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape ``""`` inside them. Text after the closing quote is kept as is."""
    unescaped = replace(regexp_extract(field, _QUOTED_PART, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, _QUOTED_PART, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_value(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty or invalid.

    Numbers and timestamps may have surrounding spaces. Doubles must be finite, and timestamps are parsed as UTC.
    """
    text = as_column(text)
    match data_type:
        case StringType():
            return when(text != "", text)
        case IntegralType():
            return when(text.rlike(_INTEGER), text.try_cast(data_type))
        case DoubleType():
            number = text.try_cast(data_type)
            return when(text.rlike(_DECIMAL) & all_finite(number), number)
        case TimestampType():
            return when(
                text.rlike(_TIME), concat(trim(text), lit("Z")).try_cast(data_type)
            )
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")
