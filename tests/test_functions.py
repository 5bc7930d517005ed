import csv
from datetime import UTC, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampType,
)

from tallyway.functions.csv_fields import parse_value, split_fields
from tallyway.functions.numbers import epoch_seconds, floor_to, round_measures
from tallyway.functions.ratings import is_held_out, split_genres
from tallyway.functions.senders import sender_name


def evaluate(spark, rows, schema, expression):
    return (
        spark.createDataFrame(rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_half_even_rounding_matches_numpy_on_ties(spark):
    ties = spark.range(5000).select(
        round_measures((2 * col("id") + 1) / 2000, "half_even")
    )
    assert (
        ties.toArrow().column(0).to_pylist()
        == np.round((2 * np.arange(5000) + 1) / 2000, 3).tolist()
    )


def test_half_up_rounds_ties_up_across_rating_scale(spark):
    rounded = round_measures((2 * col("id") + 1) / 2000, "half_up")
    assert spark.range(5000).filter(rounded != (col("id") + 1) / 1000).isEmpty()


def test_timestamps_are_floored_before_and_after_epoch(spark):
    minute = floor_to(epoch_seconds(timestamp_millis("ms")), 60)
    assert evaluate(spark, [(-1,), (0,), (59_999,), (60_000,)], "ms long", minute) == [
        -60,
        0,
        0,
        60,
    ]


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('",a\\', repeat=length)
    ]
    actual = evaluate(
        spark, [(line,) for line in lines], "line string", split_fields("line")
    )
    assert actual == [next(csv.reader([line])) for line in lines]


@pytest.mark.parametrize(
    "data_type, valid, invalid",
    [
        (
            IntegerType(),
            {" +7 ": 7, "-0": 0, "007": 7},
            ["", " ", "1.0", "1e3", "2147483648", "\t1", "٣"],
        ),
        (LongType(), {"-9223372036854775808": -(2**63)}, ["9223372036854775808", "1L"]),
        (
            DoubleType(),
            {"5.": 5.0, " -.5E+1": -5.0},
            ["nan", "Infinity", "1e999", "1,5", "1f", "0x1p3", ".", "1e"],
        ),
        (
            TimestampType(),
            {
                " 2024-02-29 23:59:59.5 ": datetime(
                    2024, 2, 29, 23, 59, 59, 500_000, UTC
                )
            },
            [
                "2023-02-29 00:00:00",
                "2023-01-01",
                "2023-01-01T00:00:00",
                "2023-01-01 24:00:00",
                "2023-1-1 00:00:00",
            ],
        ),
    ],
    ids=["int", "long", "double", "timestamp"],
)
def test_values_are_parsed_strictly(spark, data_type, valid, invalid):
    actual = evaluate(
        spark,
        [(text,) for text in [*valid, *invalid]],
        "text string",
        parse_value("text", data_type),
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_unsupported_options_raise(spark):
    with pytest.raises(TypeError, match="boolean"):
        parse_value("text", BooleanType())
    with pytest.raises(ValueError, match="half_down"):
        round_measures("value", "half_down")


def test_sender_name_falls_back_on_null_or_empty_names(spark):
    senders = [
        (7, "kit", "Kim"),
        (7, "", "Kim"),
        (7, None, ""),
        (None, "kit", "Kim"),
        (7, " ", "Kim"),
    ]
    names = evaluate(
        spark,
        senders,
        "id long, username string, first string",
        sender_name("id", "username", "first"),
    )
    assert names == ["kit", "Kim", "user_7", "unknown", " "]


def test_split_genres_preserves_empty_and_duplicate_tokens(spark):
    actual = evaluate(
        spark, [("A||A| b|",), ("",), (None,)], "genres string", split_genres("genres")
    )
    assert actual == [["A", "", "A", " b", ""], [""], None]


def test_hold_out_rule_is_exact_for_64_bit_ids(spark):
    pairs = list(product([-(2**63), -77, 0, 5, 10_007, 2**40 + 3, 2**63 - 1], repeat=2))
    expected = [
        (7919 * user_id + 104729 * movie_id + user_id * movie_id) % 10007 % 5 == 0
        for user_id, movie_id in pairs
    ]
    assert (
        evaluate(spark, pairs, "user_id long, movie_id long", is_held_out()) == expected
    )
