import pyarrow as pa
import pytest

from tests.support import assert_same_table

TABLE = {"key": ["a", "a", None], "value": [1.0, 1.0, None]}


def test_assert_same_table_ignores_row_order_and_float_rounding():
    assert_same_table(
        pa.table(TABLE),
        pa.table({"key": [None, "a", "a"], "value": [None, 1 - 1e-13, 1.0]}),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"key": ["a", "a ", None]},
        {"key": ["a", None, None], "value": [1.0, None, None]},
        {"key": ["a", None], "value": [1.0, None]},
        {"value": [1.0, 1.000001, None]},
        {"value": [1.0, 1.0, float("nan")]},
        {"value": [1, 1, None]},
    ],
)
def test_assert_same_table_detects_value_row_count_and_type_mismatches(change):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table(TABLE), pa.table(TABLE | change))
