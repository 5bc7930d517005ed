"""Tests for physical plans: scans, shuffles and JVM-only execution."""

import re

import pytest

from tallyway.plans import chat, trips
from tests.support import get_executed_plan


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "PushedFilters: [IsNotNull(" in get_executed_plan(
        trips.route_distances(spark, small_dir)
    )


def test_spatial_join_uses_native_equi_join(spark, small_dir):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_executed_plan(trips.zone_flows(spark, small_dir)),
    )


def test_payload_is_parsed_once(spark, small_dir):
    assert (
        get_executed_plan(chat.message_lateness(spark, small_dir)).count("from_json")
        == 1
    )
