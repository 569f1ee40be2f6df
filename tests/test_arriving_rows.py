"""Arriving staged files are parsed once and merged in levels, with the result of one batch."""

from __future__ import annotations

import os

import pytest
from flatload.spec import TRANSFER_ORDER as SPEC
from flatload.streaming import feeds, staged_files


@pytest.mark.parametrize("batches, sets", [(0, []), (1, [(0, 0)]), (23, [(1, 9), (1, 19), (0, 20), (0, 21), (0, 22)]), (100, [(2, 99)])])
def test_few_sets_cover_all_batches(batches, sets):
    assert staged_files.covering_sets(batches) == sets


def test_last_batch_is_found(spark, scratch):
    assert feeds.last_batch(spark, scratch) == -1
    for i in range(6):
        feeds.write_batch(spark.range(1), scratch, i)
        assert feeds.last_batch(spark, scratch) == i
