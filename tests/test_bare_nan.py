"""A bare NaN in a feed line is null; the same letters in a string are text."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.functions.titles import title_key


def test_wide_blanks_are_no_part_of_a_title_key(spark):
    assert spark.createDataFrame([("甲　乙 丙 丁",)], "t string").select(title_key("t", [])).first()[0] == "甲乙丙丁"
