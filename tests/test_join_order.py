"""Long lists of words are joined last, or compared before anything else is joined."""

from __future__ import annotations

import re

from askroute.operators import tags
from askroute.sources import tables
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def _tables(spark):
    folder = data_dir("sf0.001")
    return tables.history(spark, folder), tables.experts(spark, folder), tables.questions(spark, folder)


def test_no_later_join_carries_the_words(spark):
    plan = _plan(tags.labelled_heuristic_features(*_tables(spark)))
    tag_join = next(i for i, line in enumerate(plan) if "Join LeftOuter" in line and "_expert_tag#" in line)
    assert not any("u_profile_words" in line for line in plan[:tag_join])
