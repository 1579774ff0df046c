"""Plan shape: pushdown, partial top-1 before the shuffle, no Python or products."""

import pytest

from touchline.operators import mart as M
from touchline.operators import touch as T
from touchline.sources.tables import read_inputs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return read_inputs(spark, sf001)


def test_last_touch_ranks_partially_before_shuffle(inputs):
    text = plan_text(T.last_touch(inputs.sessions))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "PushedFilters: [In(medium" in text


def test_mart_scans_sessions_once_and_has_no_python(inputs):
    text = plan_text(M.campaign_mart(inputs.sessions, inputs.leads, inputs.ad_feeds))
    assert text.count("sessions.parquet") == 1
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
