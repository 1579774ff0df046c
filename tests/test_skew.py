"""Hot keys: split joins give the same rows as plain ones."""

import pytest

from tests.oracle import assert_same, duck
from touchline.operators import mart as M
from touchline.operators import touch as T
from touchline.operators.spend import spend_by_key
from touchline.plans.sql import reference_sql
from touchline.sources.tables import read_inputs


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return read_inputs(spark, odd_dir), duck(odd_dir)


@pytest.mark.parametrize("threshold", [1, 2])
def test_split_cohort_join_matches_sql(odd, threshold):
    from touchline.plans import traffic

    inputs, con = odd
    cohorts = traffic.cohort_conversion(inputs.sessions, inputs.leads, hot_key_rows=threshold)
    assert_same(cohorts, con, reference_sql("cohort_conversion"))


@pytest.mark.parametrize("threshold", [1, 2])
def test_split_first_click_join_matches_sql(odd, threshold):
    from touchline.plans import touch_models

    inputs, con = odd
    credited = touch_models.first_paid_click_attribution(inputs.sessions, inputs.leads, hot_key_rows=threshold)
    assert_same(credited, con, reference_sql("first_paid_click_attribution"))


def test_results_do_not_depend_on_partitioning(odd):
    inputs, _ = odd
    base = M.campaign_mart(inputs.sessions, inputs.leads, inputs.ad_feeds)
    shuffled = M.campaign_mart(inputs.sessions.repartition(13), inputs.leads.repartition(5), inputs.ad_feeds)
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)
