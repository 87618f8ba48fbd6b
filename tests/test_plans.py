"""Physical plans: filters reach the scan, columns are pruned, no cartesian products."""

import re

import pytest

from tests.support import data_dir
from tidemark.plans import behavior, orders, products, sensors, weblogs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_scan_pushes_filters_and_prunes_columns(spark):
    df = products.product_filtered_scan(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters" in plan and "IsNotNull(title)" in plan and "In(category_id" in plan
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "brand" not in read and "updated_at" not in read


@pytest.mark.parametrize("job", [behavior.hot_items, orders.pay_buy_interval_join, orders.order_value_in_base_currency,
                                 sensors.rising_alert, weblogs.user_sessions, weblogs.web_log_line_numbers])
def test_no_cartesian_product(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job,most", [(behavior.hot_items, 1), (behavior.cumulative_daily_traffic, 3), (orders.order_value_in_base_currency, 3),
                                      (orders.order_payment_timeout, 2), (sensors.rising_alert, 6)])
def test_number_of_shuffles(spark, job, most):
    plan = _plan(job(spark, data_dir("sf0.001"))).split("== Initial Plan ==")[-1]
    assert len(re.findall(r"(?<!Broadcast)Exchange ", plan)) <= most
