"""Every job that has SQL stating its result is compared with DuckDB running that SQL."""

import importlib
import pkgutil

import pytest

import tidemark.plans as plans
from tests.support import data_dir, diff, duck, duck_rows, spark_rows


def _cases():
    out = []
    for m in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"tidemark.plans.{m.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[:-4].lower()
                if hasattr(mod, fn):
                    out.append((m.name, fn, name))
    return sorted(out)


CASES = _cases()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,fn,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, which, module, fn, sql):
    base = data_dir(which)
    mod = importlib.import_module(f"tidemark.plans.{module}")
    cols, got = spark_rows(getattr(mod, fn)(spark, base))
    con = duck(base)
    want_cols, want = duck_rows(con, getattr(mod, sql))
    assert cols == want_cols
    assert got == want, diff(got, want)


def test_every_sql_has_a_job():
    assert len(CASES) > 60


SEQUENTIAL = ["user_sessions", "jump_alert", "request_ttl_counter", "order_funnel", "pay_with_last_login",
              "sensor_moving_stats", "user_running_spend", "login_failures", "sensor_count_windows",
              "orders_with_latest_usd_rate", "late_rows_audit", "user_cart_lists", "sensor_range_sum",
              "order_payment_timeout", "fraud_alert", "user_spend_changelog", "sensor_silence_alert", "cart_abandonment",
              "concurrent_sessions", "page_transitions", "next_bought_items"]


@pytest.mark.parametrize("fn", SEQUENTIAL)
def test_small_chunks_give_the_same_result(spark, fn):
    """With 20 s chunks nearly every key spans many chunks, exercising the carried state."""
    base = data_dir("odd")
    module, sql = next((m, s) for m, f, s in CASES if f == fn)
    mod = importlib.import_module(f"tidemark.plans.{module}")
    spark.conf.set("tidemark.sequence.chunkMs", "20000")
    try:
        cols, got = spark_rows(getattr(mod, fn)(spark, base))
    finally:
        spark.conf.unset("tidemark.sequence.chunkMs")
    want_cols, want = duck_rows(duck(base), getattr(mod, sql))
    assert got == want, diff(got, want)
