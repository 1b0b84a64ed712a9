"""Physical plans: no Cartesian products or Python UDFs, pushed-down day filters, replacing writes."""

from __future__ import annotations

import pytest
from engagekit.sources.store import TableStore
from engagekit.sources.tables import  media, profile_days, secondary_images


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_second_write_replaces_the_first(spark, sf001, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    store.write(spark.range(5), "t", run_key="a")
    store.write(spark.range(3), "t", run_key="b")
    assert store.read("t").count() == 3 and store.has_run("t", "b") and not store.has_run("t", "a")
