"""Physical plans: no Python on executors outside page parsing and title normalising."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from shelfline.plans import cleaning_jobs as CJ
from shelfline.plans import star_jobs as SJ

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF",
                "FlatMapGroupsInPandas")

JVM_ONLY = {
    "clean_catalog": CJ.clean_catalog, "tolerant_parse": CJ.tolerant_parse,
    "cleaning_audit": CJ.cleaning_audit, "book_ids": CJ.book_ids,
    "category_dimension": CJ.category_dimension, "latest_listing_state": CJ.latest_listing_state,
    "price_changes": CJ.price_changes, "late_rows_report": CJ.late_rows_report,
    "q1_top_priced": SJ.q1_top_priced, "q3_price_range": SJ.q3_price_range,
    "q4_rating_in": SJ.q4_rating_in, "q5_top_n_sql": SJ.q5_top_n_sql,
    "q5_top_n_dataframe": SJ.q5_top_n_dataframe, "multi_key_sort": SJ.multi_key_sort,
    "top_priced_per_category": SJ.top_priced_per_category,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_on_executors(spark, name):
    plan = _plan(JVM_ONLY[name](spark, tables_dir("sf0.01")))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_top_ten_per_category_limits_before_the_shuffle(spark):
    plan = _plan(SJ.q5_top_n_sql(spark, tables_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 2


def test_filters_reach_the_scan(spark):
    plan = _plan(SJ.q1_top_priced(spark, tables_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(rating,4)" in plan and "EqualTo(in_stock,1)" in plan


def test_redelivered_copies_combine_before_the_shuffle(spark):
    plan = _plan(CJ.tolerant_parse(spark, tables_dir("sf0.01")))
    assert "partial_first" in plan
