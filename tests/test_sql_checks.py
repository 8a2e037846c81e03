"""Each job's result equals its SQL statement, on the odd-rows lake and a small lake."""

import os

import pytest

from ledgerflow.plans.sql import oracle_queries
from tests.compare import diff, duck, job, spark_rows, sql_rows

NAMES = sorted(oracle_queries())
SMALL = ["clean_bronze_to_silver", "silver_rejects", "keyword_labels", "build_transaction_fact",
         "build_category_bridge", "build_dim_category", "user_address_history",
         "spend_by_category_month", "embedding_labels", "incremental_gold_load"]


@pytest.fixture(scope="module")
def odd_con(data_dir):
    return duck(os.path.join(data_dir, "odd"))


@pytest.fixture(scope="module")
def small_con(data_dir):
    return duck(os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, data_dir, odd_con, name):
    root = os.path.join(data_dir, "odd")
    got = spark_rows(job(name)(spark, root))
    want = sql_rows(odd_con, oracle_queries()[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", SMALL)
def test_matches_sql_on_small_lake(spark, data_dir, small_con, name):
    root = os.path.join(data_dir, "sf0.001")
    got = spark_rows(job(name)(spark, root))
    want = sql_rows(small_con, oracle_queries()[name])
    assert got == want, diff(got, want)
