"""A stored warehouse through rebuilds, later loads, withdrawals, new taxonomies, merged parts and bad files."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import star
from ledgerflow.operators.clean import clean_bronze
from ledgerflow.plans import incremental, warehouse
from ledgerflow.plans.common import taxonomy
from ledgerflow.sources.tables import read_table


def rows(df):
    return sorted(map(str, df.collect()))


def same_tables(store, silver, tax):
    want = dict(star.build_star_schema(silver, tax).items())
    for name in schemas.WAREHOUSE_TABLES:
        assert rows(store.read(name)) == rows(want[name].select(store.read(name).columns)), name


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    return root, read_table(spark, root, "bronze_txn"), taxonomy(spark, root)


def test_rows_survive_a_rebuild_later_loads_and_a_merge(spark, lake, tmp_path):
    root, bronze, tax = lake
    part = F.abs(F.xxhash64("file_path")) % 3
    out = str(tmp_path / "w")
    warehouse.rebuild(bronze.where(part == 0), tax, out)
    store = incremental.IncrementalWarehouse(spark, out)
    rebuilt = store.read("transaction_fact").collect()
    incremental.incremental_gold(bronze.where(part < 2), None, tax, store)
    facts = incremental.incremental_gold(bronze, None, tax, store)
    assert set(rebuilt) <= set(facts.collect())
    assert rows(facts.select("transaction_id")) == rows(star.build_transaction_fact(clean_bronze(bronze)).select("transaction_id"))
    marks = store.ledger()
    assert marks.count() == 2 * bronze.select("file_path").distinct().count() == marks.select("file_path", "stage").distinct().count()
    before = {name: rows(store.read(name)) for name in schemas.WAREHOUSE_TABLES}
    parts = len(store.store.parts("transaction_fact"))
    store.compact()
    assert parts == 3 and len(store.store.parts("transaction_fact")) == 2
    incremental.incremental_gold(bronze, None, tax, store)  # nothing is left to load
    assert before == {name: rows(store.read(name)) for name in schemas.WAREHOUSE_TABLES}
    warehouse.rebuild(bronze, tax, out)
    same_tables(store, clean_bronze(bronze), tax)


def test_a_load_reads_no_stored_table_and_is_invisible_until_it_ends(spark, lake, tmp_path, monkeypatch):
    _, bronze, tax = lake
    store = incremental.IncrementalWarehouse(spark, str(tmp_path / "w"))
    half = F.xxhash64("file_path") % 2 == 0
    store.load(clean_bronze(bronze.where(half)), tax, "a")
    before = {name: rows(store.read(name)) for name in schemas.WAREHOUSE_TABLES}
    with monkeypatch.context() as m:  # stop between the fact table and the bridge
        write = incremental.write_parquet

        def broken(df, path, *rest):
            if "bridge" in path:
                raise OSError("stopped")
            return write(df, path, *rest)

        m.setattr(incremental, "write_parquet", broken)
        m.setattr(store, "read", None)
        with pytest.raises(OSError):
            store.load(clean_bronze(bronze.where(~half)), tax, "b")
    assert before == {name: rows(store.read(name)) for name in schemas.WAREHOUSE_TABLES}
    store.load(clean_bronze(bronze.where(~half)), tax, "b")
    same_tables(store, clean_bronze(bronze), tax)


def test_withdrawn_files_leave_no_trace(spark, lake, tmp_path):
    _, bronze, tax = lake
    store = incremental.IncrementalWarehouse(spark, str(tmp_path / "w"))
    gone = F.xxhash64("file_path") % 3 == 0
    incremental.incremental_gold(bronze.where(F.col("arrival_seq") % 2 == 0), None, tax, store)
    for _ in range(2):
        store.withdraw(bronze.where(gone).select("file_path").distinct())
        same_tables(store, clean_bronze(bronze.where((F.col("arrival_seq") % 2 == 0) & ~gone)), tax)
    incremental.incremental_gold(bronze.where(gone & (F.col("arrival_seq") % 2 == 0)), None, tax, store)
    assert store.checked().where(gone).isEmpty()


def test_a_withdrawal_moves_no_stored_rows(spark, lake, tmp_path, monkeypatch):
    _, bronze, tax = lake
    store, plans = incremental.IncrementalWarehouse(spark, str(tmp_path / "w")), []
    store.load(clean_bronze(bronze), tax, "a")
    large = str(tmp_path / "large")  # far more landed rows than a join would send to all tasks
    bronze.select("file_path", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("n"), F.uuid().alias("u")).write.parquet(large)
    files = spark.read.parquet(large).where(F.xxhash64("file_path") % 3 == 0).select("file_path").distinct()
    write = incremental.write_parquet

    def kept(df, path, *rest):
        if "checked" in path:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path, *rest)

    monkeypatch.setattr(incremental, "write_parquet", kept)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        store.withdraw(files)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
