"""Incremental Silver and Gold loads driven by the file ledger.

The ledger holds one row per (file_path, stage) a stage has finished.  A
stage picks the landed files it has no row for (an anti join on the path,
after counting rows per file so only one row per file is shuffled), loads
them and adds their ledger rows.  All rows of a load become valid in one step
(see :mod:`ledgerflow.sources.manifest`), so a failure at any point leaves the
tables as they were, and a replay repeats nothing.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerflow import schemas
from ledgerflow.operators import star
from ledgerflow.operators.clean import checked_rows, clean_bronze, kept_of, rejects_of, silver_rejects
from ledgerflow.operators.merge import FIRST_SEEN, earliest_rows, insert_if_absent
from ledgerflow.operators.star import GoldTables
from ledgerflow.operators.taxonomy import Taxonomy
from ledgerflow.plans import common
from ledgerflow.plans.warehouse import (BASE, BRONZE_TO_SILVER, PRIMARY_KEYS, SILVER_TO_GOLD, STAGES, conform,
                                        ledger_rows, write_parquet)
from ledgerflow.session import new_run_dir
from ledgerflow.sources.manifest import TableSet
from ledgerflow.sources.tables import read_table, table_path


def files_of(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))


def marked(ledger: DataFrame, stage: str) -> DataFrame:
    return ledger.where(F.col("stage") == stage).select("file_path").distinct()


def unprocessed_files(bronze: DataFrame, ledger: DataFrame, stage: str) -> DataFrame:
    """Landed files (with their row counts) that ``stage`` has not marked."""
    return files_of(bronze).join(marked(ledger, stage), "file_path", "left_anti")


def pending_files(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files validated into Silver but not yet loaded into the warehouse."""
    return (files_of(bronze)
            .join(marked(ledger, BRONZE_TO_SILVER), "file_path", "left_semi")
            .join(marked(ledger, SILVER_TO_GOLD), "file_path", "left_anti"))


def rows_of(bronze: DataFrame, files: DataFrame) -> DataFrame:
    return bronze.join(files.select("file_path"), "file_path", "left_semi")


def load_id_of(files: DataFrame) -> str | None:
    """A stable id for a set of files, which replays of the same load share; None for no files.

    An order-independent digest (count and sum of 64-bit path hashes),
    combined map-side, so only one row reaches the driver.
    """
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("file_path").cast("decimal(38,0)")).alias("h")).first()
    if not row["n"]:
        return None
    text = f"{row['n']}:{row['h']}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


# -- Silver -------------------------------------------------------------------

def incremental_silver_load(bronze: DataFrame, ledger: DataFrame, out_dir: str) -> DataFrame:
    """Validate unmarked files into the tables under ``out_dir`` and mark them.

    Silver rows, rejects and ledger marks (also of files whose rows all fail)
    become valid together.  Marks of earlier loads into ``out_dir`` count too,
    so a rerun loads nothing.  Returns the Silver rows of this load;
    :func:`loaded_silver` reads those of all.
    """
    spark, store = bronze.sparkSession, TableSet(bronze.sparkSession, out_dir)
    files = unprocessed_files(bronze, stored_ledger(spark, ledger, out_dir), BRONZE_TO_SILVER).persist()
    load_id = load_id_of(files)
    if load_id is None:
        return spark.createDataFrame([], schemas.SILVER_TXN)
    rows = rows_of(bronze, files)
    paths = {name: store.new_part(name, load_id) for name in ("silver", "silver_rejects", "ledger")}
    write_parquet(clean_bronze(rows), paths["silver"], schemas.SILVER_TXN)
    write_parquet(silver_rejects(rows), paths["silver_rejects"], schemas.SILVER_REJECT)
    write_parquet(ledger_rows(files, [BRONZE_TO_SILVER]), paths["ledger"], schemas.FILE_LEDGER)
    store.put(paths, load_id)
    files.unpersist()
    return spark.read.schema(schemas.SILVER_TXN).parquet(paths["silver"])


def stored_rows(store: TableSet, table: str, schema: StructType) -> DataFrame:
    """The rows of all valid parts of a table."""
    paths = [*store.parts(table).values()]
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def loaded_silver(spark: SparkSession, out_dir: str) -> DataFrame:
    """Silver rows of every finished load; what an interrupted one has written isn't read."""
    return stored_rows(TableSet(spark, out_dir), "silver", schemas.SILVER_TXN)


def stored_ledger(spark: SparkSession, base: DataFrame | None, out_dir: str) -> DataFrame:
    """The given ledger, if any, and the marks stored under ``out_dir``."""
    own = stored_rows(TableSet(spark, out_dir), "ledger", schemas.FILE_LEDGER)
    marks = own if base is None else base.select(*schemas.FILE_LEDGER.fieldNames()).unionByName(own)
    return marks.groupBy("file_path", "stage").agg(F.min("processed_at").alias("processed_at"))


# -- Gold ---------------------------------------------------------------------

class IncrementalWarehouse:
    """The six warehouse tables stored in one folder, with the rows and the ledger behind them.

    Each table is a base, given or rebuilt, and the parts of later loads.  Base
    rows always win; of loaded rows the earliest arrival counts, so the tables
    are the same for every order and grouping of loads, and after any replay.
    A load writes its own rows only and reads no stored table.
    """

    def __init__(self, spark: SparkSession, out_dir: str, bases: dict[str, str | None] | None = None):
        self.spark = spark
        self.out_dir = out_dir
        self.bases = bases or {}
        self.store = TableSet(spark, out_dir)

    def load(self, silver: DataFrame, taxonomy: Taxonomy, load_id: str, files: DataFrame | None = None) -> None:
        """Add Silver rows (or :func:`checked_rows`, with their rejects) to every table as load ``load_id``.

        The rows are stored once, with their labels, and all tables are built
        from there.  They, the fact rejects and the ledger marks of ``files``
        become valid together.  The same id again replaces the earlier load.
        """
        if "reason" not in silver.columns:
            silver = silver.withColumns({c: F.lit(None).cast("string") for c in ("reason", "raw_amount", "raw_date")})
        paths = {"checked": self.store.new_part("checked", load_id)}
        write_parquet(star.label_rows(silver, taxonomy), paths["checked"], schemas.CHECKED_TXN)
        checked = self.spark.read.schema(schemas.CHECKED_TXN).parquet(paths["checked"])
        paths |= self._build(kept_of(checked), load_id)
        paths["silver_rejects"] = write_parquet(rejects_of(checked), self.store.new_part("silver_rejects", load_id), schemas.SILVER_REJECT)
        if files is not None:
            paths["ledger"] = write_parquet(ledger_rows(files, STAGES), self.store.new_part("ledger", load_id), schemas.FILE_LEDGER)
        self.store.put(paths, load_id)

    def _build(self, silver: DataFrame, name: str) -> dict[str, str]:
        """Write the tables of labelled rows, and the fact rejects, as parts that aren't valid yet."""
        paths = {"fact_rejects": write_parquet(star.fact_rejects(silver), self.store.new_part("fact_rejects", name), schemas.FACT_REJECT)}
        for table, df in star.star_schema_of(silver).items():
            rows = star.with_first_seen(table, silver, df)
            paths[table] = write_parquet(rows, self.store.new_part(table, name), part_schema(table))
        return paths

    def _parts(self, name: str) -> dict[str, str]:
        return {k: v for k, v in self.store.parts(name).items() if k != BASE}

    def read(self, name: str) -> DataFrame:
        """Table ``name`` as stored."""
        schema, keys = schemas.WAREHOUSE_TABLES[name], PRIMARY_KEYS[name]
        parts, base = self._parts(name), self.store.parts(name).get(BASE) or self.bases.get(name)
        loaded = self.spark.read.schema(part_schema(name)).parquet(*parts.values()) if parts else None
        if len(parts) > 1:  # one part has each key once
            loaded = earliest_rows(loaded, keys, schema.fieldNames())
        if base is None:
            return self.spark.createDataFrame([], schema) if loaded is None else conform(loaded, schema)
        stored = conform(self.spark.read.parquet(base), schema)
        return stored if loaded is None else stored.unionByName(insert_if_absent(stored, conform(loaded, schema), keys))

    def fact_origins(self) -> DataFrame:
        """For each loaded fact, ``first_seen``: the arrival order of the row it was built from."""
        rows = stored_rows(self.store, "transaction_fact", part_schema("transaction_fact"))
        return rows.where("first_seen is not null").groupBy("transaction_id").agg(F.min("first_seen").alias("first_seen"))

    def tables(self) -> GoldTables:
        return GoldTables(**{name: self.read(name) for name in schemas.WAREHOUSE_TABLES})

    def fact_rejects(self) -> DataFrame:
        """Valid rows loaded so far that give no fact, with the reason."""
        return stored_rows(self.store, "fact_rejects", schemas.FACT_REJECT)

    def checked(self) -> DataFrame:
        """Every row loaded so far, typed and labelled, with the rule it fails."""
        return stored_rows(self.store, "checked", schemas.CHECKED_TXN)

    def ledger(self, given: DataFrame | None = None) -> DataFrame:
        return stored_ledger(self.spark, given, self.out_dir)

    def withdraw(self, files: DataFrame) -> None:
        """Take landed files out, as if they had never arrived.

        Only loads that brought some of them are built again, from their stored
        rows.  The ledger keeps its marks, so later loads leave the files out.
        The list of files is stored first: Spark then knows how short it is and
        sends it to the rows, instead of moving all rows to it.
        """
        listed = write_parquet(files.select("file_path").distinct(), self.store.new_part("withdrawn_files", "listed"))
        files = self.spark.read.schema("file_path string").parquet(listed)

        def rest(checked: DataFrame) -> DataFrame | None:
            found = not checked.join(files, "file_path", "left_semi").isEmpty()
            return checked.join(files, "file_path", "left_anti") if found else None

        self._rewrite(rest, lambda silver, name: self._build(silver, name))

    def relabel(self, taxonomy: Taxonomy) -> None:
        """Give all stored rows their categories by another taxonomy; payers, dates, payments and facts stay."""
        def categories(silver: DataFrame, name: str) -> dict[str, str]:
            built = {"dim_category": star.dim_category_of(silver), "transaction_category_bridge": star.category_bridge_of(silver)}
            return {table: write_parquet(df.withColumn("first_seen", F.lit(None)), self.store.new_part(table, name), part_schema(table))
                    for table, df in built.items()}

        self._rewrite(lambda checked: star.label_rows(checked.drop("labels"), taxonomy), categories)

    def _rewrite(self, change: Callable[[DataFrame], DataFrame | None],
                 build: Callable[[DataFrame, str], dict[str, str]]) -> None:
        """Change the stored rows of each load, build tables from them again, and put all in place in one step."""
        changed = {}
        for name, path in self.store.parts("checked").items():
            rows = change(self.spark.read.schema(schemas.CHECKED_TXN).parquet(path))
            if rows is not None:
                new = write_parquet(rows, self.store.new_part("checked", name), schemas.CHECKED_TXN)
                checked = self.spark.read.schema(schemas.CHECKED_TXN).parquet(new)
                changed[name] = {"checked": new} | build(kept_of(checked), name)
        self.store.commit(lambda old: old | {table: old.get(table, {}) | {
            name: self.store.relative(paths[table]) for name, paths in changed.items() if table in paths}
            for table in {t for paths in changed.values() for t in paths}})

    def compact(self) -> None:
        """Merge the parts of all loads into one for each table, so that reading needs no grouping; nothing else changes."""
        merged, paths = {name: [*self._parts(name)] for name in schemas.WAREHOUSE_TABLES}, {}
        for name, parts in merged.items():
            if len(parts) > 1:
                rows = earliest_rows(self.spark.read.schema(part_schema(name)).parquet(*self._parts(name).values()),
                                     PRIMARY_KEYS[name], schemas.WAREHOUSE_TABLES[name].fieldNames())
                paths[name] = write_parquet(rows, self.store.new_part(name, "merged"), part_schema(name))
        self.store.commit(lambda old: old | {
            name: {k: v for k, v in old[name].items() if k not in merged[name]} | {os.path.basename(path): self.store.relative(path)}
            for name, path in paths.items()})


def part_schema(table: str) -> StructType:
    """The columns of a table, and where each row stands in arrival order."""
    return StructType([*[StructField(f.name, f.dataType) for f in schemas.WAREHOUSE_TABLES[table].fields], FIRST_SEEN])


def incremental_gold(bronze: DataFrame, ledger: DataFrame | None, taxonomy: Taxonomy,
                     warehouse: IncrementalWarehouse) -> DataFrame:
    """Load files not yet marked 'silver_to_gold', and mark them.

    Returns the fact table after the load.
    """
    files = unprocessed_files(bronze, warehouse.ledger(ledger), SILVER_TO_GOLD).persist()
    load_id = load_id_of(files)
    if load_id is not None:
        warehouse.load(checked_rows(rows_of(bronze, files)), taxonomy, load_id, files)
    files.unpersist()
    return warehouse.read("transaction_fact")


# -- jobs ---------------------------------------------------------------------

def new_bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files the Silver stage has not processed, with their row counts."""
    return unprocessed_files(common.bronze(spark, root), read_table(spark, root, "file_ledger"),
                             BRONZE_TO_SILVER)


def pending_gold_files(spark: SparkSession, root: str) -> DataFrame:
    """Files validated into Silver but not yet loaded into the warehouse."""
    return pending_files(common.bronze(spark, root), read_table(spark, root, "file_ledger"))


def incremental_silver(spark: SparkSession, root: str) -> DataFrame:
    """Validate only unprocessed Bronze files into Silver and mark them."""
    return incremental_silver_load(common.bronze(spark, root),
                                   read_table(spark, root, "file_ledger"),
                                   new_run_dir(spark, "silver-load"))


def incremental_gold_load(spark: SparkSession, root: str) -> DataFrame:
    """Merge transactions of not-yet-loaded files into the stored fact table."""
    warehouse = IncrementalWarehouse(spark, new_run_dir(spark, "gold-load"),
                                     {"transaction_fact": table_path(root, "fact_prior"),
                                      "dim_user": table_path(root, "user_prior")})
    return incremental_gold(common.bronze(spark, root), read_table(spark, root, "file_ledger"),
                            common.taxonomy(spark, root), warehouse)


def new_rows_for_gold(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the files the warehouse has not loaded yet."""
    bronze = common.bronze(spark, root)
    files = unprocessed_files(bronze, read_table(spark, root, "file_ledger"), SILVER_TO_GOLD)
    return clean_bronze(rows_of(bronze, files))


def merged_users(stored: DataFrame, silver_new: DataFrame) -> DataFrame:
    """Stored payers unchanged plus payers first seen in the new rows."""
    fresh = star.build_dim_user(silver_new)
    stored = stored.select(*schemas.DIM_USER.fieldNames())
    return stored.unionByName(insert_if_absent(stored, fresh, ["user_id"]))


def upsert_dim_user(spark: SparkSession, root: str) -> DataFrame:
    """Stored payer dimension plus payers first seen in not-yet-loaded files."""
    return merged_users(read_table(spark, root, "user_prior"), new_rows_for_gold(spark, root))


def fact_conflicts(stored: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Stored facts whose id a merge would bring again with other values."""
    s = stored.select("transaction_id", *[F.col(c).alias(f"stored_{c}") for c in
                                          ("date_id", "user_id", "payment_id")],
                      F.col("transaction_amount").alias("stored_amount"))
    n = new_facts.select("transaction_id", *[F.col(c).alias(f"new_{c}") for c in
                                             ("date_id", "user_id", "payment_id")],
                         F.col("transaction_amount").alias("new_amount"))
    diffs = [~F.col(f"stored_{c}").eqNullSafe(F.col(f"new_{c}"))
             for c in ("date_id", "user_id", "payment_id")]
    diffs.append(~F.col("stored_amount").eqNullSafe(F.col("new_amount")))
    n_diff = sum((d.cast("int") for d in diffs[1:]), diffs[0].cast("int"))
    joined = s.join(n, "transaction_id").withColumn("n_diff", n_diff.cast("int"))
    return joined.where(F.col("n_diff") > 0).select(
        "transaction_id", "stored_date_id", "new_date_id", "stored_user_id", "new_user_id",
        "stored_payment_id", "new_payment_id", "stored_amount", "new_amount", "n_diff")


def merge_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts that differ from the first new valid row of the same id."""
    return fact_conflicts(read_table(spark, root, "fact_prior"),
                          star.build_transaction_fact(new_rows_for_gold(spark, root)))
