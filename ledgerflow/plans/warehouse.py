"""Warehouse jobs: build, verify, export and audit the star schema.

The full build first stores every landed row once, checked and labelled
(cutting lineage), then loads the dimensions, the fact rejects, the fact table and the bridge, each as Parquet
with its declared schema, and finally verifies keys and references on the
written tables before reporting row counts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow import schemas
from ledgerflow.functions.keys import key_text, hash_key
from ledgerflow.operators import segments, star
from ledgerflow.operators.clean import checked_rows, kept_of, rejects_of
from ledgerflow.operators.star import GoldTables
from ledgerflow.operators.taxonomy import Taxonomy
from ledgerflow.plans import common, reports
from ledgerflow.session import new_run_dir
from ledgerflow.sources.manifest import TableSet
from ledgerflow.sources.tables import read_table, table_path

BRONZE_TO_SILVER = "bronze_to_silver"
SILVER_TO_GOLD = "silver_to_gold"
STAGES = (BRONZE_TO_SILVER, SILVER_TO_GOLD)
BASE = "base"  # the part of a stored table whose rows win over all loaded ones

PRIMARY_KEYS = {
    "dim_user": ["user_id"],
    "dim_date": ["date_id"],
    "dim_payment": ["payment_id"],
    "dim_category": ["category_id"],
    "transaction_fact": ["transaction_id"],
    "transaction_category_bridge": ["transaction_id", "category_id"],
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("transaction_fact", "user_id", "dim_user", "user_id"),
    ("transaction_fact", "date_id", "dim_date", "date_id"),
    ("transaction_fact", "payment_id", "dim_payment", "payment_id"),
    ("transaction_category_bridge", "transaction_id", "transaction_fact", "transaction_id"),
    ("transaction_category_bridge", "category_id", "dim_category", "category_id"),
]


# -- writing ------------------------------------------------------------------

def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types (nullability is checked
    separately by :func:`verify_warehouse`)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_parquet(df: DataFrame, path: str, schema: StructType | None = None,
                  mode: str = "overwrite") -> str:
    out = conform(df, schema) if schema is not None else df
    out.write.mode(mode).parquet(path)
    return path


def write_counted(df: DataFrame, path: str, schema: StructType | None = None) -> int:
    """Write ``df`` and return its number of rows, counted on the way."""
    seen = Observation()
    write_parquet((conform(df, schema) if schema is not None else df).observe(seen, F.count(F.lit(1)).alias("n")), path)
    return seen.get["n"]


def count_rows(spark: SparkSession, paths: list[tuple[str, str]]) -> DataFrame:
    """(table_name, n_rows) for written tables, counted by Spark."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(F.lit(name).alias("table_name"), "n_rows")
             for name, p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- verification -------------------------------------------------------------

def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken rule: null or repeated keys, orphaned references.

    Per table, one aggregation over its key groups counts both null keys and
    repeated keys; each reference is one anti join of distinct child keys.
    """
    checks = []
    for name, keys in PRIMARY_KEYS.items():
        any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 \
            else F.col(keys[0]).isNull()
        groups = tables[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        stats = groups.agg(F.sum(F.when(any_null, F.col("_n")).otherwise(0)).alias("null_key"),
                           F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_key"))
        checks.append(stats.select(F.lit(name).alias("table_name"), F.inline(F.array(
            F.struct(F.lit("null_key").alias("rule"), F.col("null_key").cast("bigint").alias("n")),
            F.struct(F.lit("duplicate_key").alias("rule"),
                     F.col("duplicate_key").cast("bigint").alias("n"))))))
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        orphans = (tables[child].select(F.col(ccol).alias("_k")).distinct()
                   .join(tables[parent].select(F.col(pcol).alias("_k")), "_k", "left_anti"))
        checks.append(orphans.agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(child).alias("table_name"),
                              F.lit(f"orphan_{ccol}").alias("rule"), "n"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.where(F.col("n") > 0)


def verify_warehouse(tables: dict[str, DataFrame]) -> None:
    """Raise if any key is null or repeated or any reference is orphaned."""
    broken = key_violations(tables).collect()
    if broken:
        detail = ", ".join(f"{r['table_name']}.{r['rule']}={r['n']}" for r in broken)
        raise ValueError(f"warehouse constraints violated: {detail}")


# -- full build ---------------------------------------------------------------

def build_warehouse(bronze: DataFrame, taxonomy: Taxonomy, out_dir: str) -> dict[str, str]:
    """Validate all landed rows and write them, the rejects and the six tables.

    Returns table name -> written path.  Bronze is scanned once: ``checked``
    holds each row typed, with its labels and the rule it fails, and the other
    tables are built from there.
    """
    spark = bronze.sparkSession
    paths = {"checked": os.path.join(out_dir, "checked"),
             "silver_rejects": os.path.join(out_dir, "silver_rejects"),
             "fact_rejects": os.path.join(out_dir, "fact_rejects")}
    write_parquet(star.label_rows(checked_rows(bronze), taxonomy), paths["checked"], schemas.CHECKED_TXN)
    checked = spark.read.schema(schemas.CHECKED_TXN).parquet(paths["checked"])
    write_parquet(rejects_of(checked), paths["silver_rejects"], schemas.SILVER_REJECT)
    silver = kept_of(checked)

    gold = star.star_schema_of(silver)
    write_parquet(star.fact_rejects(silver), paths["fact_rejects"], schemas.FACT_REJECT)
    for name, df in gold.items():  # dimensions first, then fact, then bridge
        paths[name] = write_parquet(df, os.path.join(out_dir, name), schemas.WAREHOUSE_TABLES[name])
    return paths


def read_warehouse(spark: SparkSession, paths: dict[str, str]) -> GoldTables:
    return GoldTables(**{name: spark.read.schema(schemas.WAREHOUSE_TABLES[name]).parquet(paths[name])
                         for name in schemas.WAREHOUSE_TABLES})


def load_star_schema(bronze: DataFrame, taxonomy: Taxonomy, out_dir: str) -> DataFrame:
    """Full build, verification, then (table_name, n_rows) of the six tables."""
    spark = bronze.sparkSession
    paths = build_warehouse(bronze, taxonomy, out_dir)
    gold = read_warehouse(spark, paths)
    verify_warehouse(dict(gold.items()))
    return count_rows(spark, [(name, paths[name]) for name in schemas.WAREHOUSE_TABLES])


def load_gold_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Full warehouse build from every landed row; returns per-table row counts."""
    out_dir = new_run_dir(spark, "warehouse")
    return load_star_schema(common.bronze(spark, root), common.taxonomy(spark, root), out_dir)


def ledger_rows(files: DataFrame, stages: Sequence[str]) -> DataFrame:
    """One ledger row per distinct file and stage, stamped now."""
    stage = F.explode(F.array(*map(F.lit, stages))).alias("stage")
    return files.select("file_path").distinct().select("file_path", stage, F.current_timestamp().alias("processed_at"))


def rebuild(bronze: DataFrame, taxonomy: Taxonomy, out_dir: str) -> DataFrame:
    """Replace all tables of the warehouse in ``out_dir``, and its ledger, by those of the landed rows given.

    Readers see the old tables until all new ones are written and verified.
    Later loads into ``out_dir`` add to the rebuilt tables.
    """
    spark, store = bronze.sparkSession, TableSet(bronze.sparkSession, out_dir)
    paths = build_warehouse(bronze, taxonomy, store.new_part("rebuilt", "all"))
    verify_warehouse(dict(read_warehouse(spark, paths).items()))
    paths["ledger"] = store.new_part("ledger", BASE)
    write_parquet(ledger_rows(bronze, STAGES), paths["ledger"], schemas.FILE_LEDGER)
    store.replace(paths, BASE)
    return count_rows(spark, [(name, paths[name]) for name in schemas.WAREHOUSE_TABLES] + [("file_ledger", paths["ledger"])])


def rebuild_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Drop and rebuild every warehouse table and both ledgers from all landed files."""
    out_dir = new_run_dir(spark, "rebuild")
    return rebuild(common.bronze(spark, root), common.taxonomy(spark, root), out_dir)


# -- export -------------------------------------------------------------------

def export_tables(spark: SparkSession, sources: dict[str, str], out_dir: str) -> DataFrame:
    """Overwrite one Parquet snapshot per stored table; returns (table_name, n_rows, status).

    A table that can't be read or written is reported as failed, with no row
    count, and the others are still exported.
    """
    rows = []
    for name, source in sources.items():
        path = os.path.join(out_dir, name)
        try:
            spark.read.parquet(source).write.mode("overwrite").parquet(path)
            rows.append((name, spark.read.parquet(path).count(), "ok"))
        except Exception as exc:  # one table's failure must not stop the rest
            rows.append((name, None, f"failed: {type(exc).__name__}"))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, status string")


def gold_export(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the stored fact table and payer dimension as Parquet."""
    return export_tables(spark, {"transaction_fact": table_path(root, "fact_prior"),
                                 "dim_user": table_path(root, "user_prior")}, new_run_dir(spark, "export"))


# -- tables by name -------------------------------------------------------------

def register_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, str]:
    """Make stored tables queryable by name with ``spark.sql``; returns a status per name.

    Warehouse tables are read with their declared schemas.
    """
    told = {}
    for name, path in paths.items():
        try:
            declared = schemas.WAREHOUSE_TABLES.get(name)
            reader = spark.read if declared is None else spark.read.schema(declared)
            reader.parquet(path).createOrReplaceTempView(name)
            told[name] = "ok"
        except Exception as exc:  # the other tables are still registered
            spark.catalog.dropTempView(name)  # an older table must not answer in its place
            told[name] = f"failed: {type(exc).__name__}"
    return told


def describe_tables(spark: SparkSession, paths: dict[str, str], rows: int = 5) -> DataFrame:
    """Register tables, then count each and show some rows as JSON, in order of their names.

    A table that can't be read is reported with its status and no count.
    """
    out = []
    for position, (name, status) in enumerate(sorted(register_tables(spark, paths).items()), 1):
        count = preview = None
        if status == "ok":
            try:
                whole = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
                preview = [r[0] for r in spark.table(name).limit(rows).select(whole).collect()]
                count = spark.table(name).count()
            except Exception as exc:  # the other tables are still reported
                count, preview, status = None, None, f"failed: {type(exc).__name__}"
        out.append((position, name, count, preview, status))
    return spark.createDataFrame(
        out, "position int, table_name string, n_rows bigint, preview array<string>, status string")


def report_tables_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, register its six tables for SQL, and count and preview each."""
    paths = build_warehouse(common.bronze(spark, root), common.taxonomy(spark, root), new_run_dir(spark, "named"))
    return describe_tables(spark, {name: paths[name] for name in schemas.WAREHOUSE_TABLES})


def build_spend_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Write and return spend per period, currency and payer country."""
    path = write_parquet(reports.spend_aggregates_of(common.gold(spark, root)),
                         os.path.join(new_run_dir(spark, "aggregates"), "spend_aggregates"), schemas.SPEND_AGGREGATE)
    return spark.read.schema(schemas.SPEND_AGGREGATE).parquet(path)


def segment_payers(spark: SparkSession, root: str) -> DataFrame:
    """Eight groups of payers who spend on similar things; the size and mean profile of each is written beside the result.

    A profile holds the share of a payer's facts in every category, and of
    those in none.
    """
    run = new_run_dir(spark, "segments")
    categories = [*(c.name for c in common.taxonomy(spark, root).categories), reports.UNCLASSIFIED]
    facts = reports.fact_categories(common.labeled_gold(spark, root))
    path = write_parquet(segments.spending_profiles(facts, categories), os.path.join(run, "profiles"))
    profiles = spark.read.parquet(path)
    segmented = segments.with_segment(profiles, segments.find_centres(profiles))
    write_parquet(segments.describe_segments(segmented, categories), os.path.join(run, "segments"))
    return segmented.select("user_id", "segment")


# -- reports over the layers ---------------------------------------------------

def layer_counts(bronze: DataFrame, silver: DataFrame, gold: GoldTables) -> DataFrame:
    """Rows and files of Bronze and Silver, and rows of each warehouse table."""
    def layer(df, layer_name, table, with_files):
        files = (F.count_distinct("file_path") if with_files else F.lit(None)).cast("bigint")
        return df.agg(F.count(F.lit(1)).alias("n_rows"), files.alias("n_files")).select(
            F.lit(layer_name).alias("layer"), F.lit(table).alias("table_name"), "n_rows", "n_files")
    out = layer(bronze, "bronze", "bronze_txn", True).unionByName(layer(silver, "silver", "silver", True))
    for name, df in gold.items():
        out = out.unionByName(layer(df, "gold", name, False))
    return out


def layer_report(spark: SparkSession, root: str) -> DataFrame:
    """Row and file counts of every lake layer and warehouse table after a full build."""
    silver = common.labeled_silver(spark, root)
    return layer_counts(common.bronze(spark, root), silver, star.star_schema_of(silver))


# -- builders as jobs ---------------------------------------------------------

def build_dim_user(spark: SparkSession, root: str) -> DataFrame:
    """Payer dimension from the first Silver row of each user."""
    return star.build_dim_user(common.silver(spark, root))


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Minute-grain date dimension of every minute with a valid transaction."""
    return star.build_dim_date(common.silver(spark, root))


def build_dim_payment(spark: SparkSession, root: str) -> DataFrame:
    """Payment dimension of distinct (type, currency, method) triples."""
    return star.build_dim_payment(common.silver(spark, root))


def build_dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension of keyword category and raw merchant pairs."""
    return star.build_dim_category(common.silver(spark, root), common.taxonomy(spark, root))


def build_transaction_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact table: one row per transaction id from its first eligible row."""
    return star.build_transaction_fact(common.silver(spark, root))


def build_category_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Transaction-to-category links from every eligible Silver row."""
    return star.build_category_bridge(common.silver(spark, root), common.taxonomy(spark, root))


def fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows kept out of the fact table, with the reason."""
    return star.fact_rejects(common.silver(spark, root))


# -- audits -------------------------------------------------------------------

def key_collisions(silver: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """(dimension, key_id) reached by two or more distinct value tuples."""
    payments = (silver.select("transaction_type", "currency", "payment_method").distinct()
                .select(key_text(F.col("transaction_type"), F.col("currency"),
                                 F.col("payment_method")).alias("_text"))
                .select(F.lit("payment").alias("dimension"), hash_key(F.col("_text")).alias("key_id"),
                        "_text"))
    pairs = star.label_rows(silver.select("description", "merchant").distinct(), taxonomy)
    categories = (pairs.select("merchant", F.explode("labels").alias("category"))
                  .distinct()
                  .select(key_text(F.col("category"), F.col("merchant")).alias("_text"))
                  .select(F.lit("category").alias("dimension"),
                          hash_key(F.col("_text")).alias("key_id"), "_text"))
    tuples = payments.unionByName(categories)
    return (tuples.groupBy("dimension", "key_id")
                  .agg(F.count(F.lit(1)).alias("n_tuples"),
                       F.count_distinct("_text").alias("n_texts"))
                  .where(F.col("n_tuples") >= 2))


def key_collision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dimension values that share a 48-bit payment or category key."""
    return key_collisions(common.silver(spark, root), common.taxonomy(spark, root))


def orphan_facts(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Facts whose payer is missing from the payer dimension.

    Orphan payer ids are found on distinct ids first (a hot payer collapses
    to one row before any shuffle); facts are then kept by a semi join with
    that set, which adaptive execution broadcasts when it is small.
    """
    missing = (fact.select("user_id").distinct()
                   .join(users.select("user_id"), "user_id", "left_anti"))
    return (fact.select("transaction_id", "user_id")
                .join(missing, "user_id", "left_semi")
                .select("transaction_id", "user_id"))


def fact_user_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts whose payer has no row in the stored payer dimension."""
    return orphan_facts(read_table(spark, root, "fact_prior"), read_table(spark, root, "user_prior"))


USER_ATTRIBUTES = ["name", "address", "phone_number", "city", "country", "email"]


def attribute_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per user in both tables, each attribute whose values differ (null-safe)."""
    s = stored.select("user_id", *[F.col(c).alias(f"s_{c}") for c in USER_ATTRIBUTES])
    n = fresh.select("user_id", *[F.col(c).alias(f"n_{c}") for c in USER_ATTRIBUTES])
    both = s.join(n, "user_id")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"s_{c}").alias("stored_value"),
                               F.col(f"n_{c}").alias("new_value"))
                      for c in USER_ATTRIBUTES])
    return (both.select("user_id", F.inline(pairs))
                .where(~F.col("stored_value").eqNullSafe(F.col("new_value"))))


def user_prior_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored payer attributes that differ from the payer's first valid raw row."""
    return attribute_drift(read_table(spark, root, "user_prior"),
                           star.build_dim_user(common.silver(spark, root)))
