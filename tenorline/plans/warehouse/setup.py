"""Warehouse setup: create one catalog table per dimension and assign surrogate keys to missing members."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, inline, lit, struct

from tenorline.errors import InputError
from tenorline.functions.text import normalize_code
from tenorline.operators.ordered import with_position
from tenorline.operators.reshape import union_feeds, union_labelled
from tenorline.plans.capital.job import STAGES
from tenorline.plans.capital.settings import CapitalSettings
from tenorline.plans.warehouse.close import FACT_TABLE, run_daily_close
from tenorline.plans.warehouse.dimensions import (
    DIMENSION_NAMES,
    UNKNOWN_KEY,
    own_columns,
    table_name,
)
from tenorline.plans.warehouse.facts import KEY_SOURCES
from tenorline.runtime.concurrency import run_concurrently
from tenorline.runtime.scratch import job_scratch, materialize
from tenorline.sources.loads import get_latest_load, get_latest_load_per_key
from tenorline.sources.outputs import LoadTable, Outputs
from tenorline.sources.tables import Tables

WAREHOUSE_TABLES = (*map(table_name, DIMENSION_NAMES), *STAGES, FACT_TABLE)
_MEMBER_COLUMNS = ("member_name", "member_date", "source_key", "member_key")


def set_up_warehouse(
    tables: Tables,
    outputs: Outputs,
    run_date: date | str,
    settings: CapitalSettings = CapitalSettings(),
) -> DataFrame:
    """Split ``dim_members`` into dimension tables, run the daily close on them, and return fact counts per member.

    Portfolios and currencies that are in the hierarchy but missing from their dimension get surrogate keys above
    its historical maximum and a null ``source_key``. Dimensions are append-only after the initial copy, so keys are
    stable across reruns.
    """
    spark = tables.spark
    if unnamed_tables := [
        table for table in WAREHOUSE_TABLES if not outputs.name(table)
    ]:
        raise InputError(
            f"The tables {', '.join(unnamed_tables)} need a catalog name or a database"
        )
    history_df = tables.read("dim_members")
    current_df, hierarchy_df = run_concurrently(
        spark,
        lambda: get_latest_load_per_key(history_df, ["dim_name"]),
        lambda: get_latest_load(tables.read("portfolio_hierarchy")),
    )
    member_name_exprs = {
        "portfolio": col("portfolio"),
        "currency": normalize_code("target_currency_name"),
    }

    def write_dimension(members_df: DataFrame, dimension: str) -> None:
        in_dimension = col("dim_name") == dimension
        dimension_df = (
            members_df.filter(in_dimension)
            .drop("dim_name")
            .withColumnsRenamed(own_columns(dimension))
        )
        table = outputs.table(spark, table_name(dimension), dimension_df.schema)
        table.append(dimension_df, "copied")
        if dimension in member_name_exprs:
            names_df = hierarchy_df.select(
                member_name_exprs[dimension].alias("member_name")
            )
            _append_missing_members(
                table, dimension, names_df, history_df.filter(in_dimension)
            )

    with job_scratch(spark):
        members_df = (
            current_df.withColumn("source_key", col("member_key"))
            .select("dim_name", *_MEMBER_COLUMNS)
            .distinct()
        )
        members_df = materialize(members_df, "members")
        run_concurrently(
            spark,
            *(
                partial(write_dimension, members_df, dimension)
                for dimension in DIMENSION_NAMES
            ),
        )
    dim_sources = {
        table: outputs.name(table) for table in map(table_name, DIMENSION_NAMES)
    }
    run_daily_close(
        Tables(spark, tables.sources | dim_sources, tables.known_at),
        outputs,
        run_date,
        settings=settings,
    )
    return count_facts_per_member(spark, outputs)


def count_facts_per_member(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Return every member of the catalog's dimension tables with the number of fact rows that reference it."""
    dimension_dfs = {
        dimension: spark.table(outputs.name(table_name(dimension))).select(
            *(
                col(own_columns(dimension).get(column, column)).alias(column)
                for column in _MEMBER_COLUMNS
            )
        )
        for dimension in DIMENSION_NAMES
    }
    key_structs = (
        struct(lit(dimension).alias("dim_name"), col(foreign_key).alias("member_key"))
        for foreign_key, (dimension, _) in KEY_SOURCES.items()
    )
    fact_keys_df = spark.table(outputs.name(FACT_TABLE)).select(
        inline(array_distinct(array(*key_structs)))
    )
    counts_df = fact_keys_df.groupBy("dim_name", "member_key").agg(
        count("*").alias("fact_rows")
    )
    member_counts_df = union_labelled(dimension_dfs, "dim_name").join(
        counts_df, ["dim_name", "member_key"], "left"
    )
    return member_counts_df.select("dim_name", *_MEMBER_COLUMNS, "fact_rows").fillna(
        {"fact_rows": 0}
    )


def _append_missing_members(
    table: LoadTable, dimension: str, names_df: DataFrame, history_df: DataFrame
) -> None:
    """Append the members of ``names_df`` that are missing from the table, assigning surrogate keys in name order."""
    column_mapping = own_columns(dimension)
    existing_df = table.read().withColumnsRenamed(
        {dim_column: column for column, dim_column in column_mapping.items()}
    )
    missing_df = materialize(
        names_df.dropna().distinct().join(existing_df, "member_name", "left_anti"),
        "missing_members",
    )
    if missing_df.isEmpty():
        return
    [max_key] = (
        history_df.select("member_key")
        .union(existing_df.select("member_key"))
        .agg(F.max("member_key"))
        .first()
    )
    ranked_df = with_position(
        missing_df.withColumn("dim_name", lit(dimension)), ["dim_name"], ["member_name"]
    )
    keyed_df = ranked_df.select(
        "member_name",
        (col("position") + max(max_key or 0, UNKNOWN_KEY)).alias("member_key"),
    )
    new_members_df = union_feeds([existing_df.limit(0), keyed_df]).withColumnsRenamed(
        column_mapping
    )
    table.append(new_members_df, f"added_{len(table.load_ids()):06d}")
