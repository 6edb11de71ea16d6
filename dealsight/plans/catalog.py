"""Catalog bootstrap: empty typed tables and the merged company view, checked against the given tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as SC
from ..session import job_folder
from ..tables import table_path

# Catalog tables, their declared schemas and the input table (if any) that holds the same kind of rows.
CATALOG = [
    ("company_staging", SC.STAGING, "staged_listings"),
    ("company_refined", SC.REFINED, None),
    ("organizations", SC.ORG_DIRECTORY, "org_directory"),
    ("company_updates", SC.UPDATE_CARDS, "update_cards"),
    ("investor", SC.INVESTORS, "investors"),
    ("startup", SC.STARTUPS, "startups"),
    ("startup_investor_map", SC.DEAL_LINKS, "deal_links"),
    ("startup_founder_map", SC.FOUNDERS, None),
    ("industry_reports", SC.INDUSTRY_REPORTS, "industry_reports"),
    ("vector_index", SC.VECTOR_STORE, "vector_store"),
    ("model_log", SC.MODEL_LOG, None),
]

MERGED_VIEW_SQL = (
    "SELECT r.company, o.short_description, r.industry, r.revenue, r.employees, r.emp_growth_percent, r.city, "
    "r.country, o.homepage_url, o.linkedin_url, o.cb_url, o.updated_at "
    "FROM (SELECT DISTINCT * FROM company_refined) r JOIN organizations o ON lower(r.company) = lower(o.name)")


def bootstrap_catalog(spark: SparkSession, folder: str) -> list[str]:
    """Create every catalog table empty under ``folder``, register them and the merged view as temp views."""
    names = []
    for name, schema, _ in CATALOG:
        path = os.path.join(folder, name)
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        spark.read.schema(schema).parquet(path).createOrReplaceTempView(name)
        names.append(name)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW company_merged AS {MERGED_VIEW_SQL}")
    return names


def catalog_bootstrap(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Create the catalog, then report each table: columns, rows, and whether the given table conforms.

    ``conforms`` is true when the given input table of the same kind has every
    declared column with the declared type.
    """
    out = out_dir or job_folder(spark, "catalog_bootstrap")
    bootstrap_catalog(spark, out)
    rows = []
    for name, schema, source in CATALOG:
        created = spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
        if source:
            given = spark.read.parquet(table_path(root, source))
            types = dict((f.name, f.dataType) for f in given.schema.fields)
            ok = all(types.get(f.name) == f.dataType for f in schema.fields)
            src = given.agg(F.count(F.lit(1)).alias("source_rows"))
        else:
            ok = None
            src = spark.range(1).select(F.lit(None).cast("long").alias("source_rows"))
        rows.append(created.select(F.lit(name).alias("table_name"), F.lit(len(schema.fields)).alias("columns"),
                                   F.lit(schema.simpleString()).alias("schema"), "rows",
                                   src.select("source_rows").scalar().alias("source_rows"),
                                   F.lit(ok).cast("boolean").alias("conforms")))
    view = spark.table("company_merged").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("company_merged").alias("table_name"), F.lit(len(SC.MERGED.fields)).alias("columns"),
        F.lit(SC.MERGED.simpleString()).alias("schema"), "rows", F.lit(None).cast("long").alias("source_rows"),
        F.lit(None).cast("boolean").alias("conforms"))
    result = rows[0]
    for r in rows[1:] + [view]:
        result = result.unionByName(r)
    return result
