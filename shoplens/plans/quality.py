"""Data-quality jobs: validated load of every table, dangling references, body checks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.schemas import KEY, NOT_NULL, SHOP_TABLES
from shoplens.sources.tables import Tables, checkpoint_dir, read_table


def load_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected row counts of every shop table under its promises."""
    flagged = {name: quality.flag_promises(name, read_table(spark, root, name, verify=True)) for name in SHOP_TABLES}
    return quality.load_report(flagged)


def publish_clean_snapshots(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write accepted rows per table as a new snapshot and rejected rows to a quarantine table.

    The quarantine keeps the table name, the reason and the rejected row as JSON. Returns the
    load report.
    """
    checkpoint_dir(spark)
    flagged = {}
    for name in SHOP_TABLES:
        # Each flagged table feeds three outputs; it is written once to the checkpoint folder.
        flagged[name] = quality.flag_promises(name, read_table(spark, root, name, verify=True)).checkpoint()
        accepted = flagged[name].filter(F.col("reason").isNull()).drop("reason")
        accepted.write.mode("errorifexists").parquet(os.path.join(out_dir, "clean", f"{name}.parquet"))
    rejected = [
        df.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "reason",
            F.to_json(F.struct(*[c for c in df.columns if c != "reason"])).alias("row"),
        )
        for name, df in flagged.items()
    ]
    reduce(DataFrame.unionByName, rejected).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine.parquet"))
    return quality.load_report(flagged)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct values pointing at missing rows, per reference."""
    t = Tables(spark, root)
    needed = {table for ref in quality.REFERENCES for table in (ref[0], ref[2])}
    return quality.orphan_references({name: getattr(t, name) for name in needed})


ORPHAN_REFERENCES_SQL = "\n UNION ALL \n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS orphan_rows, count(DISTINCT x.{c}) AS orphan_values
FROM {t} x WHERE x.{c} IS NOT NULL {"AND x.parent_id <> 0" if (t, c) == ("categories", "parent_id") else ""}
  AND NOT EXISTS (SELECT 1 FROM {g} y WHERE y.id = x.{c})"""
    for t, c, g in quality.REFERENCES
)


def _load_report_sql(name: str) -> str:
    key = KEY[name]
    checks = " AND ".join(f"x.{c} IS NOT NULL" for c in dict.fromkeys([key, *NOT_NULL[name]]))
    if name == "api_requests":
        source, unique = "(SELECT DISTINCT * FROM api_requests)", ""
    else:
        source, unique = name, f" AND (SELECT count(*) FROM {name} y WHERE y.{key} = x.{key}) = 1"
    return (
        f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE ok) AS row_count, "
        f"count(*) FILTER (WHERE NOT ok) AS rejected_count "
        f"FROM (SELECT ({checks}{unique}) AS ok FROM {source} x) t"
    )


LOAD_SHOP_TABLES_SQL = "\n UNION ALL \n".join(_load_report_sql(name) for name in SHOP_TABLES)
