"""Serving the line summary: key lookup, full listing and JSON export.

The lookup binds the tender id as a value (never pasted into SQL text), so
input such as ``1 OR 1=1`` simply matches nothing, and the equality is pushed
down to the Parquet scan of the saved table, whose rows are sorted by tender
id so that row groups are skipped by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.session import lake_root
from procurelake.sources.tables import new_version_name, read_table

DEFAULT_TENDER = "202100000000000"
SUMMARY_COLUMNS = ["nro_sicop", "nro_linea", "ofertas", "adjudicadas"]


def lookup(summary: DataFrame, key: str) -> DataFrame:
    """Every summary row of one tender, comparing the id exactly as text."""
    return summary.where(F.col("nro_sicop") == F.lit(str(key)))


#: How exported records write times: UTC, to the microsecond.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def json_records(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows as JSON objects: keys in column order, arrays as lists, NULLs
    written as explicit ``null`` rather than omitted."""
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", **JSON_TIMES})
    return df.select(*key_cols, record.alias("record"))


def saved_summary(spark: SparkSession, env: str = "dev") -> DataFrame:
    """The newest saved line summary of an environment. Reading it builds and writes
    nothing; an environment that was never refreshed raises an error."""
    return read_table(spark, "line_summary", env).select(*SUMMARY_COLUMNS)


def lookup_tender(spark: SparkSession, key: str = DEFAULT_TENDER, env: str = "dev") -> DataFrame:
    """One tender's rows of the saved line summary."""
    return lookup(saved_summary(spark, env), key)


def export_line_summary_json(spark: SparkSession, env: str = "dev", out_dir: str | None = None) -> DataFrame:
    """Export the saved line summary as JSON-lines files.

    Files go to ``out_dir`` (default: a new version folder under
    ``<lake>/exports/line_summary_json``);
    the returned frame holds the exported records with their keys.
    """
    records = json_records(saved_summary(spark, env), ["nro_sicop", "nro_linea"])
    exports = f"{lake_root(spark)}/exports/line_summary_json"
    target = out_dir or f"{exports}/{new_version_name(spark, exports)}"
    records.select("record").write.text(target)
    return records
