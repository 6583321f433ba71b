"""Jobs that build the warehouse tables from a folder of raw feeds.

Each ``build_*`` function takes a session and the folder holding the raw
feeds, runs the builder of ``plans.warehouse`` over them, replaces the saved
table ``<env>_<layer>.<name>`` and returns the saved table. The ``*_plan``
functions return the same result unsaved, as one lazy plan, for callers that
compose further (reports, lookups, benchmarks with a no-op sink).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.plans import warehouse as W
from procurelake.sources.tables import RawFeeds, overwrite_table


def tenders_plan(feeds: RawFeeds) -> DataFrame:
    return W.tenders(feeds.procedimientos, feeds.funcionariorol, feeds.sector_institucional)


def catalog_items_plan(feeds: RawFeeds) -> DataFrame:
    return W.catalog_items(feeds.identificacionbs, feeds.productobs)


def tender_lines_plan(feeds: RawFeeds) -> DataFrame:
    return W.tender_lines(feeds.lineasproc, tenders_plan(feeds), catalog_items_plan(feeds))


def bid_lines_plan(feeds: RawFeeds) -> DataFrame:
    return W.bid_lines(feeds.ofertas, feeds.lineasofertadas, feeds.representantes,
                       feeds.consorcios)


def consortium_members_plan(feeds: RawFeeds) -> DataFrame:
    return W.consortium_members(feeds.consorcios)


def award_lines_plan(feeds: RawFeeds) -> DataFrame:
    return W.award_lines(feeds.lineasadjudicadas, feeds.adjudicaciones, feeds.productobs)


def requested_lines(feeds: RawFeeds) -> DataFrame:
    """(nro_sicop, nro_linea) of every tender-line row, typed as in
    ``tender_lines``. Tender and catalogue ids are unique in their feeds, so
    ``tender_lines`` has exactly one row per requested-line row; reading the
    two columns here spares the line summary the tender and catalogue joins,
    which the optimizer cannot remove from the middle of a join chain."""
    return feeds.lineasproc.select(F.col("nro_sicop").cast("string").alias("nro_sicop"),
                                   F.col("numero_linea").try_cast("int").alias("nro_linea"))


def bid_rows(feeds: RawFeeds) -> DataFrame:
    return W.bid_line_rows(feeds.ofertas, feeds.lineasofertadas)


def line_summary_plan(feeds: RawFeeds) -> DataFrame:
    return W.line_summary(requested_lines(feeds), bid_rows(feeds), award_lines_plan(feeds))


def amount_ledger_plan(feeds: RawFeeds) -> DataFrame:
    return W.amount_ledger(award_lines_plan(feeds), bid_rows(feeds))


def requested_line_context(feeds: RawFeeds) -> DataFrame:
    """The first eighteen ``tender_lines`` columns (the line and its tender's
    own columns), without the officials and catalogue nesting that the
    awarded-lines report does not show. Distinct tender rows play the role
    of the grouped tenders table (institution ids are unique, so the
    institution join adds no rows)."""
    tender_cols = ["nro_sicop", "cedula_institucion", "nro_procedimiento", "cod_unidad_compra",
                   "nombre_unidad_compra", "tipo_procedimiento", "modalidad_procedimiento",
                   "excepcion_cd", "descripcion"]
    t = feeds.procedimientos.select(*tender_cols).distinct().alias("t")
    lp = feeds.lineasproc.alias("lp")
    joined = lp.join(t, F.col("lp.nro_sicop") == F.col("t.nro_sicop"), "left")
    return joined.select(
        F.col("lp.nro_sicop").cast("string").alias("nro_sicop"),
        F.col("lp.numero_linea").try_cast("int").alias("nro_linea"),
        F.col("lp.numero_partida").try_cast("int").alias("nro_partida"),
        F.col("lp.cantidad_solicitada").try_cast("double").try_cast("int")
         .alias("cantidad_solicitada"),
        F.col("lp.precio_unitario_estimado").try_cast("double").alias("precio_unitario_estimado"),
        F.col("lp.tipo_moneda").cast("string").alias("tipo_moneda"),
        F.col("lp.tipo_cambio_crc").try_cast("double").alias("tipo_cambio_crc"),
        F.col("lp.tipo_cambio_dolar").try_cast("double").alias("tipo_cambio_dolar"),
        F.col("lp.codigo_identificacion").cast("string").alias("codigo_identificacion"),
        F.col("lp.subpartida_og").cast("string").alias("subpartida_og"),
        *[F.col(f"t.{c}").cast("string").alias(c) for c in tender_cols[1:]])


def awarded_lines_report_plan(feeds: RawFeeds) -> DataFrame:
    return W.awarded_lines_report(requested_line_context(feeds), award_lines_plan(feeds))


PLANS = {
    "tenders": ("silver", tenders_plan),
    "catalog_items": ("silver", catalog_items_plan),
    "tender_lines": ("silver", tender_lines_plan),
    "bid_lines": ("silver", bid_lines_plan),
    "consortium_members": ("silver", consortium_members_plan),
    "award_lines": ("silver", award_lines_plan),
    "line_summary": ("gold", line_summary_plan),
    "amount_ledger": ("gold", amount_ledger_plan),
    "awarded_lines_report": ("gold", awarded_lines_report_plan),
}
SORT_KEYS = {"line_summary": ["nro_sicop"]}


def build_table(spark: SparkSession, source_dir: str, name: str, env: str = "dev") -> DataFrame:
    """Rebuild one warehouse table from raw feeds and return the saved table."""
    layer, plan = PLANS[name]
    return overwrite_table(plan(RawFeeds(spark, source_dir)), name, env=env, layer=layer,
                           sort_by=SORT_KEYS.get(name), source=source_dir)


def build_tenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenders with institution and nested officials, saved as ``tenders``."""
    return build_table(spark, source_dir, "tenders")


def build_catalog_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue items with nested products, saved as ``catalog_items``."""
    return build_table(spark, source_dir, "catalog_items")


def build_tender_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed requested lines with tender and item context, saved as ``tender_lines``."""
    return build_table(spark, source_dir, "tender_lines")


def build_bid_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bids with lines, representatives and consortia, saved as ``bid_lines``."""
    return build_table(spark, source_dir, "bid_lines")


def build_consortium_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member suppliers per consortium, saved as ``consortium_members``."""
    return build_table(spark, source_dir, "consortium_members")


def build_award_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated, typed award lines with their act, saved as ``award_lines``."""
    return build_table(spark, source_dir, "award_lines")


def build_line_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bids received and awarded per requested line, saved as ``line_summary``
    with rows sorted by tender id so that lookups skip row groups."""
    return build_table(spark, source_dir, "line_summary")


def build_amount_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award and bid lines in dollars and colones, saved as ``amount_ledger``."""
    return build_table(spark, source_dir, "amount_ledger")


def build_awarded_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested beside awarded per line, saved as ``awarded_lines_report``."""
    return build_table(spark, source_dir, "awarded_lines_report")
