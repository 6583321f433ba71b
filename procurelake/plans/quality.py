"""Data-quality reports over the raw feeds.

Each report reads the feeds it needs once; per-table reports are unions of
one aggregate per table, so a single Spark job profiles every feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.functions.expressions import (
    BID_ELIGIBLE, BID_SUBMITTED, COLONES, DOLLARS, days_between, fold_accents, hours_between,
)
from procurelake.plans.warehouse import MILESTONES
from procurelake.sources.tables import FEEDS, RawFeeds


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def feed_row_counts(feeds: RawFeeds) -> DataFrame:
    """Row count of every raw feed, repeated rows and NULLs included."""
    return _union([feeds.get(n).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(n).alias("feed"), "rows") for n in FEEDS])


def duplicate_rows_report(feeds: RawFeeds) -> DataFrame:
    """Rows, distinct rows and exact repeats of every raw feed."""
    frames = []
    for n in FEEDS:
        df = feeds.get(n)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(groups.agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                      .select(F.lit(n).alias("feed"), F.coalesce("rows", F.lit(0)).alias("rows"),
                              "distinct_rows"))
    return _union(frames).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


def null_profile(feeds: RawFeeds) -> DataFrame:
    """Per (feed, column): rows, NULL values and distinct non-NULL values.

    Rows are turned into (column, value) pairs and counted per value before the shuffle,
    so it carries each task's distinct values and not the rows.
    """
    frames = []
    for n in FEEDS:
        df = feeds.get(n)
        text = {c: (F.col(c) + 0.0 if kind in ("double", "float") else F.col(c)).cast("string")  # -0.0 equals 0.0
                for c, kind in df.dtypes}
        values = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column"), value.alias("value"))
                                              for c, value in text.items()))))
        empty = feeds.spark.createDataFrame([(c, None, 0) for c in df.columns], "column string, value string, n long")
        counts = values.groupBy("column", "value").agg(F.count("*").alias("n")).unionAll(empty)
        frames.append(counts.groupBy("column").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values")).select(F.lit(n).alias("feed"), "*"))
    return _union(frames)


# Child -> parent references checked between feeds.
REFERENCES = [
    ("lineasproc", ["nro_sicop"], "procedimientos", ["nro_sicop"]),
    ("ofertas", ["nro_sicop"], "procedimientos", ["nro_sicop"]),
    ("lineasofertadas", ["nro_oferta", "nro_sicop"], "ofertas", ["nro_oferta", "nro_sicop"]),
    ("lineasofertadas", ["nro_sicop", "nro_linea"], "lineasproc", ["nro_sicop", "numero_linea"]),
    ("lineasadjudicadas", ["nro_sicop", "nro_acto"], "adjudicaciones", ["nro_sicop", "nro_acto"]),
    ("lineasadjudicadas", ["nro_oferta"], "ofertas", ["nro_oferta"]),
    ("lineasadjudicadas", ["codigo_producto"], "productobs", ["codigo_producto"]),
    ("lineasproc", ["codigo_identificacion"], "identificacionbs", ["codigo_identificacion"]),
    ("procedimientos", ["cedula_institucion"], "sector_institucional", ["cedula"]),
    ("funcionariorol", ["nro_sicop"], "procedimientos", ["nro_sicop"]),
]


def relation_name(child: str, ccols: list[str], parent: str) -> str:
    return f"{child}.{','.join(ccols)}->{parent}"


def orphan_references(feeds: RawFeeds) -> DataFrame:
    """Per relation: child rows with all key columns set, and how many of
    them point at no parent row. Child rows are counted per key before the join, so
    each key crosses the network about once, however many rows share it."""
    frames = []
    for child, ccols, parent, pcols in REFERENCES:
        keys = [f"_k{i}" for i in range(len(ccols))]
        c = feeds.get(child).select(*[F.col(a).alias(k) for a, k in zip(ccols, keys)]) \
            .where(reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys])) \
            .groupBy(*keys).agg(F.count("*").alias("_rows"))
        p = (feeds.get(parent).select(*[F.col(a).alias(k) for a, k in zip(pcols, keys)])
             .distinct().withColumn("_hit", F.lit(True)))
        joined = c.join(p, keys, "left")
        lost = F.sum(F.when(F.col("_hit").isNull(), F.col("_rows")))
        frames.append(joined.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"),
                                 F.coalesce(lost, F.lit(0)).alias("orphans"))
                      .select(F.lit(relation_name(child, ccols, parent)).alias("relation"),
                              "child_rows", "orphans"))
    return _union(frames)


CURRENCY_FEEDS = ["lineasproc", "lineasofertadas", "lineasadjudicadas"]


def currency_token_audit(feeds: RawFeeds) -> DataFrame:
    """Currency tokens per feed, their canonical form (trimmed, upper case)
    and whether the written token already is canonical."""
    frames = [feeds.get(n).groupBy(F.col("tipo_moneda").alias("token"))
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("feed"), "token", "rows")
              for n in CURRENCY_FEEDS]
    canonical = F.upper(F.regexp_replace("token", r"^\s+|\s+$", ""))
    return (_union(frames).withColumn("canonical", canonical)
            .withColumn("exact", F.col("token").eqNullSafe(F.col("canonical"))))


def exchange_rate_anomalies(feeds: RawFeeds) -> DataFrame:
    """Distinct bid and award lines whose rate cannot convert their amount."""
    frames = []
    for n in ["lineasofertadas", "lineasadjudicadas"]:
        d = feeds.get(n).distinct()
        rate = (F.when(F.col("tipo_moneda") == COLONES, F.col("tipo_cambio_dolar"))
                .when(F.col("tipo_moneda") == DOLLARS, F.col("tipo_cambio_crc")))
        checked = d.where(F.col("tipo_moneda").isin(COLONES, DOLLARS)).select(
            "tipo_moneda", F.when(rate.isNull(), "null_rate").when(rate == 0, "zero_rate")
            .alias("problem"))
        frames.append(checked.where(F.col("problem").isNotNull())
                      .groupBy("tipo_moneda", "problem").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(n).alias("feed"), "tipo_moneda", "problem", "rows"))
    return _union(frames)


def representative_dates_check(feeds: RawFeeds) -> DataFrame:
    """Representatives whose mandate ends before it starts."""
    r = feeds.representantes
    return (r.where(F.col("fecha_fin_presentacion") < F.col("fecha_inscripcion"))
            .select("cedula_proveedor", "cedula_representante", "fecha_inscripcion",
                    "fecha_fin_presentacion",
                    days_between("fecha_fin_presentacion", "fecha_inscripcion").alias("days")))


def bids_after_close(feeds: RawFeeds) -> DataFrame:
    """Bids submitted after their tender stopped receiving bids."""
    bids = feeds.ofertas.select("nro_oferta", "nro_sicop",
                                F.col("fecha_presentacion").alias("presented")).distinct()
    closes = feeds.procedimientos.select("nro_sicop", F.col("fecha_cierre_recepcion").alias("closed"))
    return (bids.join(closes, "nro_sicop").where(F.col("presented") > F.col("closed"))
            .select("nro_oferta", "nro_sicop", "presented", "closed",
                    hours_between("presented", "closed").alias("hours_late")))


def is_eligible(estado: str = "estado", elegible: str = "elegible") -> F.Column:
    """A bid is eligible when submitted and declared eligible (exact tokens)."""
    return (F.col(estado).eqNullSafe(F.lit(BID_SUBMITTED[0]))
            & F.col(elegible).eqNullSafe(F.lit(BID_ELIGIBLE[0])))


def awards_to_ineligible_bids(feeds: RawFeeds) -> DataFrame:
    """Award lines granted to bids that were not eligible or not submitted."""
    keys = ["nro_sicop", "nro_acto", "nro_oferta", "nro_linea"]
    awards = feeds.lineasadjudicadas.select(*keys).distinct()
    bids = (feeds.ofertas.select("nro_oferta", "estado", "elegible").distinct()
            .where(~is_eligible()))
    return awards.join(bids, "nro_oferta").select(*keys, "estado", "elegible").distinct()


def awards_without_bid_line(feeds: RawFeeds) -> DataFrame:
    """Award lines that match no bid line of the same bid and line."""
    keys = ["nro_sicop", "nro_acto", "nro_oferta", "nro_linea"]
    awards = (feeds.lineasadjudicadas.select(*keys).distinct()
              .where(F.col("nro_oferta").isNotNull() & F.col("nro_linea").isNotNull()))
    bid_lines = feeds.lineasofertadas.select("nro_oferta", "nro_linea").distinct()
    bids = feeds.lineasofertadas.select("nro_oferta").distinct().withColumn("_bid", F.lit(True))
    return (awards.join(bid_lines, ["nro_oferta", "nro_linea"], "left_anti")
            .join(bids, "nro_oferta", "left")
            .select(*keys, F.when(F.col("_bid").isNull(), "no_bid").otherwise("no_line")
                    .alias("reason")))


def rescued_values_report(feeds: RawFeeds) -> DataFrame:
    """Values that failed to parse at landing, per feed and column: how many
    rows carry one and the smallest such text."""
    frames = []
    for n in ["ofertas", "lineasofertadas"]:
        kv = (feeds.get(n).where(F.col("_rescued_data").isNotNull())
              .select(F.explode(F.from_json("_rescued_data",
                                            T.MapType(T.StringType(), T.StringType())))))
        frames.append(kv.groupBy(F.col("key").alias("column"))
                      .agg(F.count(F.lit(1)).alias("rows"), F.min("value").alias("example"))
                      .select(F.lit(n).alias("feed"), "column", "rows", "example"))
    return _union(frames)


def milestone_violation(milestones: list[str] = MILESTONES) -> F.Column:
    """Name of the first milestone earlier than its preceding non-NULL one."""
    checks = []
    for i in range(1, len(milestones)):
        prev = F.coalesce(*[F.col(m) for m in reversed(milestones[:i])]) if i > 1 \
            else F.col(milestones[0])
        checks.append((F.col(milestones[i]) < prev, milestones[i]))
    expr = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def tender_milestone_check(feeds: RawFeeds) -> DataFrame:
    """Tenders whose milestones go backwards, with the first offending one."""
    return (feeds.procedimientos.select("nro_sicop", milestone_violation().alias("violation"))
            .where(F.col("violation").isNotNull()))


def split_clean_and_quarantine(feeds: RawFeeds) -> tuple[DataFrame, DataFrame]:
    """Valid tenders, and invalid tenders with their violation."""
    checked = feeds.procedimientos.withColumn("violation", milestone_violation())
    return (checked.where(F.col("violation").isNull()).drop("violation"),
            checked.where(F.col("violation").isNotNull()))


def institution_name_variants(feeds: RawFeeds) -> DataFrame:
    """Institution names equal after removing accents, case and spacing
    differences, held by at least two rows differing in name or id."""
    s = feeds.sector_institucional.select("cedula", "nombre_institucion")
    norm = F.regexp_replace(F.regexp_replace(fold_accents("nombre_institucion"), r"\s+", " "),
                            r"^ | $", "")
    return (s.withColumn("normalized", norm).groupBy("normalized")
            .agg(F.count_distinct("nombre_institucion", "cedula").alias("_n"),
                 F.array_sort(F.collect_set("nombre_institucion")).alias("names"),
                 F.array_sort(F.collect_set("cedula")).alias("cedulas"))
            .where(F.col("_n") >= 2).drop("_n"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).
# --------------------------------------------------------------------------

FEED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feed, count(*) AS rows FROM {n}" for n in FEEDS)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feed, (SELECT count(*) FROM {n}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeats"
    for n in FEEDS)

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{relation_name(c, cc, p)}' AS relation, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE "
    + " AND ".join(f"{p}.{pc} = c.{ch}" for ch, pc in zip(cc, pcs))
    + f")) AS orphans FROM {c} c WHERE "
    + " AND ".join(f"c.{ch} IS NOT NULL" for ch in cc)
    for c, cc, p, pcs in REFERENCES)

CURRENCY_TOKEN_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feed, tipo_moneda AS token, count(*) AS rows, "
    f"upper(regexp_replace(tipo_moneda, '^\\s+|\\s+$', '', 'g')) AS canonical, "
    f"tipo_moneda IS NOT DISTINCT FROM upper(regexp_replace(tipo_moneda, '^\\s+|\\s+$', '', 'g')) "
    f"AS exact FROM {n} GROUP BY tipo_moneda"
    for n in CURRENCY_FEEDS)

EXCHANGE_RATE_ANOMALIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS feed, tipo_moneda, problem, count(*) AS rows FROM (
      SELECT tipo_moneda,
             CASE WHEN r IS NULL THEN 'null_rate' WHEN r = 0 THEN 'zero_rate' END AS problem
      FROM (SELECT tipo_moneda, CASE WHEN tipo_moneda = 'CRC' THEN tipo_cambio_dolar
                                     ELSE tipo_cambio_crc END AS r
            FROM (SELECT DISTINCT * FROM {n}) WHERE tipo_moneda IN ('CRC', 'USD')))
    WHERE problem IS NOT NULL GROUP BY 1, 2, 3"""
    for n in ["lineasofertadas", "lineasadjudicadas"])

REPRESENTATIVE_DATES_CHECK_SQL = """
SELECT cedula_proveedor, cedula_representante, fecha_inscripcion, fecha_fin_presentacion,
       (epoch_us(fecha_fin_presentacion) - epoch_us(fecha_inscripcion)) / 86400000000.0 AS days
FROM representantes WHERE fecha_fin_presentacion < fecha_inscripcion
"""

BIDS_AFTER_CLOSE_SQL = """
SELECT o.nro_oferta, o.nro_sicop, o.fecha_presentacion AS presented,
       p.fecha_cierre_recepcion AS closed,
       (epoch_us(o.fecha_presentacion) - epoch_us(p.fecha_cierre_recepcion)) / 3600000000.0
         AS hours_late
FROM (SELECT DISTINCT nro_oferta, nro_sicop, fecha_presentacion FROM ofertas) o
JOIN procedimientos p ON o.nro_sicop = p.nro_sicop
WHERE o.fecha_presentacion > p.fecha_cierre_recepcion
"""

AWARDS_TO_INELIGIBLE_BIDS_SQL = """
SELECT DISTINCT a.nro_sicop, a.nro_acto, a.nro_oferta, a.nro_linea, o.estado, o.elegible
FROM lineasadjudicadas a JOIN ofertas o ON a.nro_oferta = o.nro_oferta
WHERE NOT (coalesce(o.estado = 'Presentada', false) AND coalesce(o.elegible = 'Sí', false))
"""

AWARDS_WITHOUT_BID_LINE_SQL = """
SELECT DISTINCT a.nro_sicop, a.nro_acto, a.nro_oferta, a.nro_linea,
       CASE WHEN NOT EXISTS (SELECT 1 FROM lineasofertadas l WHERE l.nro_oferta = a.nro_oferta)
            THEN 'no_bid' ELSE 'no_line' END AS reason
FROM lineasadjudicadas a
WHERE a.nro_oferta IS NOT NULL AND a.nro_linea IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lineasofertadas l
                  WHERE l.nro_oferta = a.nro_oferta AND l.nro_linea = a.nro_linea)
"""

RESCUED_VALUES_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS feed, k AS column, count(*) AS rows, min(v) AS example FROM (
      SELECT unnest(json_keys(_rescued_data)) AS k, _rescued_data FROM {n}
      WHERE _rescued_data IS NOT NULL) x,
      LATERAL (SELECT json_extract_string(x._rescued_data, '$."' || x.k || '"') AS v)
    GROUP BY 1, 2"""
    for n in ["ofertas", "lineasofertadas"])

TENDER_MILESTONE_CHECK_SQL = """
SELECT nro_sicop, violation FROM (
  SELECT nro_sicop, CASE
    WHEN fecha_invitacion < fecha_publicacion THEN 'fecha_invitacion'
    WHEN fecha_inicio_recepcion < coalesce(fecha_invitacion, fecha_publicacion)
      THEN 'fecha_inicio_recepcion'
    WHEN fecha_cierre_recepcion < coalesce(fecha_inicio_recepcion, fecha_invitacion,
                                           fecha_publicacion) THEN 'fecha_cierre_recepcion'
    WHEN fecha_apertura < coalesce(fecha_cierre_recepcion, fecha_inicio_recepcion,
                                   fecha_invitacion, fecha_publicacion) THEN 'fecha_apertura'
    WHEN fecha_limite_recursos < coalesce(fecha_apertura, fecha_cierre_recepcion,
                                          fecha_inicio_recepcion, fecha_invitacion,
                                          fecha_publicacion) THEN 'fecha_limite_recursos'
  END AS violation FROM procedimientos)
WHERE violation IS NOT NULL
"""
