"""Tenders told as a whole: their events in order, and one nested record for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions.expressions import hours_between
from procurelake.operators.ordered import previous_within, rank_within
from procurelake.plans.serving import JSON_TIMES, json_records
from procurelake.plans.warehouse import MILESTONES
from procurelake.session import lake_root
from procurelake.sources.tables import RawFeeds, new_version_name


def procurement_event_log(feeds: RawFeeds) -> DataFrame:
    """Every dated event of every tender, numbered in time order.

    Events are the tender's milestones, the submission of each bid, and the two dates
    of each version of its award acts; source rows that repeat count once. ``horas`` is
    the time since the event before. A tender with very many events is spread over
    tasks: numbers and predecessors come from range-partitioned operators.
    """
    def events(rows: DataFrame, columns: list[str], reference) -> DataFrame:
        found = F.explode(F.array(*(F.struct(F.lit(c).alias("evento"), F.col(c).alias("momento")) for c in columns)))
        return (rows.select("nro_sicop", reference.alias("referencia"), found.alias("e"))
                .select("nro_sicop", "e.evento", "referencia", "e.momento").where("momento is not null"))

    log = (events(feeds.procedimientos, MILESTONES, F.lit(None).cast("string"))
           .unionAll(events(feeds.ofertas, ["fecha_presentacion"], F.col("nro_oferta").cast("string")))
           .unionAll(events(feeds.adjudicaciones, ["fecha_adj_firme", "fecha_comunicacion"],
                            F.concat(F.col("nro_acto").cast("string"), F.lit("/"), F.col("version").cast("string"))))
           .distinct())
    order = ["momento", "evento", "referencia"]
    numbered = rank_within(log.withColumn("place", F.struct(*order)), ["nro_sicop"], "place", "orden")
    timed = previous_within(numbered.drop("place"), ["nro_sicop"], ["orden"], ["momento"])
    return timed.select("nro_sicop", "evento", "referencia", "momento", "orden",
                        hours_between("momento", "prev_momento").alias("horas"))


PROCUREMENT_EVENT_LOG_SQL = """
WITH events AS (
  SELECT nro_sicop, evento, CAST(NULL AS VARCHAR) AS referencia, momento
  FROM (UNPIVOT procedimientos ON fecha_publicacion, fecha_invitacion, fecha_inicio_recepcion,
        fecha_cierre_recepcion, fecha_apertura, fecha_limite_recursos INTO NAME evento VALUE momento)
  UNION SELECT nro_sicop, 'fecha_presentacion', nro_oferta, fecha_presentacion FROM ofertas
  UNION SELECT nro_sicop, 'fecha_adj_firme', nro_acto || '/' || version, fecha_adj_firme FROM adjudicaciones
  UNION SELECT nro_sicop, 'fecha_comunicacion', nro_acto || '/' || version, fecha_comunicacion FROM adjudicaciones)
SELECT nro_sicop, evento, referencia, momento, CAST(row_number() OVER w AS INTEGER) AS orden,
       (epoch_us(momento) - epoch_us(lag(momento) OVER w)) / 3.6e9 AS horas
FROM events WHERE momento IS NOT NULL
WINDOW w AS (PARTITION BY nro_sicop ORDER BY momento, evento, referencia)
"""


def tender_records(feeds: RawFeeds) -> DataFrame:
    """One self-contained record for each tender: buyer, requested lines, bids, awards.

    Names of suppliers, institutions, items and segments are filled in where they are
    known. Lists are empty, not NULL, where a tender has no lines, bids or awards.
    """
    def nested(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
        return rows.groupBy("nro_sicop").agg(F.collect_list(F.struct(*columns)).alias(name))

    suppliers = feeds.proveedores.select("cedula_proveedor", "nombre_proveedor")
    segments = feeds.jerarquiaclasificacionbs.select(
        F.col("codigoClasificacion").alias("codigo_clasificacion"), "nombreSegmento")
    items = (feeds.identificacionbs.select("codigo_identificacion", "nombre_identificacion", "codigo_clasificacion")
             .join(segments, "codigo_clasificacion", "left"))
    lines = nested(feeds.lineasproc.distinct().join(items, "codigo_identificacion", "left"), "lineas", [
        "numero_linea", "numero_partida", "cantidad_solicitada", "codigo_identificacion", "nombre_identificacion",
        "nombreSegmento"])
    headers = feeds.ofertas.select("nro_sicop", "nro_oferta", "cedula_proveedor", "fecha_presentacion").distinct()
    bids = nested(headers.join(suppliers, "cedula_proveedor", "left"), "ofertas", [
        "nro_oferta", "cedula_proveedor", "nombre_proveedor", "fecha_presentacion"])
    awards = nested(feeds.lineasadjudicadas.distinct().join(suppliers, "cedula_proveedor", "left"), "adjudicadas", [
        "nro_acto", "nro_linea", "nro_oferta", "cedula_proveedor", "nombre_proveedor", "cantidad_adjudicada",
        "precio_unitario_adjudicado", "tipo_moneda"])

    buyers = feeds.sector_institucional.select(
        F.col("cedula").alias("cedula_institucion"), "nombre_institucion", "sector")
    tenders = feeds.procedimientos.join(buyers, "cedula_institucion", "left").select(
        "nro_sicop", "tipo_procedimiento", "descripcion", "fecha_publicacion",
        F.struct("cedula_institucion", "nombre_institucion", "sector").alias("comprador"))
    for name, lists in (("lineas", lines), ("ofertas", bids), ("adjudicadas", awards)):
        tenders = tenders.join(lists, "nro_sicop", "left").withColumn(name, F.coalesce(name, F.array()))
    return tenders


TENDER_RECORDS_SQL = """
WITH lines AS (
  SELECT nro_sicop, list({'numero_linea': numero_linea, 'numero_partida': numero_partida,
      'cantidad_solicitada': cantidad_solicitada, 'codigo_identificacion': l.codigo_identificacion,
      'nombre_identificacion': nombre_identificacion, 'nombreSegmento': nombreSegmento}) AS lineas
  FROM (SELECT DISTINCT * FROM lineasproc) l LEFT JOIN identificacionbs i USING (codigo_identificacion)
  LEFT JOIN jerarquiaclasificacionbs h ON h.codigoClasificacion = i.codigo_clasificacion GROUP BY ALL),
bids AS (
  SELECT nro_sicop, list({'nro_oferta': nro_oferta, 'cedula_proveedor': o.cedula_proveedor,
      'nombre_proveedor': nombre_proveedor, 'fecha_presentacion': fecha_presentacion}) AS ofertas
  FROM (SELECT DISTINCT nro_sicop, nro_oferta, cedula_proveedor, fecha_presentacion FROM ofertas) o
  LEFT JOIN proveedores USING (cedula_proveedor) GROUP BY ALL),
awards AS (
  SELECT nro_sicop, list({'nro_acto': nro_acto, 'nro_linea': nro_linea, 'nro_oferta': nro_oferta,
      'cedula_proveedor': a.cedula_proveedor, 'nombre_proveedor': nombre_proveedor,
      'cantidad_adjudicada': cantidad_adjudicada, 'precio_unitario_adjudicado': precio_unitario_adjudicado,
      'tipo_moneda': tipo_moneda}) AS adjudicadas
  FROM (SELECT DISTINCT * FROM lineasadjudicadas) a LEFT JOIN proveedores USING (cedula_proveedor) GROUP BY ALL)
SELECT nro_sicop, tipo_procedimiento, descripcion, fecha_publicacion,
       {'cedula_institucion': cedula_institucion, 'nombre_institucion': nombre_institucion, 'sector': sector} AS comprador,
       coalesce(lineas, []) AS lineas, coalesce(ofertas, []) AS ofertas, coalesce(adjudicadas, []) AS adjudicadas
FROM procedimientos p LEFT JOIN sector_institucional s ON s.cedula = p.cedula_institucion
LEFT JOIN lines USING (nro_sicop) LEFT JOIN bids USING (nro_sicop) LEFT JOIN awards USING (nro_sicop)
"""


def publish_tender_records(feeds: RawFeeds) -> DataFrame:
    """Write the tender records as JSON lines, NULLs included, and return them.

    Every run writes a new version folder under ``<lake>/exports/tender_records``;
    the newest complete one is current.
    """
    spark = feeds.spark
    exports = f"{lake_root(spark)}/exports/tender_records"
    records = tender_records(feeds)
    folder = f"{exports}/{new_version_name(spark, exports)}"
    json_records(records, []).write.text(folder)
    return spark.read.schema(records.schema).json(folder, **JSON_TIMES)
