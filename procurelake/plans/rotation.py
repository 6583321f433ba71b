"""Suppliers that take turns winning an institution's tenders.

Whoever wins by chance sometimes wins twice in a row. Suppliers who share out the
tenders among themselves do not: one's win is followed by another's, time after time.
So an institution's winners are put in order, and two kinds of evidence are compared
with what the same wins in random order would give: how often one supplier's win
follows another's, which links suppliers into groups, and how rarely a group's own
sequence of wins repeats a supplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.operators.graph import linked_components
from procurelake.operators.ordered import previous_within
from procurelake.session import materialize
from procurelake.sources.tables import RawFeeds

FEWEST_WINS = 4
FOLLOWS = 2.0  # standard deviations above chance that link two suppliers
REPEATS = 3.0  # standard deviations below chance that make a group suspicious
PLACE = ["fecha_publicacion", "nro_sicop"]


def tender_winners(feeds: RawFeeds) -> DataFrame:
    """Dated tenders with the supplier that won most of their lines (the smaller id if equal)."""
    lines = (feeds.lineasadjudicadas.join(
        feeds.ofertas.select("nro_oferta", F.col("cedula_proveedor").alias("winner")).distinct(), "nro_oferta")
        .where("winner is not null").select("nro_sicop", "nro_linea", "winner").distinct())
    won = lines.groupBy("nro_sicop", "winner").agg(F.count("*").alias("n")).groupBy("nro_sicop").agg(
        F.max_by("winner", F.struct("n", -F.col("winner"))).alias("winner"))
    return (feeds.procedimientos.where("cedula_institucion is not null and fecha_publicacion is not null")
            .select("nro_sicop", "cedula_institucion", "fecha_publicacion").join(won, "nro_sicop"))


def rotating_groups(wins: DataFrame) -> DataFrame:
    """Suspicious groups among (``cedula_institucion``, ``winner``, ``fecha_publicacion``, ``nro_sicop``).

    One row per institution and supplier of a group: ``group_id`` (the group's smallest
    supplier), ``wins`` of the supplier, ``group_wins``, ``repeats`` (wins that followed
    one of the same supplier within the group), ``expected_repeats`` by chance, and
    ``score``, how many standard deviations lie between them. Suppliers with fewer than
    four wins at an institution are no evidence either way and are left out.
    """
    place = ["cedula_institucion", "winner"]
    often = wins.groupBy(*place).agg(F.count("*").alias("wins")).where(F.col("wins") >= FEWEST_WINS)
    regular = materialize(wins.join(often, place), "wins")
    follows = (previous_within(regular, ["cedula_institucion"], PLACE, ["winner", "wins"])
               .where("prev_winner is not null and prev_winner != winner")
               .groupBy("cedula_institucion", "winner", "prev_winner")
               .agg(F.count("*").alias("n"), F.first("wins").alias("own"), F.first("prev_wins").alias("other")))
    totals = regular.groupBy("cedula_institucion").agg(F.count("*").alias("total"))
    chance = F.col("own") * F.col("other") / F.col("total")
    node = lambda supplier: F.struct("cedula_institucion", F.col(supplier).alias("winner"))
    links = (follows.join(totals, "cedula_institucion").where(F.col("n") >= chance + FOLLOWS * F.sqrt(chance))
             .select(node("winner").alias("a"), node("prev_winner").alias("b")))
    groups = linked_components(links).select("node.*", F.col("component.winner").alias("group_id"))

    members = materialize(regular.join(groups, place), "wins")
    keys = ["cedula_institucion", "group_id"]
    repeats = previous_within(members, keys, PLACE, ["winner"]).groupBy(*keys).agg(
        F.count("*").alias("group_wins"), F.count_if(F.col("winner") == F.col("prev_winner")).alias("repeats"))
    suppliers = members.select(*keys, "winner", "wins").distinct()
    pairs = suppliers.groupBy(*keys).agg(F.sum(F.col("wins") * (F.col("wins") - 1)).alias("pairs"))
    share = F.col("pairs") / (F.col("group_wins") * (F.col("group_wins") - 1))
    expected = share * (F.col("group_wins") - 1)
    judged = (repeats.join(pairs, keys).withColumn("expected_repeats", expected)
              .withColumn("score", (expected - F.col("repeats")) / F.sqrt(expected * (1 - share)))
              .where(F.col("score") >= REPEATS).drop("pairs"))
    return suppliers.join(judged, keys).select(
        "cedula_institucion", "group_id", F.col("winner").alias("cedula_proveedor"), "wins", "group_wins", "repeats",
        "expected_repeats", "score")


def bid_rotation_detection(feeds: RawFeeds) -> DataFrame:
    """Groups of suppliers that appear to take turns winning one institution's tenders."""
    return rotating_groups(tender_winners(feeds))
