"""Supplier networks: co-bidding, shared representatives, consortia.

Pairs come from ``operators.pairs.member_pairs`` (large groups are split into
blocks), and pair counts are aggregated with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.operators.graph import comembership_pagerank, connected_components
from procurelake.operators.ordered import rank_within
from procurelake.operators.pairs import member_pairs
from procurelake.session import materialize
from procurelake.sources.tables import RawFeeds

MIN_SHARED_TENDERS = 3
SIMILARITY_MIN_TENDERS = 5
SIMILARITY_THRESHOLD = 0.8   # reported pairs: Jaccard >= 0.8 (exact values)


def _bidders(feeds: RawFeeds) -> DataFrame:
    return (feeds.ofertas.where(F.col("cedula_proveedor").isNotNull())
            .select("nro_sicop", "cedula_proveedor").distinct())


def cobid_counts(feeds: RawFeeds, min_tenders: int = 1) -> DataFrame:
    """(a, b, tenders): distinct tenders both suppliers bid on, a < b, for pairs
    with at least ``min_tenders`` of them.

    With all tenders in one order of size, the smallest that such a pair shares is
    followed by ``min_tenders - 1`` others that it shares. So it is not among that many
    largest tenders of either supplier, and suppliers only meet at their other ones.
    The largest are then looked up for the pairs found, which spares pairing all the
    bidders of a tender that thousands bid on.
    """
    bidders = _bidders(feeds).where("nro_sicop is not null")
    if min_tenders < 2:
        return (member_pairs(bidders, "nro_sicop", "cedula_proveedor")
                .groupBy("a", "b").agg(F.count(F.lit(1)).alias("tenders")))
    sizes = bidders.groupBy("nro_sicop").agg(F.count(F.lit(1)).alias("size"))
    largest_first = Window.partitionBy("cedula_proveedor").orderBy(F.desc("size"), F.desc("nro_sicop"))
    largest = materialize(
        bidders.join(sizes, "nro_sicop").withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") < min_tenders)
        .groupBy("cedula_proveedor").agg(F.collect_list("nro_sicop").alias("largest")), "largest")
    bids = materialize(bidders.join(largest, "cedula_proveedor").select(
        "cedula_proveedor", "nro_sicop", F.array_contains("largest", F.col("nro_sicop")).alias("is_largest")), "bids")
    met = materialize(member_pairs(bids.where("not is_largest"), "nro_sicop", "cedula_proveedor")
                      .groupBy("a", "b").agg(F.count(F.lit(1)).alias("tenders")), "pairs")
    for_a, for_b = (largest.select(F.col("cedula_proveedor").alias(c), F.col("largest").alias(f"largest_{c}"))
                    for c in ("a", "b"))
    pairs = met.join(for_a, "a").join(for_b, "b")
    # A tender that is among the largest of one supplier only counts if the other bid on it too.
    only = [pairs.select("a", "b", F.col(other).alias("cedula_proveedor"),
                         F.explode(F.array_except(f"largest_{one}", f"largest_{other}")).alias("nro_sicop"))
            for one, other in (("a", "b"), ("b", "a"))]
    looked_up = (only[0].unionAll(only[1])
                 .join(bids.where("not is_largest").drop("is_largest"), ["cedula_proveedor", "nro_sicop"])
                 .select("a", "b", F.lit(1).alias("tenders")))
    return (pairs.select("a", "b", (F.col("tenders") + F.size(F.array_intersect("largest_a", "largest_b")))
                         .alias("tenders"))
            .unionAll(looked_up).groupBy("a", "b").agg(F.sum("tenders").alias("tenders"))
            .where(F.col("tenders") >= min_tenders))


def co_bidding_pairs(feeds: RawFeeds, min_tenders: int = MIN_SHARED_TENDERS) -> DataFrame:
    """Supplier pairs bidding together on at least ``min_tenders`` tenders."""
    return (cobid_counts(feeds, min_tenders)
            .select(F.col("a").alias("proveedor_a"), F.col("b").alias("proveedor_b"), "tenders"))


def shared_representatives(feeds: RawFeeds) -> DataFrame:
    """Supplier pairs sharing at least one legal representative."""
    reps = feeds.representantes.select("cedula_representante", "cedula_proveedor")
    return (member_pairs(reps, "cedula_representante", "cedula_proveedor")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
            .select(F.col("a").alias("proveedor_a"), F.col("b").alias("proveedor_b"), "shared"))


def official_representative_conflict(feeds: RawFeeds) -> DataFrame:
    """Tenders where a handling official also legally represents a bidder."""
    officials = (feeds.funcionariorol.where(F.col("cedula_funcionario").isNotNull())
                 .select("nro_sicop", F.col("cedula_funcionario").alias("cedula_persona"))
                 .distinct())
    reps = (feeds.representantes.where(F.col("cedula_representante").isNotNull())
            .select(F.col("cedula_representante").alias("cedula_persona"), "cedula_proveedor")
            .distinct())
    bids = (feeds.ofertas.where(F.col("cedula_proveedor").isNotNull())
            .select("nro_sicop", "cedula_proveedor", "nro_oferta").distinct())
    return (officials.join(reps, "cedula_persona").join(bids, ["nro_sicop", "cedula_proveedor"])
            .select("nro_sicop", "cedula_persona", "cedula_proveedor", "nro_oferta").distinct())


def consortium_components(feeds: RawFeeds) -> DataFrame:
    """Groups of suppliers linked directly or indirectly through consortia."""
    members = (feeds.consorcios.where(F.col("cedula_proveedor").isNotNull()
                                      & F.col("nro_consorcio").isNotNull())
               .select("cedula_proveedor", "nro_consorcio").distinct())
    comp = connected_components(members, "cedula_proveedor", "nro_consorcio")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    consortia = (members.join(comp, "cedula_proveedor").groupBy("component")
                 .agg(F.countDistinct("nro_consorcio").alias("consortia")))
    return (comp.join(sizes, "component").join(consortia, "component")
            .select("cedula_proveedor", "component", "size", "consortia"))


def supplier_cobid_rank(feeds: RawFeeds) -> DataFrame:
    """Weighted PageRank of suppliers in the co-bidding network."""
    return (comembership_pagerank(_bidders(feeds), "cedula_proveedor", "nro_sicop")
            .withColumnRenamed("node", "cedula_proveedor"))


def cobid_similarity(feeds: RawFeeds, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Supplier pairs whose sets of tenders are nearly the same (Jaccard),
    among suppliers with at least five tenders.

    Two such sets share one of each one's rarest tenders: of n tenders, a similar
    set can miss at most n - threshold * n. So suppliers only meet at those, where few
    others bid, and the pairs found that way are then counted over all their tenders.
    """
    bidders = _bidders(feeds)
    rarity = bidders.groupBy("nro_sicop").agg(F.count("*").alias("bidders"))
    ordered = bidders.join(rarity, "nro_sicop").select(
        "cedula_proveedor", F.struct("bidders", "nro_sicop").alias("tender"))
    ranked = materialize(rank_within(ordered, ["cedula_proveedor"], "tender", size_col="n")
                         .where(F.col("n") >= SIMILARITY_MIN_TENDERS)
                         .select("cedula_proveedor", "tender.nro_sicop", "rank", "n"), "tenders")
    rarest = ranked.where(F.col("rank") <= F.col("n") - F.ceil(threshold * F.col("n") - 1e-9) + 1)
    member = F.struct("cedula_proveedor", "n").alias("member")
    a, b = F.col("a"), F.col("b")
    pairs = (member_pairs(rarest.select("nro_sicop", member), "nro_sicop", "member")
             .where(F.least(a["n"], b["n"]) >= threshold * F.greatest(a["n"], b["n"]) - 1e-9)
             .select(a["cedula_proveedor"].alias("a"), b["cedula_proveedor"].alias("b"),
                     (a["n"] + b["n"]).alias("both")).distinct())
    tenders = ranked.select("cedula_proveedor", "nro_sicop")
    common = (pairs.join(tenders.withColumnRenamed("cedula_proveedor", "a"), "a")
              .join(tenders.withColumnRenamed("cedula_proveedor", "b"), ["b", "nro_sicop"])
              .groupBy("a", "b", "both").agg(F.count("*").alias("common")))
    return (common.select(F.col("a").alias("proveedor_a"), F.col("b").alias("proveedor_b"),
                          (F.col("common") / (F.col("both") - F.col("common"))).alias("jaccard"))
            .where(F.col("jaccard") >= threshold))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB): plain self-joins.
# --------------------------------------------------------------------------

CO_BIDDING_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT nro_sicop, cedula_proveedor FROM ofertas
           WHERE cedula_proveedor IS NOT NULL)
SELECT x.cedula_proveedor AS proveedor_a, y.cedula_proveedor AS proveedor_b,
       count(*) AS tenders
FROM b x JOIN b y ON x.nro_sicop = y.nro_sicop AND x.cedula_proveedor < y.cedula_proveedor
GROUP BY 1, 2 HAVING count(*) >= 3
"""

SHARED_REPRESENTATIVES_SQL = """
WITH r AS (SELECT DISTINCT cedula_representante, cedula_proveedor FROM representantes
           WHERE cedula_representante IS NOT NULL AND cedula_proveedor IS NOT NULL)
SELECT x.cedula_proveedor AS proveedor_a, y.cedula_proveedor AS proveedor_b,
       count(*) AS shared
FROM r x JOIN r y ON x.cedula_representante = y.cedula_representante
                 AND x.cedula_proveedor < y.cedula_proveedor
GROUP BY 1, 2
"""

OFFICIAL_REPRESENTATIVE_CONFLICT_SQL = """
SELECT DISTINCT f.nro_sicop, f.cedula_funcionario AS cedula_persona, r.cedula_proveedor,
       o.nro_oferta
FROM funcionariorol f
JOIN representantes r ON f.cedula_funcionario = r.cedula_representante
JOIN ofertas o ON o.nro_sicop = f.nro_sicop AND o.cedula_proveedor = r.cedula_proveedor
"""
