"""Which records of officials and representatives denote the same person.

A person id settles it where there is one. Records without an id are traced by name:
in any spelling of case, accents and spaces, with the words in any order, with one
word misspelt, or with one word left out or cut to its initial. A name that fits
several people proves nothing, so it is only given to a person if it fits no other.

Names are never compared pair by pair. Each name is filed under every form it might
also be written in, and a form remembers only the smallest and the largest id filed
under it, which tells whether it belongs to one person. So a frequent name costs one
row for each form, however many people bear it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.expressions import fold_accents
from procurelake.operators.graph import connected_components
from procurelake.session import materialize
from procurelake.sources.tables import RawFeeds

#: Feeds that name people: the entity each row belongs to, the person's name and id.
NAMED = {
    "funcionariorol": ("nro_sicop", "nombre_funcionario", "cedula_funcionario"),
    "representantes": ("cedula_proveedor", "nombre_representante", "cedula_representante"),
}
#: Small words that names are written with or without.
PARTICLES = ["de", "del", "la", "las", "los", "y"]
#: Shorter words are too often names of their own when a letter changes.
SHORTEST_MISSPELT = 5
#: What leads from a name to its person, strongest first.
EVIDENCE = SAME, MISSPELT, SHORTENED = ["same name", "one word misspelt", "one word shortened"]


def name_words(name: str | Column) -> Column:
    """Words of a name in alphabetical order, without case, accents and particles.

    Only the first line counts: feeds carry remarks behind a line break.
    """
    plain = fold_accents(F.split_part(F.ltrim(name), F.lit("\n"), F.lit(1)))
    return F.sort_array(F.array_except(F.split(plain, "[^a-z]+"), F.array(*map(F.lit, ["", *PARTICLES]))))


def _each_word(words: Column, spellings) -> Column:
    """Forms of a name in which one word takes any of its ``spellings``: the rest, a bar, the spelling."""
    return F.flatten(F.transform(words, lambda word, i: F.transform(
        spellings(word), lambda written: F.concat_ws(
            "|", F.concat_ws(" ", F.filter(words, lambda _, j: j != i)), written))))


def _misspelt(word: Column) -> Column:
    """The word, and the word without each of its letters: two words that differ in one
    letter, or in two swapped ones, have a form in common."""
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda k: F.concat(
        F.substr(word, F.lit(1), k - 1), F.substr(word, k + 1)))
    return F.when(F.length(word) >= SHORTEST_MISSPELT, F.array_append(without, word)).otherwise(F.array(word))


def _forms(words: Column, known: bool) -> Column:
    """Every (evidence, form) under which a name is filed, or looked up if not ``known``."""
    whole = F.concat_ws(" ", words)
    longer = _each_word(words, lambda word: F.array(F.lit(""), F.left(word, F.lit(1))))
    shorter = F.array_append(F.filter(_each_word(words, F.array), lambda form: form.rlike(r"\|[a-z]$")),
                             F.concat(whole, F.lit("|")))
    kinds = [(1, F.array(whole)), (2, _each_word(words, _misspelt)),
             (3, F.transform(longer, lambda form: F.concat(F.lit("+" if known else "-"), form))),
             (3, F.transform(shorter, lambda form: F.concat(F.lit("-" if known else "+"), form)))]
    return F.flatten(F.array(*(F.arrays_zip(
        F.array_repeat(F.lit(evidence), F.size(forms)).alias("evidence"), forms.alias("form"))
        for evidence, forms in kinds)))


def resolve_people(records: DataFrame) -> DataFrame:
    """``records`` with the ``persona`` that each denotes, and the evidence in ``segun``.

    Needs the columns ``nombre`` (string) and ``cedula`` (long); all rows and other columns stay.
    ``persona`` is the id's digits, or for people known by name alone the first of the
    names that lead to them. A record without an id whose name has fewer than two words
    denotes nobody: both columns are NULL.
    """
    people = materialize(records.select("nombre", "cedula").distinct().withColumn("words", name_words("nombre")),
                         "people")
    named = people.where(F.size("words") >= 2).withColumn("name", F.concat_ws(" ", "words"))
    nameless = named.where("cedula is null").select("name", "words").distinct()
    filed = (named.where("cedula is not null").select("cedula", "words").distinct()
             .select("cedula", F.inline(_forms(F.col("words"), known=True)))
             .groupBy("evidence", "form").agg(F.min("cedula").alias("first"), F.max("cedula").alias("last")))
    traced = (nameless.select("name", F.inline(_forms(F.col("words"), known=False)))
              .join(filed, ["evidence", "form"]).groupBy("name", "evidence")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .groupBy("name").agg(F.min(F.struct("evidence", "first", "last")).alias("best"))
              .where("best.first = best.last")
              .select("name", F.col("best.first").cast("string").alias("persona"),
                      F.element_at(F.array(*map(F.lit, EVIDENCE)), F.col("best.evidence")).alias("segun")))
    traced = materialize(traced, "traced")

    unknown = nameless.join(traced, "name", "left_anti")
    alike = connected_components(
        unknown.select("name", F.explode(_each_word(F.col("words"), _misspelt)).alias("form")), "name", "form")
    alike = alike.select("name", F.col("component").alias("persona"), F.when(
        F.col("name") == F.col("component"), SAME).otherwise(MISSPELT).alias("segun"))

    by_name = (people.where("cedula is null").select("nombre", F.concat_ws(" ", "words").alias("name"))
               .join(traced.unionByName(alike), "name").drop("name"))
    with_id = F.col("cedula").isNotNull()
    found = records.join(by_name.withColumnRenamed("nombre", "_nombre"),
                         F.col("cedula").isNull() & (F.col("nombre") == F.col("_nombre")), "left")
    return found.select(
        *records.columns, F.when(with_id, F.col("cedula").cast("string")).otherwise(F.col("persona")).alias("persona"),
        F.when(with_id, "id").otherwise(F.col("segun")).alias("segun"))


def representative_entity_resolution(feeds: RawFeeds) -> DataFrame:
    """Officials and representatives, once per tender or supplier, with the person each denotes."""
    records = [feeds.get(feed).select(F.lit(feed).alias("feed"), F.col(entity).cast("long").alias("entidad"),
                                      F.col(name).alias("nombre"), F.col(person).cast("long").alias("cedula"))
               for feed, (entity, name, person) in NAMED.items()]
    return resolve_people(records[0].unionByName(records[1]).distinct())
