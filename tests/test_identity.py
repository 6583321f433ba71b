"""People are found again under altered names without ids, and namesakes are kept apart."""

import random

from procurelake.plans.identity import representative_entity_resolution, resolve_people
from procurelake.sources.tables import RawFeeds

SCHEMA = "nombre string, cedula long, row long"


def altered(name, rng):
    """A made-up variant of a name, as clerks might write it."""
    words = name.split()
    at = rng.randrange(len(words))
    kind = rng.choice(["case", "order", "typo", "initial", "missing"])
    if kind == "case":
        return "  ".join(words).upper().replace("Í", "I")
    if kind == "order":
        return " ".join(words[1:] + words[:1])
    if kind == "typo":
        at = max(range(len(words)), key=lambda i: len(words[i]))
        cut = rng.randrange(1, len(words[at]))
        words[at] = words[at][:cut] + rng.choice("xwk") + words[at][cut + 1:]
    elif kind == "initial":
        words[at] = words[at][0] + "."
    else:
        words.pop()
    return " ".join(words)


def test_altered_names_lead_to_their_person(spark, sf01):
    rng = random.Random(3)
    people = {r.cedula: r.nombre.split("\n")[0] for r in representative_entity_resolution(RawFeeds(spark, sf01))
              .where("cedula is not null and nombre is not null").select("cedula", "nombre").collect()}
    people = {k: v for k, v in people.items() if len(v.split()) == 3}
    rows = [(name, person, person) for person, name in people.items()]
    hidden = rng.sample(sorted(people), 800)
    rows += [(altered(people[person], rng), None, -person) for person in hidden]
    found = {-r.row: r.persona for r in resolve_people(spark.createDataFrame(rows, SCHEMA))
             .where("row < 0").collect()}
    assert len(found) == 800
    claimed = {row: persona for row, persona in found.items() if persona.isdigit()}
    right = sum(persona == str(row) for row, persona in claimed.items())
    assert right / len(claimed) >= 0.98, (right, len(claimed))
    assert right / len(hidden) >= 0.9, right


def test_namesakes_unknown_people_and_odd_records(spark):
    rows = [("Ana Mora Solís", 1, 0), ("Ana Mora Solís", 2, 1), ("ana mora solis", None, 2),   # fits two people
            ("Juan de la Peña Ruiz", 3, 3), ("RUIZ PENA, JUAN", None, 4), ("J. Peña Ruiz", None, 5),
            ("Eva Quesada Villalobos", None, 6), ("Eva Quesada Vilalobos", None, 7),            # known by name alone
            ("Eva", None, 8), (None, None, 9), ("", None, 10), (None, 4, 11), ("Otro nombre", 3, 12),
            ("Juan Peña Ruiz\nver anexo", None, 13), ("Juan Peña Ruiz\nver anexo", None, 13)]
    got = resolve_people(spark.createDataFrame(rows, SCHEMA)).orderBy("row").collect()
    assert [(r.row, r.persona, r.segun) for r in got] == [
        (0, "1", "id"), (1, "2", "id"), (2, "ana mora solis", "same name"),
        (3, "3", "id"), (4, "3", "same name"), (5, "3", "one word shortened"),
        (6, "eva quesada vilalobos", "one word misspelt"), (7, "eva quesada vilalobos", "same name"),
        (8, None, None), (9, None, None), (10, None, None), (11, "4", "id"), (12, "3", "id"),
        (13, "3", "same name"), (13, "3", "same name")]


def test_no_people(spark):
    assert resolve_people(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_record_of_the_feeds_stays(spark, odd):
    feeds = RawFeeds(spark, odd)
    got = representative_entity_resolution(feeds)
    officials = feeds.funcionariorol.select("nro_sicop", "nombre_funcionario", "cedula_funcionario").distinct()
    assert got.where("feed = 'funcionariorol'").count() == officials.count()
    assert got.where("cedula is not null and persona != cast(cedula as string)").count() == 0
