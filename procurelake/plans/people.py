"""People in the feeds, published without telling who they are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.sources.tables import RawFeeds, overwrite_table

BLOCK = 64
TRIAL_KEY = "trial key, replace before publishing"


def keyed_digest(message: Column, key: str) -> Column:
    """HMAC-SHA-256 of a text column, as hex digits; NULL stays NULL.

    Built from ``sha2``, so ids never leave the JVM. Without the key a digest can't be
    found again, not even by trying every possible id.
    """
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


#: Feeds that name people: the entity each row belongs to, the person's role and id.
PEOPLE = {
    "funcionariorol": ("nro_sicop", "rol", "cedula_funcionario"),
    "representantes": ("cedula_proveedor", "tipo_representante", "cedula_representante"),
}


def publish_pseudonymized_people(feeds: RawFeeds, key: str = TRIAL_KEY, env: str = "dev") -> DataFrame:
    """Officials and representatives with a pseudonym in place of name and person id.

    A person has the same pseudonym in both feeds and in every run with the same key,
    and another one with another key. Rows without a person id have none. Each feed is
    saved as a table of ``<env>_published``; the result holds the rows of both.
    """
    saved = []
    for feed, (entity, role, person) in PEOPLE.items():
        rows = feeds.get(feed).select(
            F.lit(feed).alias("feed"), F.col(entity).cast("long").alias("entidad"), F.col(role).alias("papel"),
            keyed_digest(F.col(person).cast("long").cast("string"), key).alias("persona"))
        saved.append(overwrite_table(rows, feed, env=env, layer="published"))
    return saved[0].unionByName(saved[1])
