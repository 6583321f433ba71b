"""Language identification with multinomial naive Bayes over character n-grams.

Each text is lower-cased and cut into overlapping character pairs and triples.
Their hashes index a matrix of log-probabilities, one column per language,
which is broadcast (``2**bits`` rows, so its size does not depend on the
corpus). Scoring sums the rows of a text's n-grams in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.llm.batches import map_slices

UNKNOWN = "und"
BITS = 16
SIZES = (2, 3)
TRAINING_DOCUMENTS = 20_000
PIECE = 1 << 16
PIECE_BYTES = 2 << 20


def ngram_buckets(text: str, bits: int = BITS):
    """Hash buckets of a text's n-grams, in pieces of bounded size."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    longest = max(SIZES)
    for start in range(0, len(points), PIECE):
        part = points[start:start + PIECE + longest - 1].astype(np.uint64)
        for size in SIZES:
            count = min(PIECE, len(part) - size + 1)
            if count <= 0:
                continue
            mixed = np.full(count, size, np.uint64)
            for k in range(size):
                mixed = (mixed ^ part[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            yield (mixed & np.uint64((1 << bits) - 1)).astype(np.int64)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``weights`` holds log P(n-gram bucket | language), one column per language."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        total = self.prior.copy()
        for buckets in ngram_buckets(text, int(len(self.weights)).bit_length() - 1):
            total += self.weights.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", max_documents: int = TRAINING_DOCUMENTS,
                         bits: int = BITS) -> LanguageModel:
    """Fit the model on about ``max_documents`` labelled rows, drawn by a hash of ``key``.

    Every language gives an equal number of them, or all that it has, so rare
    languages are learned from large tables too. Rows without a language or
    without letters teach nothing. With no usable row the model knows no language
    and predicts ``und`` for everything.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = dict(usable.groupBy(lang).count().toPandas().itertuples(index=False))
    shares = {name: max_documents / len(sizes) / size for name, size in sizes.items()}
    chosen = [F.lit(x) for name, share in shares.items() if share < 1 for x in (name, share)]
    if chosen:
        place = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 1) / F.lit(2.0 ** 63)
        usable = usable.where(place < F.coalesce(F.create_map(*chosen)[F.col(lang)], F.lit(1.0)))

    def make():
        def count(piece: pa.RecordBatch):
            found: dict[str, np.ndarray] = {}
            documents: dict[str, int] = {}
            for value, label in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(),
                                    strict=True):
                if not has_letter(value):
                    continue
                own = found.setdefault(label, np.zeros(1 << bits, np.int64))
                documents[label] = documents.get(label, 0) + 1
                for buckets in ngram_buckets(value, bits):
                    own += np.bincount(buckets, minlength=1 << bits)
            out: dict[str, list] = {"lang": [], "bucket": [], "n": []}
            for label, own in found.items():
                filled = np.flatnonzero(own)
                out["lang"] += [label] * (len(filled) + 1)
                out["bucket"] += [-1, *filled.tolist()]
                out["n"] += [documents[label], *own[filled].tolist()]
            return out
        return count

    counts = (map_slices(usable.select(text, lang), make, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = counts["lang"].to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    column = np.array([place[name] for name in names], np.int64)
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    table = np.zeros((1 << bits, len(languages)))
    grams = bucket >= 0
    table[bucket[grams], column[grams]] = n[grams]
    documents = np.zeros(len(languages))
    documents[column[~grams]] = n[~grams]
    weights = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
    return LanguageModel(languages, weights.astype(np.float32),
                         np.log(documents / max(documents.sum(), 1)))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                     keep: list[str | Column] | None = None) -> DataFrame:
    """``lang_pred`` and ``score`` for every row, beside the columns in ``keep``
    (default: all columns, of which earlier ones with these two names are replaced).

    The whole text is read. NULL texts and texts without any letter are
    ``und`` with score 0; otherwise the score is the posterior probability of
    the predicted language.
    """
    if keep is None:
        keep = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    kept = docs.select(*keep)
    names = kept.columns
    if text in names:
        place = names.index(text)
    else:
        kept, place = docs.select(*keep, docs[text].alias("_scored_text")), len(names)
    schema = kept.select(names).schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def score(piece: pa.RecordBatch):
            found = [known.predict(value.as_py()) for value in piece.column(place)]
            return {name: piece.column(i) for i, name in enumerate(names)} | {
                "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}
        return score

    return map_slices(kept, make, schema, PIECE_BYTES)
