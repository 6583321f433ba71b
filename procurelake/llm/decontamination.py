"""Removing benchmark passages from training documents.

Benchmark items are cut into windows of ``n`` consecutive normalised words (an
item of fewer words is one window). The windows form a hash set that is
broadcast in blocks of bounded size; tasks slide over the documents' words,
look windows up and compare the words themselves, so a hit is never a mere hash
collision. Documents are read once for each block. A task works text by text, and
through a long text in pieces, so its memory depends on neither. The pass over the
last block also cuts the found passages out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.batches import as_arrow, map_slices
from procurelake.session import materialize

#: Bytes that make up words once A-Z are lower-cased: digits, letters and all of non-ASCII.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
             for b in range(256))
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 2 << 20
TEXT_BYTES = 1 << 18
HITS = "array<struct<item:string,first:int,last:int>>"


def folded_words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def word_pieces(text: bytes, size: int | None = None) -> Iterator[list[bytes]]:
    """The folded words of a text in pieces of about ``size`` bytes."""
    size = size or TEXT_BYTES
    folded, at = text.translate(FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + size)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


class WindowSet:
    """Windows of benchmark items: words joined by a space -> the items' ids.

    Per window length it also knows the words that occur at all. A window can
    only occur where that many of them follow each other, which rules out
    nearly every position before any window is put together.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], n: int):
        self.windows: dict[int, dict[bytes, list[str | None]]] = defaultdict(dict)
        for item, text in items:
            words = folded_words(text)
            size = min(n, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                owners = self.windows[size].setdefault(b" ".join(words[i:i + size]), [])
                if item not in owners:
                    owners.append(item)
        self.words = {size: frozenset(w for window in own for w in window.split())
                      for size, own in self.windows.items()}

    def search(self, text: bytes) -> tuple[int, list[tuple[str | None, int, int]]]:
        """How many words ``text`` has, and (item, first word, last word) of every
        occurring window, adjoining ones merged."""
        found: dict[str | None, list[list[int]]] = {}
        words, seen = [], 0
        overlap = max(self.windows, default=1) - 1
        for new in word_pieces(text):
            words = words[max(len(words) - overlap, 0):] + new
            seen += len(new)
            self.look(words, seen - len(words), found)
        return seen, [(item, *span) for item, spans in found.items() for span in spans]

    def look(self, words: list[bytes], start: int, found: dict[str | None, list[list[int]]]) -> None:
        """Add the windows in ``words``, which begin at word ``start``, to those found."""
        for size, windows in self.windows.items():
            known = bytes(map(self.words[size].__contains__, words))
            run = b"\x01" * size
            at = known.find(run)
            while at >= 0:
                for item in windows.get(b" ".join(words[at:at + size]), ()):
                    spans, first = found.setdefault(item, []), start + at
                    if spans and first <= spans[-1][1] + 1:
                        spans[-1][1] = max(spans[-1][1], first + size - 1)
                    else:
                        spans.append([first, first + size - 1])
                at = known.find(run, at + 1)


def item_blocks(benchmark: DataFrame, item: str, text: str, most: int):
    """The benchmark's (id, text) pairs in blocks of about ``most`` bytes of text."""
    rows = (benchmark.where(F.col(text).isNotNull())
            .select(F.col(item).cast("string"), F.encode(F.col(text), "UTF-8")).toLocalIterator())
    block, held = [], 0
    for name, content in rows:
        block.append((name, bytes(content)))
        held += len(content)
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


def scan_documents(docs: DataFrame, benchmark: DataFrame, n: int, text: str, item: str, item_text: str,
                   block_bytes: int, cut: bool) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``; with ``cut``, free of the found passages."""
    spark = docs.sparkSession
    names = docs.columns
    place = names.index(text)

    def scan(rows: DataFrame, block, last: bool) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def make():
            windows = WindowSet(shared.value, n)

            def look(piece: pa.RecordBatch):
                counts, hits, texts = [], [], []
                earlier = piece.column(len(names) + 1)
                for content, known in zip(piece.column(place), earlier, strict=True):
                    content = content.as_py()
                    count, new = windows.search((content or "").encode())
                    own = known.as_py() + [{"item": i, "first": s, "last": e} for i, s, e in new]
                    counts.append(count)
                    hits.append(own)
                    if cut and last:
                        texts.append(remove_passages(content, own) if own else content)
                out = {name: piece.column(i) for i, name in enumerate(names)}
                if cut and last:
                    out[text] = as_arrow(texts, pa.string())
                return out | {"n_words": counts, "hits": hits}
            return look
        return map_slices(rows, make, out.schema, SLICE_BYTES)

    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast(HITS)})
    blocks = item_blocks(benchmark, item, item_text, block_bytes)
    block = next(blocks, [])
    while True:
        following = next(blocks, None)
        out = scan(out, block, following is None)
        if following is None:
            return out
        block = following
        out = materialize(out, "contamination")


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text",
                       item: str = "item_id", item_text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``, the occurring benchmark passages.

    A hit names the item and its first and last word in the document (0-based,
    over normalised words). NULL texts have no words, and neither have items of
    punctuation only. An item without id still yields hits, with a NULL item.
    ``docs`` must not have columns named ``n_words`` or ``hits``.
    """
    return scan_documents(docs, benchmark, n, text, item, item_text, block_bytes, cut=False)


def hit_words(hits: list[dict]) -> list[tuple[int, int]]:
    """The union of the hits' word ranges, as disjoint (first, last) pairs in order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted((x["first"], x["last"]) for x in hits):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def remove_passages(text: str, hits: list[dict]) -> str:
    """``text`` without the characters from a hit range's first word to its last."""
    words = enumerate(WORD.finditer(text))
    out, at = [], 0
    for first, last in hit_words(hits):
        start = next(word.start() for i, word in words if i == first)
        out.append(text[at:start])
        at = (WORD.match(text, start) if first == last else
              next(word for i, word in words if i == last)).end()
    return "".join([*out, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text",
                  drop_documents: bool = False, item: str = "item_id", item_text: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with its own columns, whatever their names, free of benchmark passages.

    Hit words are cut out of the text together with what stands between them;
    with ``drop_documents`` the whole document goes instead. All other rows and
    texts stay as they are.
    """
    columns = docs.columns
    renamed = docs.toDF(*[f"_c{i}" for i in range(len(columns))])
    found = scan_documents(renamed, benchmark, n, f"_c{columns.index(text)}", item, item_text, block_bytes,
                           cut=not drop_documents)
    if drop_documents:
        found = found.where(F.size("hits") == 0)
    return found.select(renamed.columns).toDF(*columns)
