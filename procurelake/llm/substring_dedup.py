"""Removing long passages that repeat an earlier part of the corpus.

The text is parsed by recompression: runs of one symbol, then pairs of symbols
from two halves of the alphabet, get names of their own, round after round. A
name is a hash of what it stands for, so all tasks agree on it without a shared
dictionary. Whether a symbol arises depends on few words around it. Two equal
windows of words therefore contain the same symbols, apart from their edges.

Each window is filed under one symbol inside it, chosen by hash among those that
depend on nothing outside. Neighbouring windows mostly share their symbol and
travel as one row, which makes the shuffle several times smaller than one of
single windows. Windows filed under the same symbol are then compared by their
own hashes, and all but the first occurrence are repeats.

Symbols that are very common in the corpus, such as those of a passage that many
documents share, are never chosen. Windows without any other symbol are filed
under their own hash. So no symbol gathers more windows than a task can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.batches import map_slices, slices, utf8

ROUNDS = 2
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
TOP = np.uint64((1 << 64) - 1)
FAR = 1 << 40
PARSED_BYTES = 4 << 20
HASH_BYTES = 6
#: Symbols with about so many occurrences or more are common. They are counted in
#: one of ``SPACING`` excerpts of the corpus, which affects only where windows meet.
COMMON = 100_000
EXCERPT_BYTES = 16 << 10
SPACING = 32


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Ranges:
    """Hashes of any range of words, from one running sum."""

    def __init__(self, words: np.ndarray):
        n = len(words) + 1
        self.back = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n - 1, INVERSE))))
        powers = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n - 1, BASE))))
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(words * powers[:-1], dtype=np.uint64)))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def recompress(names: np.ndarray, low: np.ndarray, high: np.ndarray, rounds: int = ROUNDS):
    """(low, high) of each symbol after some rounds: the words that it depends on.

    ``low`` and ``high`` give the same for the words themselves. The first and
    last symbol must be separators, which depend on everything.
    """
    for turn in range(rounds):
        first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        last = np.concatenate((first[1:], [len(names)])) - 1
        count = (last - first).astype(np.uint64)
        low = np.minimum(low[first], low[np.maximum(first - 1, 0)])
        high = np.maximum(high[last], high[np.minimum(last + 1, len(names) - 1)])
        names = np.where(count > 0, mix(names[first] + mix(count + np.uint64(1))), names[first])

        left = mix(names + np.uint64(turn + 1)) >> np.uint64(63) == 1
        pair = np.concatenate((left[:-1] & ~left[1:], [False]))
        second = np.concatenate(([False], pair[:-1]))
        next_high, before_low = np.append(high[1:], high[-1]), np.append(low[0], low[:-1])
        high = np.where(left, np.maximum(high, next_high), high)
        low = np.where(left | second, low, np.minimum(low, before_low))
        names = np.where(pair, mix(names * BASE + np.append(names[1:], names[-1])), names)
        names, low, high = names[~second], low[~second], high[~second]
    return low, high


def parse(words: list[list[bytes]], size: int):
    """(lengths, begin, ranges, low, high, value): the texts' word counts and places in
    one sequence, its range hashes, and the symbols that fit in a window."""
    digest = xxhash.xxh3_64_intdigest
    lengths = np.array([len(own) for own in words], np.int64)
    begin = np.cumsum(lengths + 1) - lengths
    flat = np.zeros(int(lengths.sum()) + len(words) + 1, np.uint64)
    outside = np.concatenate(([0], begin + lengths))
    inside = np.ones(len(flat), bool)
    inside[outside] = False
    flat[inside] = np.fromiter((digest(w) for own in words for w in own), np.uint64, int(lengths.sum()))
    at = np.arange(len(flat))
    low, high = recompress(flat, np.where(inside, at, -FAR), np.where(inside, at + 1, FAR))
    ranges = Ranges(flat)

    usable = (high - low <= size) & (low >= 0)
    low, high = low[usable], high[usable]
    return lengths, begin, ranges, low, high, ranges.hashes(low, high)


def file_windows(words: list[list[bytes]], size: int, common: np.ndarray) -> dict[str, np.ndarray]:
    """Rows of neighbouring windows of ``size`` words filed under the same symbol,
    which is none of the ``common`` ones.

    ``owner`` is the place of the text, ``start`` the first window's first word,
    ``n`` the number of windows, ``key`` the symbol, ``content`` a hash of all
    words the row covers; ``windows`` holds the hashes of all rows' windows.
    """
    lengths, begin, ranges, low, high, value = parse(words, size)
    if len(common):
        rare = ~np.isin(value, common)
        low, high, value = low[rare], high[rare], value[rare]
    chosen = np.full(len(ranges.sums) - 1, TOP)
    for step in range(size):
        reach = low - step >= high - size
        if not reach.any():
            break
        here = low[reach] - step
        fits = here >= 0
        np.minimum.at(chosen, here[fits], value[reach][fits])

    owner = np.repeat(np.arange(len(words)), np.maximum(lengths - size + 1, 0))
    firsts = np.maximum(lengths - size + 1, 0)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(firsts) - firsts, firsts)
    place = begin[owner] + start
    windows = ranges.hashes(place, place + size)
    key = np.where(chosen[place] == TOP, windows, chosen[place])
    new = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])))[:len(key)])
    n = np.diff(np.append(new, len(key)))
    return {"owner": owner[new], "start": start[new], "n": n, "key": key[new], "windows": windows,
            "content": ranges.hashes(place[new], place[new] + n + size - 1)}


def common_symbols(docs: DataFrame, size: int, text: str, least: int = COMMON,
                   spacing: int = SPACING) -> np.ndarray:
    """Symbols with about ``least`` occurrences or more, counted in evenly spaced excerpts."""
    def make():
        def count(piece: pa.RecordBatch):
            joined = b" ".join(utf8(piece.column(0)))
            step = spacing * EXCERPT_BYTES
            cuts = range(zlib.crc32(joined) % step - EXCERPT_BYTES, len(joined), step)
            excerpts = [joined[max(at, 0):max(at + EXCERPT_BYTES, 0)].split() for at in cuts]
            symbol, n = np.unique(parse(excerpts, size)[-1], return_counts=True)
            return {"symbol": symbol.view(np.int64), "n": n}
        return count

    counts = map_slices(docs.select(text), make, "symbol long, n long", PARSED_BYTES)
    found = counts.groupBy("symbol").agg(F.sum("n").alias("n")).where(F.col("n") * spacing >= least)
    return np.sort(found.select("symbol").toArrow()["symbol"].to_numpy().view(np.uint64))


def filed_windows(docs: DataFrame, size: int, key: str, text: str, common: np.ndarray) -> DataFrame:
    """(key, owner, start, n, hashes): the rows of ``file_windows`` for all documents.

    Tasks settle repeats among their own rows before the shuffle, so a passage
    that very many documents share arrives as a few rows from each task. Settled
    rows have no hashes.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def make():
        known = shared.value

        def place(piece: pa.RecordBatch):
            piece = piece.take(pc.sort_indices(piece.column(0), null_placement="at_start"))
            found = file_windows([x.split() for x in utf8(piece.column(1))], size, known)
            if not len(found["n"]):
                return None
            _, first, row = np.unique(found["content"], return_index=True, return_inverse=True)
            ids = piece.column(0).take(pa.array(found["owner"]))
            settled = first[row] != np.arange(len(row))
            same = pc.equal(ids, ids.take(pa.array(first[row]))).fill_null(True)
            settled &= ~(same.to_numpy(zero_copy_only=False) & (found["start"] == found["start"][first[row]]))
            packed = found["windows"].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            kept = np.where(settled, 0, found["n"])
            data = packed[np.repeat(~settled, found["n"])].tobytes()
            ends = np.concatenate(([0], np.cumsum(kept * HASH_BYTES))).astype(np.int32)
            hashes = pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            spread = mix(found["key"] + found["owner"].astype(np.uint64) * BASE)
            return {"key": np.where(settled, spread, found["key"]).view(np.int64), "owner": ids,
                    "start": found["start"], "n": found["n"], "hashes": hashes}
        return place

    return map_slices(docs.select(key, text), make,
                      f"key long, owner {kind}, start long, n long, hashes binary", PARSED_BYTES)


def repeated_ranges(docs: DataFrame, size: int, key: str, text: str,
                    common: np.ndarray | None = None) -> DataFrame:
    """(owner, first, n): windows whose words also start earlier in the corpus, as
    ``n`` neighbouring ones from ``first`` on."""
    kind = docs.schema[key].dataType.simpleString()
    if common is None:
        common = common_symbols(docs, size, text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, np.array([], np.uint64)
        for piece in slices(batches, PARSED_BYTES):
            symbol, n = piece.column(0).to_numpy().view(np.uint64), piece.column(3).to_numpy()
            start = piece.column(2).to_numpy()
            sizes = pc.binary_length(piece.column(4)).to_numpy() // HASH_BYTES
            raw = b"".join(piece.column(4).to_pylist())
            padded = np.zeros((len(raw) // HASH_BYTES, 8), np.uint8)
            padded[:, :HASH_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, HASH_BYTES)
            row = np.repeat(np.arange(len(n)), sizes)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            window = padded.view(np.uint64).ravel() + mix(symbol)[row]
            _, first, place = np.unique(window, return_index=True, return_inverse=True)
            again = first[place] != np.arange(len(row))
            if last is not None and symbol[0] == last:
                again |= np.isin(window, seen)
            where = start[row] + offset
            # Rows that repeat a key of the documents are one document, not two.
            owner = piece.column(1).take(pa.array(row))
            origin = pc.equal(owner, owner.take(pa.array(first[place]))).fill_null(True)
            again &= ~((first[place] != np.arange(len(row))) & origin.to_numpy(zero_copy_only=False)
                       & (where == where[first[place]]))
            if len(row):
                end = window[symbol[row] == symbol[-1]]
                seen = np.unique(np.concatenate((seen, end)) if symbol[-1] == last else end)
            last = symbol[-1]
            hit = np.flatnonzero(again)
            head = np.concatenate(([True], (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)))[:len(hit)]
            runs = np.flatnonzero(head)
            done = np.flatnonzero(sizes == 0)
            yield pa.RecordBatch.from_arrays([
                piece.column(1).take(pa.array(np.concatenate((done, row[hit[runs]])))),
                pa.array(np.concatenate((start[done], where[hit[runs]]))),
                pa.array(np.concatenate((n[done], np.diff(np.append(runs, len(hit))))))], ["owner", "first", "n"])

    return (filed_windows(docs, size, key, text, common).repartition("key").sortWithinPartitions("key", "owner", "start")
            .mapInArrow(judge, f"owner {kind}, first long, n long"))


def remove_repeats(docs: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``kept`` (the remaining words, joined by one space),
    ``n_words`` and ``n_removed``.

    A word goes if any window of ``size`` words around it also starts earlier, in a
    row of smaller key or before it in the same text. All windows are judged on
    the input. Words are what stands between blanks. NULL texts have no words;
    texts of fewer than ``size`` words stay whole.
    """
    found = repeated_ranges(docs, size, key, text).groupBy("owner").agg(
        F.collect_list(F.struct("first", "n")).alias("ranges"))
    held = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    joined = held.join(found, held["key"].eqNullSafe(found["owner"]), "left").select("key", "text", "ranges")

    def make():
        def cut(piece: pa.RecordBatch):
            out: dict[str, list] = {"kept": [], "n_words": [], "n_removed": []}
            for content, ranges in zip(utf8(piece.column(1)), piece.column(2).to_pylist(), strict=True):
                words = content.split()
                gone = bytearray(len(words))
                for r in ranges or ():
                    end = min(r["first"] + r["n"] + size - 1, len(words))
                    gone[r["first"]:end] = b"\x01" * (end - r["first"])
                kept = [w for w, g in zip(words, gone, strict=True) if not g]
                out["kept"].append(b" ".join(kept).decode())
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
            return {"key": piece.column(0)} | out
        return cut

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(joined, make, f"key {kind}, kept string, n_words long, n_removed long"
                      ).withColumnRenamed("key", key)
