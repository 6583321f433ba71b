"""Token ids of a corpus as flat binary files.

Documents are range-partitioned by id. Every partition becomes one file of
little-endian unsigned integers (16 bits if the vocabulary allows, else 32) and
one of 64-bit offsets, one for each document's end. The prefix sum over the
partitions' totals gives each partition its base, so the files form one long id
sequence without anybody renumbering them. Readers memory-map both files.

Files are written under a temporary name and renamed when complete. Only the
attempt that Spark counts as successful enters the manifest, so a lost executor
or a repeated task leaves no trace in the corpus.
"""

from __future__ import annotations

import re
import string
import uuid
import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate, chain, compress, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from procurelake.llm.batches import map_slices, slices, utf8

CACHED = 500_000
PIECE_BYTES = 8 << 20
LONGEST_CACHED = 64
RANGE_BYTES = 8 << 20
MANIFEST = "part int, name string, width int, documents long, tokens long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI or absolute path; made if missing."""
    system, path = fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:")
                                          else f"file://{uri}")
    system.create_dir(path, recursive=True)
    return system, path


class TextEncoder:
    """Token ids of texts as the tokenizer gives them, each text encoded whole."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        self.tokenizer, self.kind = tokenizer, kind

    def apart(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.kind).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return [self.apart(text.decode()) for text in texts]


class WordEncoder(TextEncoder):
    """The same ids, by words between ASCII white space.

    The tokenizers this is for lower-case texts, drop white space and never join
    letters with anything else, so words can be encoded apart from each other,
    without closing punctuation, and remembered. New words go through the
    tokenizer many at a time, with a mark between them.
    """

    MARK = "\x01"
    CLOSING = string.punctuation.encode()
    #: Words of Latin letters that are still nothing but letters once lower-cased, which
    #: for instance a capital dotted I is not.
    LETTERS = re.compile("[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u01c3]+")
    PROBES = ("The Cat  sat\n on\tThe mat.", "Don't e-mail 3.5% (OF) It, now!? \x0b A\x0cb", "\r\n ÀÉ Über-Maß; x_y  ",
              "a", " a", "aB cD, ef: gh", "don 't we 'll 12 34 ...", "dogs' cats*** ÉTÉ,$$ a_ b'' c\"). d->")

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        super().__init__(tokenizer, kind)
        self.mark = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self.special = tuple(x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[bytes, bytes] = {}
        self.again: set[bytes] = set()  # known words that came up in a later piece too
        # What the merges see of each letter, such as one sign for each of its bytes.
        letters, cut = filter(self.LETTERS.fullmatch, map(chr, range(0x1c4))), self.tokenizer.pre_tokenizer
        self.signs = {ord(x): "".join(sign for sign, _ in cut.pre_tokenize_str(x.lower())) if cut else x.lower()
                      for x in letters}

    def suits(self) -> bool:
        """Whether this tokenizer works word by word, judged by texts that others read differently."""
        return self.encode([p.encode() for p in self.PROBES]) == [self.apart(p) for p in self.PROBES]

    def learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words without special tokens.

        A word of Latin letters is one unit to the tokenizer, so its merges apply
        directly; others pass all its steps.
        """
        texts = [w.decode() for w in words]
        plain = [self.LETTERS.fullmatch(text) is not None for text in texts]
        merge, signs = self.tokenizer.model.tokenize, self.signs
        ids = [[t.id for t in merge(text.translate(signs))] for text in compress(texts, plain)]
        flat = np.fromiter(chain.from_iterable(ids), self.kind).tobytes()
        ends = [n * self.kind.itemsize for n in accumulate(map(len, ids), initial=0)]
        found = {w: flat[a:b] for w, (a, b) in zip(compress(words, plain), pairwise(ends), strict=True)}
        others = [w for w in words if w not in found]
        return found | dict(zip(others, self.learn_others([w.decode() for w in others]), strict=True))

    def learn_others(self, words: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for start in range(0, len(words), 500):
            part = words[start:start + 500]
            text = f" {self.MARK} ".join(part)
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind)
            cuts = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else ids[:0]
            if len(cuts) == len(part) - 1:
                ends = [*cuts.tolist(), len(ids)]
                out += [ids[a:b].tobytes() for a, b in zip([0, *(cuts + 1).tolist()], ends, strict=True)]
            else:
                out += map(self.apart, part)
        return out

    def remember(self, distinct: list[bytes]) -> list[bytes]:
        """Ids of different words; the shorter ones stay known.

        White space at the ends of a text leaves an empty word there.
        """
        if len(self.known) > CACHED:
            kept = ((word, ids) for word, ids in self.known.items() if word in self.again)
            self.known = dict(islice(kept, CACHED * 2 // 3))
            self.again.intersection_update(self.known)
        self.known[b""] = b""
        found = list(map(self.known.get, distinct))
        self.again.update(compress(distinct, found))
        new = [w for w, ids in zip(distinct, found, strict=True) if ids is None]
        # Letters before closing punctuation are a word of their own for the tokenizer.
        ended = {w: core for w in new if (core := w.rstrip(self.CLOSING)) != w and self.LETTERS.fullmatch(core.decode())}
        whole = {*ended.values(), *(w[len(core):] for w, core in ended.items()), *(w for w in new if w not in ended)}
        self.known.update(self.learn([w for w in whole if w not in self.known]))
        for word, core in ended.items():
            self.known[word] = self.known[core] + self.known[word[len(core):]]
        out = list(map(self.known.__getitem__, distinct))
        for word in whole.union(new):
            if len(word) > LONGEST_CACHED:
                self.known.pop(word, None)
        return out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        plain = [not any(s in text or s in text.lower() for s in self.special) for text in texts]
        lower = pc.ascii_lower(pa.array([t if p else b"" for t, p in zip(texts, plain, strict=True)], pa.large_string()))
        words = pc.ascii_split_whitespace(lower)
        coded = words.flatten().dictionary_encode()
        parts = self.remember(coded.dictionary.cast(pa.large_binary()).to_pylist())
        # The ids of all words in a row, gathered from those of the different words.
        ids = np.frombuffer(b"".join(parts), self.kind)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // self.kind.itemsize
        word = coded.indices.to_numpy()
        long = sizes[word]
        ends = np.concatenate([[0], np.cumsum(long)])
        first = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        row = ids[np.repeat(first, long) + np.arange(ends[-1])]
        cuts = ends[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        return [row[a:b].tobytes() if p else self.apart(text.decode())
                for (a, b), p, text in zip(pairwise(cuts), plain, texts, strict=True)]


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str, kind: str) -> TextEncoder:
    """The encoder of this Python worker; tasks that run in it later find its words known."""
    own = Tokenizer.from_str(tokenizer)
    words = WordEncoder(own, np.dtype(kind))
    return words if words.suits() else TextEncoder(own, np.dtype(kind))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      key: str = "doc_id", text: str = "text", order: Column | None = None) -> DataFrame:
    """Write the corpus' token files to ``folder`` and return their manifest.

    ``folder`` must be storage that all executors share. Documents are in
    ascending order of ``order``, by default of ``key``; each ends with ``end_id``. NULL and empty texts
    consist of that id alone. The manifest has a row for each file: ``part``,
    ``name``, ``width`` (bytes an id), ``documents``, ``tokens`` and ``base``
    (ids in all earlier files).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    ids = max(Tokenizer.from_str(content).get_vocab_size(with_added_tokens=True), end_id + 1)
    kind = np.dtype("<u2" if ids <= 1 << 16 else "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(content)
    end = np.array([end_id], kind).tobytes()
    open_folder(folder)

    def write(batches):
        encoder = text_encoder(shared.value, kind.str)
        system, path = open_folder(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        total, ends, keys = 0, [], []
        with system.open_output_stream(f"{path}/{name}.ids.tmp") as out:
            for piece in slices(batches, PIECE_BYTES):
                keys.append(piece.column(0))
                for own in encoder.encode(utf8(piece.column(1))):
                    out.write(own + end)
                    total += len(own) // kind.itemsize + 1
                    ends.append(total)
        if not ends:
            system.delete_file(f"{path}/{name}.ids.tmp")
            return
        with system.open_output_stream(f"{path}/{name}.offsets.tmp") as out:
            out.write(np.array(ends, "<u8").tobytes())
        with system.open_output_stream(f"{path}/{name}.keys.tmp") as out, \
                pa.ipc.new_file(out, pa.schema([("key", keys[0].type)])) as table:
            for column in keys:
                table.write_batch(pa.record_batch([column], names=["key"]))
        for suffix in ("ids", "offsets", "keys"):
            system.move(f"{path}/{name}.{suffix}.tmp", f"{path}/{name}.{suffix}")
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "name": [name],
            "width": pa.array([kind.itemsize], pa.int32()),
            "documents": [len(ends)], "tokens": [total]})

    place = F.col(key) if order is None else order
    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"), place.alias("place"))
               .repartitionByRange("place").sortWithinPartitions("place").select("key", "text"))
    manifest = f"{folder.rstrip('/')}/manifest-{uuid.uuid4().hex[:12]}"
    ordered.mapInArrow(write, MANIFEST).write.parquet(manifest)
    files = docs.sparkSession.read.schema(MANIFEST).parquet(manifest)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class IntegerFile:
    """A file of integers, read from front to back: memory-mapped on a local file
    system, else fetched range by range."""

    def __init__(self, system: fs.FileSystem, path: str, kind: str):
        self.kind, self.at = np.dtype(kind), 0
        self.mapped = np.memmap(path, kind, "r") if isinstance(system, fs.LocalFileSystem) else None
        self.stream = None if self.mapped is not None else system.open_input_stream(path, buffer_size=RANGE_BYTES)

    def take(self, count: int) -> np.ndarray:
        self.at += count
        if self.mapped is not None:
            return self.mapped[self.at - count:self.at]
        return np.frombuffer(self.stream.read(count * self.kind.itemsize), self.kind)


def read_token_files(manifest: DataFrame, folder: str, columns: str,
                     describe: Callable[[np.ndarray], dict], key_type: str = "long") -> DataFrame:
    """A row for each stored document: ``key``, ``start`` (ids before it in the
    corpus), ``n_tokens`` and what ``describe`` makes of its ids (``columns``)."""
    def make():
        system, path = open_folder(folder)

        def read(piece: pa.RecordBatch):
            out: dict[str, list] = {"key": [], "start": [], "n_tokens": []}
            for row in piece.to_pylist():
                file = f"{path}/{row['name']}"
                ids = IntegerFile(system, f"{file}.ids", f"<u{row['width']}")
                ends = IntegerFile(system, f"{file}.offsets", "<u8").take(row["documents"])
                with system.open_input_file(f"{file}.keys") as source:
                    out["key"] += pa.ipc.open_file(source).read_all()["key"].to_pylist()
                at = 0
                for stop in ends.tolist():
                    out["start"].append(row["base"] + at)
                    out["n_tokens"].append(stop - at)
                    for name, value in describe(ids.take(stop - at)).items():
                        out.setdefault(name, []).append(value)
                    at = stop
            return out
        return read

    count = manifest.count()
    spread = manifest.repartition(max(count, 1), "part")
    return map_slices(spread, make,
                      f"key {key_type}, start long, n_tokens long, {columns}")


def checksum(ids: np.ndarray) -> dict:
    """CRC-32 of the ids as little-endian 32-bit integers."""
    return {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}
