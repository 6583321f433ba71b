"""Small made-up corpora for the operator tests, odd rows included."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = ["ta", "re", "ni", "lo", "Mek", "su", "é", "ß", "qu", "x9"]
ODD = [None, "", " ", "\n", "\n\n \t\n", "a", "A b", "x  y   z", " lead", "trail ", "▁a ▁ b", "tab\tand\x0bvt\x0c",
       "nbsp\xa0in word wide", "İstanbul ǅ ΑΣ", "é ́x", "<|endoftext|> <s> </s> <unk>", "🦀🦀 🦀\r\n🦀",
       "\x00nul \x1f sep\x1c", "####", "12 34 ½ ²", "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a",
       "it's they've I'M", "word" * 500, "a" * 3000 + " b"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Documents with shared lines, shared passages, exact and near copies."""
    rng = random.Random(seed)
    lines = [" ".join(words(rng, 6)) for _ in range(4)]
    passage = words(rng, 45)
    out: list[str | None] = []
    for i in range(n):
        own = words(rng, rng.randint(3, 120))
        if i % 4 == 0:
            at = rng.randint(0, len(own))
            cut = rng.randint(0, 20)
            own[at:at] = passage[cut:cut + rng.randint(5, 45)]
        text = " ".join(own)
        if i % 3 == 0:
            text += "\n" + rng.choice(["", " ", "\t"]) + rng.choice(lines).upper() + "\n" + rng.choice(lines)
        out.append(text)
    out += [out[0], out[0], out[4] + " tail", out[8].replace(" ", "  ")]
    long = words(rng, 30_000)
    return out + ODD + [" ".join(long), " ".join(long[:20_000] + ["changed"] + long[20_000:])]


def write_corpus(folder, documents: list[str | None], benchmark: list[str | None] = ()) -> str:
    """``documents.parquet`` and ``benchmark.parquet`` in ``folder``; ids are shuffled."""
    ids = list(range(3, 3 + 2 * len(documents), 2))
    random.Random(5).shuffle(ids)
    n = len(documents)
    pq.write_table(pa.table({
        "doc_id": pa.array(ids, pa.int64()), "text": pa.array(documents, pa.string()),
        "lang": pa.array([None if i % 7 == 0 else "aa" for i in range(n)], pa.string()),
        "source": pa.array([f"s{i % 3}" if i % 5 else None for i in range(n)], pa.string()),
        "n_chars": pa.array([len(t) if t is not None else None for t in documents], pa.int64())}),
        f"{folder}/documents.parquet", row_group_size=17)
    pq.write_table(pa.table({
        "item_id": pa.array(range(len(benchmark)), pa.int64()),
        "text": pa.array(list(benchmark), pa.string())}), f"{folder}/benchmark.parquet")
    return str(folder)


def read_documents(folder: str) -> dict[int, str | None]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))
