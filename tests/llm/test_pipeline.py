"""The corpus pipeline keeps clean documents and drops or mends the others."""

import random

import corpus_pipeline
from procurelake.session import materialize
from tests.llm.corpus import read_documents, texts, words, write_corpus


def test_stages(spark, tmp_path):
    documents = texts()
    passage = " ".join(next(t for t in documents[1:] if len(t.split()) > 30).split()[:15])
    documents.append("Before it. " + passage.replace(" ", " - ") + " And after it.")
    folder = write_corpus(tmp_path, documents, [passage])
    before = read_documents(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.schema
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.schema == schema
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    readable, single, clean, mixed = kept.values()
    assert readable == {i: t for i, t in before.items() if t and any(map(str.isalpha, t))}
    copies = [i for i, t in before.items() if t == documents[0]]
    assert len(copies) == 3 and copies and {min(copies)} == single.keys() & set(copies)
    changed = {i for i in single if clean[i] != single[i]}
    assert clean.keys() == single.keys() == mixed.keys()
    assert {clean[i] for i in changed} >= {"Before it.  And after it."}
    assert all(passage in single[i].replace(" - ", " ") for i in changed)
    assert docs.count() >= len(mixed)
    assert sum(r.n_tokens for r in docs.collect()) == max(r.start + r.n_tokens for r in docs.collect())


def test_readable_documents_stay_without_any_language(spark, tmp_path):
    before = read_documents(folder := write_corpus(tmp_path, texts()))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    wanted = {i for i, t in before.items() if t and any(map(str.isalpha, t))}
    for label in ("CAST(NULL AS string)", "'und'"):
        unlabelled = docs.selectExpr(*(f"{label} AS lang" if c == "lang" else c for c in docs.columns))
        kept = corpus_pipeline.keep_readable(spark, unlabelled, folder)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == wanted


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(2)
    a, b, c, d = (" ".join(words(rng, 80)) for _ in range(4))
    rows = [(5, a), (5, a), (3, a), (None, b), (None, b), (7, c), (8, d), (8, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(a, 3), (b, None), (c, 7), (d, 8)])


def test_columns_of_any_name_keep_their_values(spark, tmp_path):
    folder = write_corpus(tmp_path, texts()[:20], ["no such words in any of the documents of this corpus"])
    names = ["score", "lang_pred", "row", "_row", "mix_pass", "mix_position", "_mix", "hits", "n_words", "bits", "key"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in names:
        docs = docs.selectExpr("*", f"concat('{name} of ', doc_id) AS {name}")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == columns
    rows = docs.collect()
    assert rows and all(r[name] == f"{name} of {r.doc_id}" for r in rows for name in names)
