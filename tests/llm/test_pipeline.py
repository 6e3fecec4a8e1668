"""Every stage of the corpus pipeline on odd rows, and what it leaves of a document's own columns."""

import pytest

import corpus_pipeline as pipeline

OWN = {"score": 777, "predicted": 5, "held_out": 6, "n_lines": 7, "n_dropped": 8, "size": 9, "source_size": 10, "target": 11, "times": 12, "time": 13, "others": 14, "row": 15}
"""Columns that documents may bring along under names that the stages use themselves."""
NOTICE = "this line of forty characters or more is on many pages"


@pytest.fixture(scope="module")
def documents(spark):
    texts = [f"own words number {i} of a made-up text about {'abcdefgh'[i % 8] * 5} and {i * 7}\n{NOTICE}" for i in range(12)]
    rows = [(i, text, "en", ["a", "b", None][i % 3], len(text)) for i, text in enumerate(texts)]
    rows += [(20, None, None, "a", None), (21, "", "en", None, 0), (22, NOTICE, "en", "a", len(NOTICE)), (None, "without an id", "en", "b", 13), rows[0]]
    names = ", ".join(f"{name} int" for name in OWN)
    return spark.createDataFrame([(*row, *OWN.values()) for row in rows], f"doc_id long, text string, lang string, source string, n_chars int, {names}")


@pytest.mark.parametrize("name,stage", pipeline.STAGES[:-1])
def test_columns_come_through(spark, sf0001, documents, name, stage):
    left = stage(spark, documents, sf0001)
    assert left.dtypes == documents.dtypes
    rows = left.collect()
    assert rows and all(r[c] == value for r in rows for c, value in OWN.items())
    assert stage(spark, documents.limit(0), sf0001).count() == 0
    assert stage(spark, documents.select("doc_id", "text", "source"), sf0001).columns == ["doc_id", "text", "source"]


def test_what_stages_drop(spark, sf0001, documents):
    ids = sorted(r.doc_id or -1 for r in pipeline.drop_toxic(spark, documents, sf0001).collect())
    assert ids == sorted(r.doc_id or -1 for r in documents.collect())
    cut = pipeline.drop_shared_lines(spark, documents, sf0001).collect()
    assert {r.doc_id for r in cut if NOTICE in r.text} == {22}
    assert all(r.n_chars == len(r.text) for r in cut if r.n_chars is not None)
    copies = documents.union(documents.where("doc_id = 3").withColumns({"doc_id": documents.doc_id + 100}))
    assert 103 not in {r.doc_id for r in pipeline.drop_near_duplicates(spark, copies, sf0001).collect()}


def test_packing_takes_every_row(spark, sf0001, documents):
    packed = pipeline.pack(spark, documents, sf0001)
    assert packed.count() == documents.count()
    assert pipeline.pack(spark, documents.limit(0), sf0001).count() == 0
