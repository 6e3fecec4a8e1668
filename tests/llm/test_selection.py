"""Packing, source mixing and vector search against their rules and brute force."""

import os
from collections import defaultdict

import numpy as np
from pyspark import SparkContext
from tokenizers import Tokenizer

from tests.llm.samples import made_up_texts, no_documents, odd_documents
from weir.llm import packing, vector_search
from weir.llm.packing import Capacity, best_fit, pack_documents
from weir.llm.source_mixing import mix_sources
from weir.llm.vector_search import nearest_vectors


def test_packed_pieces_give_back_every_text(spark):
    special = ["<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>\n c", "<|endoftext |> <|endoftext|"]
    documents, rows = odd_documents(spark, [*made_up_texts(), *special])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(documents, capacity=Capacity(tokens=64, documents=3)).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for p in packed:
        texts[p.doc_id][p.piece] = np.frombuffer(p.tokens, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum((texts[i][k] for k in sorted(texts[i])), []) == ids
        assert len(texts[i]) == -(-len(ids) // 64)
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64 and len(pieces) <= 3
    assert pack_documents(no_documents(spark)).count() == 0


def test_few_sequences_are_used(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_DOCUMENTS", 100)
    texts = ["word " * (1 + i * 37 % 90) for i in range(400)]
    packed = pack_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), capacity=Capacity(tokens=128)).collect()
    least = -(-sum(p.length for p in packed) // 128)
    assert least <= len({p.sequence_id for p in packed}) <= 1.1 * least + 4


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    sequence, _ = best_fit(lengths, Capacity(tokens=100, documents=4, attention=6000))
    for s in np.unique(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and ((own**2).sum() <= 6000 or len(own) == 1)


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (i % 7), "en", source, 0) for i, source in enumerate(["a"] * 300 + ["b"] * 300 + ["c"] * 5 + [None] * 100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")
    mixed = mix_sources(documents)
    got = mixed.collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(documents).collect())
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == r.doc_id % 7 and 0 <= r.times <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.times
        targets[r.source] = r.target
    total, weights = sum(sizes.values()), {"a": 5, "b": 2, "c": 1, None: 5}
    fixed = {}
    while True:
        share = (total - sum(fixed.values())) / sum(w for s, w in weights.items() if s not in fixed)
        above = {s: 3 * sizes[s] for s, w in weights.items() if s not in fixed and w * share > 3 * sizes[s]}
        if not above:
            break
        fixed |= above
    for s, w in weights.items():
        assert abs(targets[s] - fixed.get(s, w * share)) < 1e-6 and abs(taken[s] - targets[s]) <= 3.5
    assert mix_sources(no_documents(spark)).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=20).round(1).tolist()) for i in range(400)]
    vectors[7] = (7, vectors[5][1])
    odd = [(1000, None), (1001, [None] * 20), (1002, [float("nan")] * 20), (1100, [float("inf")] * 20), (1003, []), (None, [1.0] * 20)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(5)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    want = []
    for q in range(0, 400, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in nearest_vectors(table).collect()) == want
    assert nearest_vectors(table.limit(0)).count() == 0


def test_one_batch_of_queries_is_held_at_a_time(spark, monkeypatch):
    table = spark.createDataFrame([(i, [float(i % 7), float(i % 11)]) for i in range(200)], "vec_id long, embedding array<float>")
    want = sorted(nearest_vectors(table, every=10).collect())
    sent, send = [], SparkContext.broadcast

    def broadcast(context, value):
        assert not any(os.path.exists(path) for path in sent)
        held = send(context, value)
        sent.append(held._path)
        return held

    monkeypatch.setattr(SparkContext, "broadcast", broadcast)
    monkeypatch.setattr(vector_search, "QUERY_BATCH", 7)
    assert sorted(nearest_vectors(table, every=10).collect()) == want and len(sent) > 1
