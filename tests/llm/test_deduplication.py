"""Near duplicates, repeated lines and repeated passages against plain Python on small odd tables."""

import random
from collections import defaultdict

from tests.llm.samples import made_up_texts, no_documents, odd_documents
from weir.llm import repeated_passages
from weir.llm.near_duplicates import Likeness, near_duplicate_components
from weir.llm.repeated_lines import drop_repeated_lines
from weir.llm.repeated_passages import drop_repeated_passages

WHITE = " \t\n\x0b\x0c\r"


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    documents, rows = odd_documents(spark)
    sets = {i: _shingles(t, 2) for i, t, *_ in rows if i is not None}
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    for block in (1000, 3):  # small blocks also take the path of crowded tables
        like = Likeness(words=2, percent=80, bands=14, hashes=2, block=block)
        got = [r for r in near_duplicate_components(documents, like).collect()]
        assert len(got) == len(rows)
        for row in got:
            if row.doc_id is None:
                assert row.component_id is None and row.kept
            else:
                assert (row.component_id, row.n_shingles) == (find(row.doc_id), len(sets[row.doc_id]))
                assert row.kept == (row.component_id == row.doc_id)
    assert near_duplicate_components(no_documents(spark)).count() == 0


def test_repeated_lines(spark):
    texts = ["Shared  line here\nown %d" % i for i in range(4)] + ["  shared  LINE here\t\nSHARED  line here\nx", "É shared\nx", "x", "x\n"]
    documents, rows = odd_documents(spark, texts)
    key = lambda line: line.strip(WHITE).translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 1:
                holders[key(line)].add(i)
    last = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    cut = drop_repeated_lines(documents.withColumnRenamed("n_words", "n_dropped"), min_chars=1, min_documents=3)
    assert cut.columns == ["doc_id", "text", "lang", "source", "n_lines", "n_dropped"]
    want = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or last.get(key(x), i) == i]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [tuple(r) for r in cut.select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert drop_repeated_lines(no_documents(spark)).count() == 0


def plainly_cut(rows, size):
    """(doc_id, kept text, words, words removed) of every row, window by window."""
    seen, want = {}, []
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").split()
        covered = set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if i is not None and seen.setdefault(window, (i, k)) != (i, k):
                covered |= set(range(k, k + size))
        want.append((i, " ".join(w for k, w in enumerate(words) if k not in covered), len(words), len(covered)))
    return sorted(want, key=repr)


def test_repeated_passages(spark):
    documents, rows = odd_documents(spark, made_up_texts(40, seed=2) + ["w " * 50, "one two " * 30])
    cut = drop_repeated_passages(documents, size=10)
    assert cut.columns == ["doc_id", "text", "lang", "source", "n_words", "n_removed"]
    got = [tuple(r) for r in cut.select("doc_id", "text", "n_words", "n_removed").collect()]
    assert sorted(got, key=repr) == plainly_cut(rows, 10)
    assert drop_repeated_passages(no_documents(spark)).count() == 0


def test_passages_of_many_documents_over_many_tasks(spark, monkeypatch):
    notice = [f"notice{k}" for k in range(60)]
    rnd, texts = random.Random(11), []
    for i, text in enumerate(made_up_texts(200, seed=4)):
        start = rnd.randint(0, 30)
        texts.append(" ".join([text, *notice[start : start + rnd.choice([15, 25, 30])]] if i % 3 else [text]))
    texts.append(" ".join(f"long{k % 70_001}" for k in range(200_000)))
    monkeypatch.setattr(repeated_passages, "TASK_DOCUMENTS", 20)
    for bits in (128, 1 << 20):
        monkeypatch.setattr(repeated_passages, "FILTER_BITS", bits)
        documents, rows = odd_documents(spark, texts)
        got = drop_repeated_passages(documents.repartition(6)).select("doc_id", "text", "n_words", "n_removed").collect()
        assert sorted(map(tuple, got), key=repr) == plainly_cut(rows, 20)


def test_passages_with_half_a_hash_in_common_stay(spark):
    # Made-up texts of 20 words: same beginning, and window hashes whose lower 32 bits are equal.
    text = "p8991x0 p8991x1 p8991x2 p8991x3 p8991x4 p8991x5 p8991x6 p8991x7 {} b c d e f g h i j k l"
    pairs = [("a148871", "a206011"), ("a136825", "a212158"), ("a107482", "a118789")]
    for pair in pairs:
        rows = [(i, text.format(word)) for i, word in enumerate(pair)]
        assert [r.n_removed for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [0, 0]
