"""Quality and toxicity: counts against plain Python, held-out accuracy, odd rows."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.samples import made_up_texts, no_documents, odd_documents
from weir.llm.boosted_trees import fit_trees
from weir.llm.deobfuscation import Restorer, letter_trigrams
from weir.llm.quality_classifier import score_quality
from weir.llm.quality_rules import judge_quality
from weir.llm.text_statistics import count_texts
from weir.llm.toxicity import score_toxicity


def test_counts(spark):
    texts = [*made_up_texts(), None, "", "a\na\n \n a\nb #1", "x y z x y z É$ | É", "one  two"]
    got = count_texts(pa.array(texts))
    for k, text in enumerate(texts):
        words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        want = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)]
        assert [got[c][k] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == want


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert fit_trees(x[:0], y[:0]).predict(x[:2]).tolist() == [0.5, 0.5]


def test_quality_on_held_out_labels(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(documents, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95
    kept = judge_quality(documents).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in kept]) > 0.95


def test_junk_of_a_bad_source_is_rejected(spark):
    rnd = np.random.default_rng(4)
    rows = []
    for i in range(600):
        # Made-up texts; every fourth is junk with a sign after most words.
        signs = rnd.random(80) < (0.5 + rnd.random() / 2 if i % 4 == 0 else 0.01)
        rows.append((i, " ".join(f"w{rnd.integers(1000)}" + "#" * int(x) for x in signs), "en", "bad"))
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in judged)


def test_limits_are_stable_and_follow_the_number_of_texts(spark, sf001):
    judged = judge_quality(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert judged.exceptAll(judged).count() == 0
    # Made up: a small source whose words are long among many texts of short words.
    row = "range(%d) r lateral view explode(sequence(1, 60)) as w group by r.id"
    short = spark.sql(f"select id as doc_id, array_join(collect_list(concat('w', id, 'x', w)), ' ') as text, 'en' as lang, 'a' as source from {row % 400}")
    kept = {}
    for n in (2, 199, 200, 201):
        long = spark.sql(f"select id + 1000 as doc_id, array_join(collect_list(concat(repeat('longword', 3), 'x', w)), ' ') as text, 'en' as lang, 'b' as source from {row % n}")
        kept[n] = {r.kept for r in judge_quality(short.union(long)).where("doc_id >= 1000").collect()}
    assert kept == {2: {False}, 199: {True}, 200: {True}, 201: {True}}


def test_toxicity_on_held_out_labels(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(documents, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.9
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)


def test_disguised_words_are_restored(spark):
    plain = spark.createDataFrame([("the stupid idiot met a worthless clown and some other people again",)] * 50, "text string")
    restorer = Restorer(letter_trigrams(plain))
    # Made-up disguises of words that the letter model knows.
    for disguised, want in [("1d10t", "idiot"), ("$tup1d", "stupid"), ("s t u p i d", "stupid"), ("cl0wwwwn", "clown"), ("plain & 42", "plain & 42")]:
        assert restorer.restore(disguised) == want


def test_combined_disguises_are_restored(spark):
    text = "the stupid idiot met a disgusting moron and a crazy clown in the big garden, then some other people again"
    restorer = Restorer(letter_trigrams(spark.createDataFrame([(text,)] * 50, "text string")))
    # Made-up disguises that mix spacing, signs and repetition.
    disguises = {
        "moron": ["m 0 r 0 n", "m.0.r.0.n", "m m 0 0 r 0 n", "m000r0n"], "idiot": ["i d 1 0 t", "1-d-1-0-t", "1 d d d 1 0 t"],
        "stupid": ["$ t u p i d", "$ t u u u p 1 d", "$tuuuup1d"], "disgusting": ["dis9usting", "d1s6usting", "d i s 9 u s t i n g"],
        "crazy": ["cra2y", "(razy", "( r a 2 y"], "clown": ["(l0wn", "( l 0 w n"],
    }
    for want, signs in disguises.items():
        assert [restorer.restore(f"the {x} met") for x in signs] == [f"the {want} met"] * len(signs)
    for plain in ("some people (again) met", "the clown(s) met", "1 2 3 4 5", "the 2nd, 9th and 90s", "met (the (big) clown) again"):
        assert restorer.restore(plain) == plain


def test_odd_rows_are_scored(spark):
    documents, rows = odd_documents(spark)
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 1), (2, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for scored in (score_quality(documents, labels), score_toxicity(documents, labels), score_toxicity(documents, labels.limit(0))):
        assert [0 <= r.score <= 1 for r in scored.collect()] == [True] * len(rows)
    assert judge_quality(documents).count() == len(rows)
    for empty in (score_quality(no_documents(spark), labels), score_toxicity(no_documents(spark), labels), judge_quality(no_documents(spark))):
        assert empty.count() == 0
