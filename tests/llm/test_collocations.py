"""Collocations and phrase tries against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from weir.llm import collocations
from weir.llm.collocations import Rules, find_collocations
from weir.llm.phrase_tries import build_trie

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain_collocations(rows, rules):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, rules.words + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= rules.count}
        covered = defaultdict(int)
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and 100 * covered[p] < rules.cover * a:
                score, _, l, r = min((1000 * a * sizes[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, sizes[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[: rules.first])]
    return sorted(out)


def made_up_rows(n=400):
    """Random words with phrases that return, in odd cases and with odd separators."""
    rnd = random.Random(6)
    fixed = ["new york city", "ÉTÉ indien", "a a a a", "out of the blue sky", "a b", "x\x1cy z"]
    rows = []
    for i in range(n):
        parts = [rnd.choice(fixed) if rnd.random() < 0.3 else rnd.choice("abcdefgh") * rnd.randint(1, 2) for _ in range(rnd.randint(0, 40))]
        text = "".join(p.upper() if rnd.random() < 0.1 and p.isascii() else p.title() if p.isascii() and rnd.random() < 0.1 else p for q in parts for p in (q, rnd.choice([" "] * 9 + ["\t", "  ", ". ", "\n", ";", "?!"])))
        rows.append((i, text, rnd.choice(["en", "en", "de", None]), "x"))
    return [*rows, (n, None, "en", "x"), (n + 1, "", None, "x"), rows[0], rows[0], (None, "a b c", "fr", "x"), (n + 2, "word " * 30_000, "xx", "x")]


def test_equals_plain_counting(spark, monkeypatch):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for rules in (Rules(count=20), Rules(words=3, count=5, cover=60, first=15)):
        want = plain_collocations(rows, rules)
        assert len(want) > 20
        assert sorted(map(tuple, find_collocations(table, rules).collect())) == want
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    monkeypatch.setattr(collocations, "FILTER_BITS", 128)
    monkeypatch.setattr(collocations, "MOST_KEYS", 50)
    assert sorted(map(tuple, find_collocations(table, rules).collect())) == want


def test_nothing_to_find(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert find_collocations(spark.createDataFrame([(1, "a b c", "en", "x")], SCHEMA)).count() == 0


def test_tasks_do_not_each_report_every_phrase(spark, monkeypatch):
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choice(["so it goes", "as you like it", "by and by"]) for _ in range(8)), "en", "x") for i in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("lang", "text", "xxhash64(lang) AS seed").repartition(40)
    made = defaultdict(lambda: spark.sparkContext.accumulator(0))
    plain = type(table).mapInArrow

    def counted(self, function, schema):
        total = made[schema]

        def run(batches):
            for batch in function(batches):
                total.add(batch.num_rows)
                yield batch

        return plain(self, run, schema)

    monkeypatch.setattr(type(table), "mapInArrow", counted)
    phrases, _ = collocations.count_phrases(table, Rules())
    reports = {schema.split()[0]: total.value for schema, total in made.items()}
    assert phrases.count() > 80
    assert reports["id"] <= 2 * 40
    assert 0 < reports["words"] < 20 * phrases.count()


def test_runs_that_share_a_key_are_counted_apart(spark, monkeypatch):
    table = spark.createDataFrame([("en", "a b. a b. a"), ("en", "b c"), ("de", "a")], "lang string, text string").repartition(2)
    candidates = spark.createDataFrame([(7, "en", "a", 3), (8, "en", "a b", 4), (9, "en", "b c", 4)], "id long, lang string, phrase string, count long")
    monkeypatch.setattr(collocations, "find_candidates", lambda *_: candidates)
    phrases, sizes = collocations.count_phrases(table, Rules(count=2))
    assert sorted(map(tuple, phrases.collect())) == [("en", "a", 3), ("en", "a b", 2)]
    assert sizes.collect() == [("en", 7)]


def test_trie_finds_every_phrase():
    rnd = random.Random(2)
    phrases = sorted({(rnd.choice(["en", "de"]), b" ".join(b"w%d" % (rnd.random() ** 3 * 300) for _ in range(rnd.randint(1, 4)))) for _ in range(5000)})
    trie = build_trie(phrases)
    assert len(trie.base) < 4 * len(phrases)
    words = [b"w%d" % (rnd.random() ** 3 * 320) for _ in range(20_000)]
    want = Counter(b" ".join(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    numbers = np.array([trie.numbers.get(w, 0) for w in words])
    for lang, root in trie.roots.items():
        states = np.concatenate(list(trie.states(np.full(len(words), root), numbers)))
        found = Counter(phrases[p] for p in trie.phrase[states] if p >= 0)
        assert found == {(own, p): want[p] for own, p in phrases if own == lang and want[p]}
