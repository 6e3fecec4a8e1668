"""Phrases whose words occur together far more often than apart, per language.

A phrase can only be frequent if both runs of words one shorter are.  So runs grow word by
word: each level sums counts under 64-bit keys, and only positions whose shorter runs may be
frequent are looked at again.  What this finds are candidates with the counts of their keys.

Broadcast tries of bounded size, each run over all texts, check these counts word by word.  No
phrase occurs more often than its key, so if the phrases of a trie occur as often in all as
their keys do, every single count is right, and a task reports one sum instead of a row for each
phrase.  Only where the sums differ, because two runs share a key, are phrases counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.components import checkpointed
from weir.llm.key_filters import filter_of, may_hold
from weir.llm.phrase_tries import build_trie
from weir.llm.words import hash_words, mix, slices

BREAKS = b".,;:!?\n\x0b\x0c\r"
"""No phrase goes across these."""
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + BREAKS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(BREAKS))
_BREAK = hash_words(pa.array([b"."])).hashes[0]
_NEXT = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 1 << 26
"""Most bits of a filter of frequent runs that tasks get; a crowded one lets more runs through, which costs time only."""
TRIE_PHRASES = 500_000
"""Phrases in one trie, on average; each trie takes one scan of the texts."""
NAMED_FIRST = 64
"""One text in so many names its frequent runs before all texts are searched for the rest."""
MOST_KEYS = 4_000_000
"""Keys that a task holds before it passes on what it has."""


@dataclass(frozen=True)
class Rules:
    """words: most words of a phrase; count: least occurrences; cover: percent of them in a longer phrase that make a phrase superfluous; first: phrases per language."""

    words: int = 5
    count: int = 100
    cover: int = 100
    first: int = 2000


def _marked(text: str | None) -> bytes:
    """The text in lower case, with the word ``.`` for every break and one at the end."""
    return (text or "").encode().translate(_FOLD).replace(b".", b" . ") + b" ."


def _hashed(marked: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, 0 for breaks, and how many each text has."""
    found = hash_words(pa.array(marked, pa.binary()))
    return np.where(found.hashes == _BREAK, np.uint64(0), found.hashes), np.diff(found.bounds)


def safe_runs(words: np.ndarray, seeds: np.ndarray, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the runs of one word start, then those of two and so on, and their keys; every shorter run within passes its filter."""
    place = np.flatnonzero(words)
    keys = mix(seeds[place] ^ words[place])
    yield place, keys
    for length, bits in enumerate(filters, 1):
        able = may_hold(bits, keys)
        place, keys = place[able], keys[able]
        followed = np.flatnonzero(place[1:] == place[:-1] + 1)
        place = place[followed]
        keys = mix(keys[followed] * _NEXT + words[place + length])
        yield place, keys


def _filter_of_runs(runs: DataFrame) -> np.ndarray:
    """The filter of their keys, with 256 bits or more for each unless ``FILTER_BITS`` are too few."""
    return filter_of(runs, min(FILTER_BITS, max(128, 1 << (256 * runs.count()).bit_length())))


def _count_runs(documents: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """(key, count) of all safe runs of one length, as tasks have them."""

    def summed(keys: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        return pa.record_batch([found.view(np.int64), counts], names=["key", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in slices(batches, "text"):
            hashes, lengths = _hashed([_marked(text) for text in batch.column("text").to_pylist()])
            seeds = np.repeat(batch.column("seed").to_numpy().view(np.uint64), lengths)
            *_, (_, keys) = safe_runs(hashes, seeds, filters)
            held.append(keys)
            if sum(map(len, held)) > MOST_KEYS:
                yield summed(held)
                held = []
        if held:
            yield summed(held)

    return documents.select("seed", "text").mapInArrow(count, "key long, count long")


def _name_runs(documents: DataFrame, filters: list[np.ndarray], wanted: list[np.ndarray]) -> DataFrame:
    """(words, key, lang, phrase) of the safe runs of every length that pass its filter in ``wanted``, once or more each."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = [np.empty(0, np.uint64)] * len(filters)
        for batch in slices(batches, "text"):
            marked = [_marked(text) for text in batch.column("text").to_pylist()]
            hashes, lengths = _hashed(marked)
            words = b" ".join(marked).split()
            owner = np.repeat(np.arange(len(marked)), lengths)
            seeds = batch.column("seed").to_numpy().view(np.uint64)[owner]
            langs = batch.column("lang").to_pylist()
            for level, ((place, keys), bits) in enumerate(zip(safe_runs(hashes, seeds, filters[:-1]), wanted)):
                able = may_hold(bits, keys)
                keys, first = np.unique(keys[able], return_index=True)
                spot = np.searchsorted(named[level], keys)
                new = np.append(named[level], np.uint64(0))[spot] != keys
                named[level] = np.insert(named[level], spot[new], keys[new]) if len(named[level]) < MOST_KEYS else keys
                starts = place[able][first[new]].tolist()
                phrases = [b" ".join(words[i : i + level + 1]).decode() for i in starts]
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(starts), level + 1, np.int32)),
                        pa.array(keys[new].view(np.int64)),
                        pa.array([langs[owner[i]] for i in starts], pa.string()),
                        pa.array(phrases, pa.string()),
                    ],
                    names=["words", "key", "lang", "phrase"],
                )

    return documents.mapInArrow(name, "words int, key long, lang string, phrase string")


def _name_all(documents: DataFrame, filters: list[np.ndarray], frequent: DataFrame) -> DataFrame:
    """(lang, phrase, count) of the runs whose (words, key, count) is in ``frequent``.

    A frequent run occurs in most tasks, and each would name it.  So a small part of the texts
    goes first, and all texts are then searched only for the runs that it did not name.
    """
    part = documents.where(F.pmod(F.xxhash64("text"), F.lit(NAMED_FIRST)) == 0)
    first = checkpointed(_name_runs(part, filters, filters).distinct().join(frequent, ["words", "key"]))
    rest = checkpointed(frequent.join(first, ["words", "key"], "left_anti"))
    wanted = [_filter_of_runs(rest)] * len(filters)
    others = _name_runs(documents, filters, wanted).distinct().join(rest, ["words", "key"])
    return first.union(others).select("lang", "phrase", "count")


def find_candidates(documents: DataFrame, rules: Rules) -> DataFrame:
    """(id, lang, phrase, count) of all runs of up to ``rules.words`` words that may be frequent; ``count`` is that of their keys."""
    filters: list[np.ndarray] = []
    frequent = None
    for length in range(1, rules.words + 1):
        counts = _count_runs(documents, filters).groupBy("key").agg(F.sum("count").alias("count"))
        level = checkpointed(counts.where(F.col("count") >= rules.count).select(F.lit(length).alias("words"), "key", "count"))
        filters.append(_filter_of_runs(level))
        frequent = level if frequent is None else frequent.union(level)
        if not filters[-1].any():
            break
    return checkpointed(_name_all(documents, filters, frequent).withColumn("id", F.monotonically_increasing_id()))


def _count_with_trie(documents: DataFrame, phrases: pa.Table, ids: np.ndarray) -> DataFrame:
    """(id, lang, count): occurrences of the phrases, summed where they share one of ``ids``, and words of their languages by lang."""
    trie = build_trie(zip(phrases.column("lang").to_pylist(), phrases.column("phrase").cast(pa.binary()).to_pylist()))
    sent = documents.sparkSession.sparkContext.broadcast((trie, ids))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids = sent.value
        number_of = trie.numbers.get
        counts, sizes = np.zeros(len(trie.base), np.int64), dict.fromkeys(trie.roots, 0)
        for batch in slices(batches, "text"):
            split = [(lang, _marked(text).split()) for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text"))) if lang in sizes]
            for lang, words in split:
                sizes[lang] += len(words) - words.count(b".")
            starts = np.repeat(np.array([trie.roots[lang] for lang, _ in split], np.int64), [len(words) for _, words in split])
            numbers = np.array([number_of(word, 0) for _, words in split for word in words], np.int64)
            for states in trie.states(starts, numbers):
                counts += np.bincount(states, minlength=len(counts))
        ended = np.flatnonzero((trie.phrase >= 0) & (counts > 0))
        found, place = np.unique(ids[trie.phrase[ended]], return_inverse=True)
        sums = np.zeros(len(found), np.int64)
        np.add.at(sums, place, counts[ended])
        yield pa.record_batch([found, pa.nulls(len(found), pa.string()), sums], names=["id", "lang", "count"])
        yield pa.record_batch([pa.nulls(len(sizes), pa.int64()), pa.array(sizes, pa.string()), pa.array(sizes.values(), pa.int64())], names=["id", "lang", "count"])

    counted = documents.select("lang", "text").mapInArrow(count, "id long, lang string, count long")
    counted = checkpointed(counted.groupBy("id", "lang").agg(F.sum("count").alias("count")))
    sent.destroy()
    return counted


def count_phrases(documents: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, count) of all phrases of one to ``rules.words`` words with ``rules.count`` occurrences or more, and (lang, n), the words of each language that has any."""
    candidates = find_candidates(documents, rules)
    shards = max(1, -(-candidates.count() // TRIE_PHRASES))
    phrases = sizes = None
    for shard in range(shards):
        own = candidates.where(F.pmod(F.xxhash64("id"), F.lit(shards)) == shard)
        table = own.toArrow()
        counted = _count_with_trie(documents, table, np.zeros(len(table), np.int64))
        size = counted.where("lang is not null").select("lang", F.col("count").alias("n"))
        total = counted.where("lang is null").agg(F.sum("count")).first()[0]
        if total != pc.sum(table.column("count")).as_py():
            single = _count_with_trie(documents, table, table.column("id").to_numpy()).where("lang is null")
            own = own.drop("count").join(single.select("id", "count"), "id").where(F.col("count") >= rules.count)
        own = own.select("lang", "phrase", "count")
        phrases, sizes = (own, size) if phrases is None else (phrases.union(own), sizes.union(size))
    return checkpointed(phrases), sizes.distinct()


def find_collocations(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of two words or more by how much they hold together.

    Texts count in lower case (A-Z only) and fall into pieces at ``.,;:!?`` and line ends, and
    these into words at spaces and tabs; ``a`` is how often the phrase occurs within pieces,
    overlaps included, and ``n`` the language's number of words.  Every cut of the phrase into two
    parts that occur l and r times scores floor(1000 * a * n / (l * r)); the lowest cut counts, the
    first among equals.  A phrase that lies in a longer one at least ``rules.cover`` percent as
    frequent is left out.  Ties go to the larger ``a``, then to the smaller phrase in UTF-8.

    A null language is ``und``, a null text is empty, and rows that repeat a doc_id count each.
    A text is split whole by one task, in about 200 times its size of memory.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select(lang.alias("lang"), "text", F.xxhash64(lang).alias("seed"))
    phrases, sizes = count_phrases(texts, rules)
    words = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    def part(start: F.Column | int, length: F.Column) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    shorter = F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words") - 1)))
    covers = words.select("lang", shorter.alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = words.join(covers, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < rules.cover * F.col("count"), F.lit(True)))

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": part(1, F.col("cut")), "right": part(F.col("cut") + 1, F.size("words") - F.col("cut"))})
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]).join(sizes, "lang")
    score = F.expr("(1000 * cast(count as decimal(19, 0)) * cast(n as decimal(15, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", F.col("count").alias("a")).agg(lowest).select("lang", "phrase", "a", "lowest.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= rules.first).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
