"""Near-duplicate documents by the overlap of their word shingles.

Candidates come from tensored minhash banding: two small collections of band values
are computed per text, and every pair of one value from each forms a table key.  With
m values a side there are m * m tables for the price of 2 * m bands.  Texts that meet
in a table are then compared on their full shingle sets, so no link is a guess.

What keeps it even when copies abound: texts with equal shingle sets are reduced to
one before banding, tables with much the same members are compared as one, and a
crowded table is compared in pairs of blocks, each an independent group of bounded size.
Links leave a block as a spanning forest, so their number never exceeds its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from weir.llm.components import checkpointed, connected_components
from weir.llm.words import hash_words, mix, shingles, slices


@dataclass(frozen=True)
class Likeness:
    """When two texts count as near duplicates, and how candidates are found.

    words: words a shingle.  percent: least share of common shingles in all shingles of
    both.  bands, hashes: band values a side and minhashes in each; texts at likeness s
    miss each other with probability about 2 * (1 - s ** hashes) ** bands.  block: texts
    of a crowded table that are compared at once.
    """

    words: int = 5
    percent: int = 80
    bands: int = 10
    hashes: int = 3
    block: int = 1000


COLUMNS = 2048
"""Shingles that a block's texts are compared on at once; bounds the memory that takes."""


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    runs = shingles(hash_words(batch.column("text"), lower=True), words)
    for start, end in zip(runs.bounds, runs.bounds[1:]):
        yield np.unique(runs.hashes[start:end])


def _signatures(documents: DataFrame, like: Likeness) -> DataFrame:
    """Per row: set size, two independent hashes of the set, and both sides' band values."""
    count = 2 * like.bands * like.hashes
    random = np.random.default_rng(11)
    factors, shifts = random.integers(0, 2**63, (2, count), np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(_shingle_sets(batch, like.words))
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(sizes)
            prints = np.zeros((2, len(sets)), np.uint64)
            bands = np.zeros((len(sets), 2 * like.bands), np.uint64)
            if len(filled):
                flat = np.concatenate(sets)
                starts = np.cumsum(np.concatenate([[0], sizes[filled][:-1]]))
                prints[0, filled] = np.add.reduceat(flat, starts)
                prints[1, filled] = np.add.reduceat(mix(flat), starts)
                for k, (factor, shift) in enumerate(zip(factors, shifts)):
                    least = np.minimum.reduceat((flat ^ shift) * factor, starts)
                    bands[filled, k // like.hashes] = mix(bands[filled, k // like.hashes] + least)
            values = pa.array(bands.ravel().view(np.int64))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints),
                 pa.FixedSizeListArray.from_arrays(values, 2 * like.bands).cast(pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"
    )


def _tables(signatures: DataFrame, like: Likeness) -> DataFrame:
    """(key, doc_id, members) for every table key that two texts or more share; similar tables are merged."""
    pairs = F.flatten(
        F.transform(
            F.slice("bands", 1, like.bands),
            lambda u, i: F.transform(
                F.slice("bands", like.bands + 1, like.bands),
                lambda v, j: F.xxhash64(u, v, i * like.bands + j),
            ),
        )
    )
    keys = signatures.select("doc_id", F.explode(pairs).alias("key"))
    shared = (
        keys.groupBy("key")
        .agg(
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("doc_id")).alias("who"),
            F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("also"),
            F.min("doc_id").alias("least"),
        )
        .where("members > 1")
        .groupBy("members", "who", "also", "least")
        .agg(F.min("key").alias("key"))
        .select("key", "members", "least")
    )
    return _merged(checkpointed(keys.join(shared, "key")))


def _merged(tables: DataFrame) -> DataFrame:
    """Tables with the same least doc_id as one, wherever that takes no more comparisons than they do apart."""
    texts = tables.groupBy("least", "doc_id").agg(F.sum(F.col("members").cast("double")).alias("apart"))
    groups = texts.groupBy("least").agg(F.count("*").alias("together"), F.sum("apart").alias("apart"))
    groups = groups.select("least", "together", (F.pow("together", F.lit(2)) <= F.col("apart")).alias("merge"))
    merged = texts.join(groups.where("merge"), "least").select(F.col("least").alias("key"), "doc_id", F.col("together").alias("members"))
    return merged.union(tables.join(groups.where("not merge"), "least").select("key", "doc_id", "members"))


def _links_of_block(texts: list[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among texts given as (doc_id, shingle set)."""
    sizes = np.array([len(s) for _, s in texts])
    flat = np.concatenate([s for _, s in texts])
    order = np.argsort(flat, kind="stable").astype(np.int32)
    flat = flat[order]
    same = flat[1:] == flat[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[order[shared]]
    # Shingles that several texts have, numbered in order: each begins where the one before was another.
    column = np.cumsum(np.concatenate([[True], ~same])[shared], dtype=np.int32) - 1
    del flat, order, same, shared
    common = np.zeros((len(texts), len(texts)), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, width, COLUMNS):
        start, end = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(texts), COLUMNS), np.float32)
        part[owner[start:end], column[start:end] - first] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    root = list(range(len(texts)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for a, b in np.argwhere(np.triu(100 * common >= percent * union, 1)).tolist():
        if (ra := find(a)) != (rb := find(b)):
            root[ra] = rb
            links.append((texts[a][0], texts[b][0]))
    return links


def _perhaps_among(documents: DataFrame, places: DataFrame) -> DataFrame:
    """All documents that ``places`` names, and few others.

    A bitmap of fixed size, 8 MB, marks the hashes of the doc_ids named.  It spares most
    other texts the way to the join.
    """
    word, bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)), F.shiftrightunsigned(F.xxhash64("doc_id"), 58)
    marks = places.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int")).alias("mark"))
    found = marks.groupBy("word").agg(F.bit_or("mark").alias("marks")).toArrow()
    bitmap = np.zeros(1 << 20, np.int64)
    bitmap[found.column("word").to_numpy()] = found.column("marks").to_numpy()
    sent = documents.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf(BooleanType())
    def marked(words: pa.Array, bits: pa.Array) -> pa.Array:
        return pa.array((sent.value[words.to_numpy()] >> bits.to_numpy() & 1).astype(bool))

    return documents.where(marked(word, bit))


def _compare(places: DataFrame, documents: DataFrame, like: Likeness) -> DataFrame:
    """Links between the texts placed in the same (key, block)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        links: list[tuple[int, int]] = []
        for batch in slices(batches, "text"):
            rows = zip(batch.column("key").to_pylist(), batch.column("block").to_pylist(),
                       batch.column("doc_id").to_pylist(), _shingle_sets(batch, like.words))
            for key, block, doc_id, shingle_set in rows:
                if (key, block) != group:
                    if len(held) > 1:
                        links += _links_of_block(held, like.percent)
                    group, held = (key, block), []
                held.append((doc_id, shingle_set))
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
                links = []
        if len(held) > 1 and (links := _links_of_block(held, like.percent)):
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    texts = _perhaps_among(documents.select(F.col("doc_id").cast("long"), "text"), places)
    return (
        places.join(texts, "doc_id")
        .select("key", "block", "doc_id", "text")
        .repartition("key", "block")
        .sortWithinPartitions("key", "block")
        .mapInArrow(compare, "a long, b long")
    )


def _first_places(tables: DataFrame, like: Likeness) -> DataFrame:
    """Each text beside its own block of every table, and beside the table's first block."""
    blocks = F.ceil(F.col("members") / like.block)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    return tables.select(
        "key", "doc_id", F.explode(F.when(own == 0, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))).alias("block")
    )


def _later_places(tables: DataFrame, components: DataFrame, like: Likeness) -> DataFrame:
    """Places that let every text of a crowded table meet those outside the table's largest component."""
    labels = components.select(F.col("node").alias("doc_id"), "component")
    members = (
        tables.where(F.col("members") > like.block)
        .join(labels, "doc_id", "left")
        .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    split = (
        members.groupBy("key", "component").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("members"))
        .where("main.n < members")
        .select("key", F.col("main.component").alias("main"), F.ceil(F.col("members") / like.block).alias("blocks"),
                F.ceil((F.col("members") - F.col("main.n")) / like.block).alias("rest"))
    )
    members = members.join(split, "key")
    block, other = F.pmod(F.xxhash64("doc_id"), "blocks"), F.pmod(F.xxhash64("doc_id"), "rest")
    everyone = F.transform(F.sequence(F.lit(0), F.col("rest") - 1), lambda c: block * F.col("rest") + c)
    outside = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b * F.col("rest") + other)
    both = F.when(F.col("component") == F.col("main"), everyone).otherwise(F.array_union(everyone, outside))
    return members.select("key", "doc_id", F.explode(both).alias("block"))


def near_duplicate_components(documents: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``documents``.

    Only the columns ``doc_id`` and ``text`` are read, whatever else there is.  A text's
    set holds its distinct runs of ``like.words`` words with A-Z lower-cased; a shorter
    text is one run.  component_id is the smallest doc_id reachable over links, and the
    row that has it is kept.  Null, empty and blank texts have no set, no links, and stay.
    A null doc_id has a null component and stays.  Rows that repeat a doc_id share a component.
    """
    signatures = checkpointed(_signatures(documents, like))
    known = signatures.where("n_shingles > 0 and doc_id is not null")
    sets = ["n_shingles", "print_a", "print_b"]
    distinct = known.groupBy(sets).agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(*sets, "first.*")
    tables = checkpointed(_tables(distinct, like))
    links = checkpointed(_compare(_first_places(tables, like), documents, like))
    components = connected_components(links)
    if not tables.where(F.col("members") > like.block).isEmpty():
        places = _later_places(tables, components, like)
        components = connected_components(components.union(_compare(places, documents, like)))
    first = distinct.select(*sets, F.col("doc_id").alias("node")).join(components, "node", "left")
    return (
        signatures.join(first, sets, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )
