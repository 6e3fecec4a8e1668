"""Removal of passages that an earlier document, or the same one before, already has.

A window of some 20 words is a repeat if the same words start earlier in the corpus.  All
windows of a text are compared, yet few travel: each window is filed under one short run of
words that it contains, its anchor, chosen by the window's words alone.  Equal windows thus
meet under one anchor, and neighbouring windows share theirs and travel as one row.  Anchors
are counted first, by themselves; the windows of one that occurs once stay where they are.

Text that a third of all documents share would crowd an anchor.  Runs of words that are
frequent in the whole corpus are therefore chosen last, so only windows wholly inside the
shared text get them, and of equal rows each task sends the earliest alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from weir.llm.key_filters import filter_of, may_hold
from weir.llm.words import hash_words, mix, slices, windows

ANCHOR_WORDS = 8
MOST_FREQUENT = 100_000
"""Frequent runs of words that are set apart.  They affect only how work is dealt out, never the result."""
FILTER_BITS = 1 << 27
"""Size of the filter of anchors that occur again; a crowded one lets windows of others travel, which costs time only."""
TASK_DOCUMENTS = 5_000
"""Documents whose windows one task compares, on average."""


def _frequent_runs(documents: DataFrame, count: int) -> np.ndarray:
    """Hashes of the runs of ANCHOR_WORDS words that occur most often, if in one document of a thousand at least."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            runs = [windows(hash_words(part.column("text")), ANCHOR_WORDS)[1] for part in slices(iter([batch]), "text")]
            run, n = np.unique(np.concatenate(runs), return_counts=True)
            often = n >= max(4, batch.num_rows // 1000)
            yield pa.record_batch([pa.array(run[often].view(np.int64)), pa.array(n[often])], names=["run", "n"])

    runs = documents.select("text").mapInArrow(tally, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    top = runs.where(F.col("n") >= max(100, count // 1000)).orderBy(F.desc("n"), "run").limit(MOST_FREQUENT).select("run").toArrow()
    return np.sort(top.column("run").to_numpy().view(np.uint64))


def _anchored(texts: pa.Array, size: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with a common anchor: text, first window, how many, anchor, and all windows' hashes."""
    words = hash_words(texts)
    starts, hashes = windows(words, size)
    places, runs = windows(words, ANCHOR_WORDS)
    order = np.full(len(words.hashes) + size, 2**64 - 1, np.uint64)
    common = np.zeros(len(runs), bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)] == runs
    order[places] = (runs >> np.uint64(1)) | (common.astype(np.uint64) << np.uint64(63))
    choices = np.lib.stride_tricks.sliding_window_view(order, size - ANCHOR_WORDS + 1)
    anchor = starts + choices[starts].argmin(1) if len(starts) else starts
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)])
    owner = np.searchsorted(words.bounds, starts[first], "right") - 1
    return owner, starts[first] - words.bounds[owner], np.diff([*first, len(anchor)]), order[anchor[first]], hashes


def _recurring_anchors(documents: DataFrame, size: int, frequent: Broadcast[np.ndarray]) -> np.ndarray:
    """A filter of the anchors that more than one row of windows has."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            anchors = [_anchored(part.column("text"), size, frequent.value)[3] for part in slices(iter([batch]), "text")]
            key, n = np.unique(np.concatenate(anchors), return_counts=True)
            yield pa.record_batch([key.view(np.int64), n], names=["key", "n"])

    counts = documents.select("text").mapInArrow(tally, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return filter_of(counts.where("n > 1"), FILTER_BITS)


def _repeats(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, print, start, bits): bit k is set if the window at word start + k is a repeat."""
    count = documents.count()
    tasks = max(1, -(-count // TASK_DOCUMENTS))
    context, documents = documents.sparkSession.sparkContext, documents.where("doc_id is not null")
    frequent = context.broadcast(_frequent_runs(documents, count))
    recurring = context.broadcast(_recurring_anchors(documents, size, frequent))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, rows = [], 0
            for part in slices(iter([batch]), "text"):
                owner, start, n, anchor, hashes = _anchored(part.column("text"), size, frequent.value)
                again = may_hold(recurring.value, anchor)
                parts.append((owner[again] + rows, start[again], n[again], anchor[again], hashes[np.repeat(again, n)]))
                rows += part.num_rows
            if not parts:
                continue
            owner, start, n, anchor, hashes = (np.concatenate(column) for column in zip(*parts))
            ends = np.cumsum(n)
            doc_id, text = (batch.column(c).to_numpy()[owner] for c in ("doc_id", "print"))
            same = mix(hashes[ends - n] + mix(hashes[ends - 1] + anchor)) if len(n) else anchor
            order = np.lexsort([start, doc_id])
            _, first, which = np.unique(same[order], return_index=True, return_inverse=True)
            earliest = np.empty(len(n), np.int64)
            earliest[order] = order[first[which]]
            known = (doc_id != doc_id[earliest]) | (start != start[earliest])
            sent = np.where(known, 0, n)
            offsets = np.concatenate([[0], np.cumsum(sent)]) * 8
            data = hashes[np.repeat(~known, n)]
            binary = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            route = np.where(known, mix(doc_id.astype(np.uint64) + start.astype(np.uint64)), anchor).view(np.int64)
            bits = np.where(known, (1 << n) - 1, 0)
            yield pa.record_batch(
                [pa.array(x) for x in (route, doc_id, text, start, bits)] + [binary],
                names=["route", "doc_id", "print", "start", "bits", "windows"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "print", "start", "bits"]
        waiting = []
        for batch in batches:
            known = pa.array(batch.column("bits").to_numpy() > 0)
            yield batch.filter(known).select(names)
            waiting.append(batch.filter(pa.array(~known.to_numpy(zero_copy_only=False))))
        if not waiting:
            return
        table = pa.Table.from_batches(waiting)
        _, which, times = np.unique(table.column("route").to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array(times[which] > 1)).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        if not table.num_rows:
            return
        route, doc_id, text, start = (table.column(c).to_numpy() for c in ("route", "doc_id", "print", "start"))
        found = [np.frombuffer(x, np.uint64) for x in table.column("windows").to_pylist()]
        n = np.array([len(x) for x in found])
        row = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        _, first, which = np.unique(mix(route.view(np.uint64)[row] + mix(np.concatenate(found))), return_index=True, return_inverse=True)
        earliest = first[which]
        repeat = (doc_id[row] != doc_id[row[earliest]]) | (start[row] + place != start[row[earliest]] + place[earliest])
        bits = np.zeros(len(n), np.int64)
        np.add.at(bits, row[repeat], 1 << place[repeat])
        kept = bits > 0
        yield pa.record_batch([pa.array(x[kept]) for x in (doc_id, text, start, bits)], names=names)

    return (
        documents.mapInArrow(file, "route long, doc_id long, print long, start long, bits long, windows binary")
        .repartition(tasks, "route")
        .mapInArrow(compare, "doc_id long, print long, start long, bits long")
    )


def drop_repeated_passages(documents: DataFrame, size: int = 20) -> DataFrame:
    """``documents`` without the words covered by a window of ``size`` words that occurs earlier.

    Earlier is in a smaller doc_id, or further up in the same document; what is a repeat is
    judged on the texts as given.  Words are taken as they are, and those kept are joined by
    one space.  All columns are returned; ``n_words`` (before) and ``n_removed`` are added, in
    place of columns so named.  Null, empty and shorter texts lose nothing.  Documents without
    a doc_id are neither cut nor compared; rows alike in doc_id and text count as one.
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("print")
    )
    spans = _repeats(rows.select("doc_id", "print", "text"), size).groupBy("doc_id", "print").agg(
        F.collect_list("start").alias("starts"), F.collect_list("bits").alias("bits")
    )

    @F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]))
    def cut(texts: pa.Array, starts: pa.Array, bits: pa.Array) -> pa.Array:
        kept, before, removed = [], [], []
        for text, first, mask in zip(texts, starts, bits):
            words = text.as_py().encode().split()
            before.append(len(words))
            if first.is_valid:
                first, mask = first.values.to_numpy(), mask.values.to_numpy()
                row, place = np.nonzero(mask[:, None] >> np.arange(size) & 1)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, first[row] + place, 1)
                np.add.at(change, first[row] + place + size, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            removed.append(before[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
            names=["text", "n_words", "n_removed"],
        )

    done = rows.join(spans, ["doc_id", "print"], "left").select("row", cut("text", "starts", "bits").alias("cut"))
    return done.select(
        *(F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_words", "n_removed")),
        "cut.n_words", "cut.n_removed",
    )
