"""Removal of lines that many documents share, such as menus, notices and slogans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case, other letters as they are."""
    bare = F.btrim(line, F.lit(WHITE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``documents`` with shared lines cut from ``text``, and how many lines there were and went.

    Lines are compared without outer white space and regardless of the case of A-Z.  One
    of at least ``min_chars`` characters found in at least ``min_documents`` documents stays
    only in the largest doc_id that holds it, wherever it occurs there.  All columns are
    returned; ``n_lines`` and ``n_dropped`` are added, in place of columns so named.  A null
    or empty text is one empty line and comes back empty.  Documents without a doc_id
    neither count nor lose lines; rows that repeat a doc_id count as one document.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", text.alias("text"), F.xxhash64(text).alias("print"))
    lines = rows.select("doc_id", "print", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    keys = lines.where(F.char_length(F.btrim("line", F.lit(WHITE))) >= min_chars).select(
        "doc_id", "print", "place",
        F.xxhash64(_key(F.col("line"))).alias("key_a"), F.xxhash64(F.lit(1), _key(F.col("line"))).alias("key_b"),
    )
    shared = (
        keys.groupBy("key_a", "key_b")
        .agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("last"))
        .where(F.col("holders") >= min_documents)
        .drop("holders")
    )
    dropped = (
        keys.join(shared, ["key_a", "key_b"])
        .where("doc_id < last")
        .groupBy("doc_id", "print")
        .agg(F.collect_set("place").alias("dropped"))
    )
    split = rows.join(dropped, ["doc_id", "print"], "left").select("row", "text", "dropped", F.split("text", "\n", -1).alias("lines"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(places, lambda place: F.get("lines", place)), "\n")
    return split.select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")),
        "n_lines", "n_dropped",
    )
