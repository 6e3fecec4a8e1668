"""The training corpus from raw documents: each stage works on what the one before it left.

Toxic documents go, then lines that many documents share, then all but one of each group of
near duplicates.  What is left is mixed to the target weights of its sources and packed into
training sequences.  Every stage is stored before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.near_duplicates import near_duplicate_components
from weir.llm.packing import pack_documents
from weir.llm.repeated_lines import drop_repeated_lines
from weir.llm.source_mixing import mix_sources
from weir.llm.toxicity import score_toxicity
from weir.session import scratch_dir
from weir.tables import load_table


USED = ("doc_id", "text", "source")
"""The columns that stages work on; all others are carried along out of reach, whatever their names."""


def _apart(docs: DataFrame) -> DataFrame:
    """The columns in use, and all others as one column ``others``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*(c for c in USED if c in docs.columns), F.struct(F.lit(0).alias("_none"), *others).alias("others"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as they were before ``_apart``."""
    return rows.select(*(F.col(c) if c in USED else F.col("others")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half, as they were; those without text stay, repeated rows are judged alike."""
    scored = score_toxicity(_apart(docs), load_table(spark, sf_dir, "labels"))
    return _together(scored.where("predicted = 0"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that five or more share; those left without any text go.

    A column ``n_chars`` follows the text where lines were cut.  Null texts come back empty, and
    documents without a doc_id as they were.
    """
    cut = drop_repeated_lines(_apart(docs))
    cut = cut.where((F.col("n_dropped") == 0) | (F.length(F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))) > 0))
    if "n_chars" in docs.columns:
        before = F.col("others")["n_chars"]
        chars = F.when(F.col("n_dropped") == 0, before).otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("others", F.col("others").withField("n_chars", chars))
    return _together(cut, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates, and all without a doc_id or words."""
    dropped = near_duplicate_components(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it; a null source is a source of its own."""
    mixed = mix_sources(_apart(docs)).where("times > 0")
    repeated = mixed.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return _together(repeated, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents with their places in sequences of 1,024; a document without text is its end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` under ``sf_dir``; the packed sequences."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{scratch_dir(spark, name.replace(' ', '-'))}/documents"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
