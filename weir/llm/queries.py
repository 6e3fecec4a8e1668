"""One job per operator over the stored tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm import (
    collocations,
    near_duplicates,
    packing,
    page_text,
    piece_encoding,
    quality_classifier,
    quality_rules,
    repeated_lines,
    repeated_passages,
    source_mixing,
    toxicity,
    vector_search,
)
from weir.tables import load_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85 in 100 of their three-word shingles, as components."""
    like = near_duplicates.Likeness(words=3, percent=85, bands=8)
    return near_duplicates.near_duplicate_components(load_table(spark, root, "documents"), like)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and after shared lines are dropped, and a digest of the text that stays."""
    cut = repeated_lines.drop_repeated_lines(load_table(spark, root, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's statistics and whether it keeps within its group's ordinary range."""
    return quality_rules.judge_quality(load_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's learned quality."""
    return quality_classifier.score_quality(load_table(spark, root, "documents"), load_table(spark, root, "labels"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document, by source weights 5, 2 and 1."""
    mixed = source_mixing.mix_sources(load_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1,024, with a checksum of the ids."""
    packed = packing.pack_documents(load_table(spark, root, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings with the largest inner products for every hundredth one."""
    return vector_search.nearest_vectors(load_table(spark, root, "embeddings"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's learned toxicity."""
    scored = toxicity.score_toxicity(load_table(spark, root, "documents"), load_table(spark, root, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words before and after repeated passages are dropped, and a digest of the text that stays."""
    cut = repeated_passages.drop_repeated_passages(load_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def main_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_page_text(load_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in merged pieces, with digests of its ids and of the text that they decode to."""
    encoded = piece_encoding.encode_pieces(load_table(spark, root, "documents"))
    tokens = (F.octet_length("ids") / 4).cast("long")
    return encoded.select("doc_id", tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"), "agrees")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases whose words hold together most."""
    return collocations.find_collocations(load_table(spark, root, "documents"))
