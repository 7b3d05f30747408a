"""Turn a raw document table into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import bin_packing, jobs, line_windows, prob_minhash, sentence_spans, subword_classifier
from matchcast.llm.rows import packed, plain_text, unpacked
from matchcast.session import fresh_dir
from matchcast.sources.tables import read_table


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the quality labels takes as poor."""
    model = jobs.quality_model(spark, docs, sf_dir)
    scored = subword_classifier.score(packed(docs, text=plain_text()), model)
    return unpacked(scored.where(F.col("score") >= jobs.GOOD))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines in repeated windows of three; documents of which nothing is left go."""
    return _still_there(line_windows.dedup_lines(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and those without an id."""
    others = prob_minhash.near_duplicate_classes(docs).where("NOT kept").select(F.col("doc_id").alias("other"))
    rows = packed(docs, doc_id=F.col("doc_id").cast("long"))
    return unpacked(rows.join(others, F.col("doc_id") == F.col("other"), "left_anti"))


def cut_repeated_sentences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut sentences in repeated runs; documents of which nothing is left go."""
    return _still_there(sentence_spans.dedup_sentences(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of the permitted lengths."""
    return bin_packing.pack(docs)


def _still_there(cut: DataFrame) -> DataFrame:
    """The rows with their cut texts, without those that were cut to nothing."""
    left = cut.where((F.col("n_cut") == 0) | (F.trim(F.col("text")) != ""))
    names = left.schema["row"].dataType.fieldNames()
    changed = {"text": F.when(F.col("n_cut") > 0, F.col("text")).otherwise(F.col("row.text"))}
    if "n_chars" in names:
        changed["n_chars"] = F.when(F.col("n_cut") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(
            left.schema["row"].dataType["n_chars"].dataType)
    return unpacked(left, **changed)


STAGES = [
    ("quality classifier", reject_poor_text),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("sentence dedup", cut_repeated_sentences),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder, each written as Parquet and read again.

    The stages' tables stay below the folder in spark.checkpoint.dir; the
    result reads the last.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
