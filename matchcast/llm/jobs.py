"""The corpus jobs: each reads whole tables of a data folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import (
    benchmark_windows,
    bin_packing,
    cell_dedup,
    contour_whitening,
    host_rules,
    license_index,
    line_windows,
    prefix_bpe,
    prob_minhash,
    sentence_spans,
    subword_classifier,
    token_alignment,
    token_tree,
)
from matchcast.sources.tables import read_table

#: A document with at least this probability of being good is taken as good.
GOOD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def _tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _tokenizer(folder: str | None) -> str:
    return prefix_bpe.read_definition(_tokenizer_path(folder, TOKENIZER_FILE))


def sentence_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences that repeat a run found before."""
    found = sentence_spans.dedup_sentences(read_table(spark, folder, "documents"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "text", "n_cut", "cut_spans")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or grants."""
    return license_index.license_scan(read_table(spark, folder, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> subword_classifier.SubwordModel:
    """A model of the quality labels outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return subword_classifier.fit(subword_classifier.labelled_sample(docs, labels, "quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text."""
    docs = read_table(spark, folder, "documents")
    scored = subword_classifier.score(docs.select("doc_id", "text"), quality_model(spark, docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates, and the one that stays."""
    return prob_minhash.near_duplicate_classes(read_table(spark, folder, "documents"))


def redacted_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's token count before and after blanking personal data and keys."""
    return token_tree.edited_token_counts(read_table(spark, folder, "documents"), _tokenizer(tokenizer_folder))


def token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    digests = prefix_bpe.digests(_tokenizer(tokenizer_folder))
    return read_table(spark, folder, "documents").select("doc_id", digests.alias("of")).select("doc_id", "of.*")


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass."""
    return host_rules.judge_documents(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat a window of three found before."""
    found = line_windows.dedup_lines(read_table(spark, folder, "documents"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "text", "n_cut", "cut_spans")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links, its linked group, and the one that stays."""
    return cell_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of the permitted lengths."""
    return bin_packing.pack(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that stand in a passage of a benchmark item, and the items found."""
    found = benchmark_windows.contaminated_words(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 whitened components of most variance, a row for each."""
    found = contour_whitening.whitened_embeddings(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def token_agreement(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How well two tokenizers' tokens match in every document."""
    with open(_tokenizer_path(tokenizer_folder, PIECES_FILE), "rb") as file:
        pieces = file.read()
    return token_alignment.aligned_documents(read_table(spark, folder, "documents"), _tokenizer(tokenizer_folder), pieces)
