"""The training-data operators applied to whole tables; each query takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stoplens.llm import (
    alignment, archives, decontamination, language, packing, passages, pitman_yor, quality, simhash, topk, toxicity, whitening,
    wordpiece,
)
from stoplens.runtime import fresh_dir
from stoplens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), size=3, distance=3)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed into training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pieces of every document, under a 32,000-piece vocabulary."""
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    starts, inner = wordpiece.marked_vocabulary(model.id_to_piece(ids))
    return wordpiece.token_counts(read_table(spark, tables_dir, "documents"), starts, inner)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify(documents, language.train(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _finite_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings that are present and hold finite numbers only."""
    return read_table(spark, tables_dir, "embeddings").filter(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding, on components scaled to whole numbers."""
    whole = _finite_embeddings(spark, tables_dir).selectExpr("vec_id", "transform(embedding, x -> floor(256 * double(x))) AS values")
    return topk.exact_top_k(whole, "vec_id % 50 = 0", k=5)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding, in steps of 1/64, on the 32 leading principal components, scaled to variance 1."""
    whole = _finite_embeddings(spark, tables_dir).selectExpr(
        "vec_id", "transform(embedding, x -> floor(64 * double(x)) + 1000000) AS values"
    )
    return whitening.whiten(whole, components=32)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    path = fresh_dir(spark, "archives")
    archives.write_archives(read_table(spark, tables_dir, "pages"), path)
    return archives.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether to keep it."""
    return quality.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that stands inside a document."""
    return decontamination.find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents share with an earlier document."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = pitman_yor.score_documents(read_table(spark, tables_dir, "documents").withColumn("training", ~held_out))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model meet in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), *files)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    lexicon = toxicity.train(documents.filter(~held_out), labels.filter(~held_out))
    return toxicity.score_toxicity(documents, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")
