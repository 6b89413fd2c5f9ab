"""The text jobs over a folder of tables, with production parameters; each takes (spark, tables_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import output_root
from marketlake.llm.block_dedup import remove_repeats
from marketlake.llm.bpe import decode_documents, encode_documents
from marketlake.llm.collocations import mine_collocations
from marketlake.llm.passage_dedup import remove_passages
from marketlake.llm.quality_ranking import score_quality, train_quality_model
from marketlake.llm.quality_rules import apply_rules
from marketlake.llm.shingle_join import join_similar
from marketlake.llm.simhash import add_fingerprints, link_fingerprints
from marketlake.llm.source_mix import mix_sources
from marketlake.llm.warc_archive import archive_pages
from marketlake.sources.tables import load_table


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; these never train a model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def good_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, good) of the labels table."""
    return load_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model trained on the labels that are not held out."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, good_labels(spark, tables_dir).filter(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix takes whose sources follow their target weights."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled pages written as archives, normalised, and read back record by record."""
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return archive_pages(pages, f"{output_root(spark)}/page-archives-{uuid.uuid4().hex}")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether the quality rules keep it."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return apply_rules(docs, good_labels(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document's encoding and of the text it decodes to."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    back = decode_documents(encode_documents(docs).select("doc_id", "n_tokens", "token_ids"))
    return back.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256")
    )


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the word sequences that earlier documents hold."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def texts_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the long passages that stand in several places."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return join_similar(docs).select("doc_id", "n_shingles", "component_id")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near copies that it belongs to."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    linked = link_fingerprints(add_fingerprints(docs).drop("text"))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return mine_collocations(load_table(spark, tables_dir, "documents").select("lang", "text"))
