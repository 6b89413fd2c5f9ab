"""From raw documents to token ids for training, in five stages.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``. All stages but the
last return the columns of the ``documents`` table: doc_id, text, lang, source
and n_chars. ``tables_dir`` holds ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.bpe import encode_and_check
from marketlake.llm.passage_dedup import remove_passages
from marketlake.llm.quality_rules import apply_rules
from marketlake.llm.quality_ranking import score_quality, train_quality_model
from marketlake.llm.queries import good_labels
from marketlake.llm.shingle_join import join_similar
from marketlake.llm.source_mix import mix_sources, word_count
from marketlake.llm.stages import set_aside, stored
from marketlake.sources.tables import load_table

# Near copies share this percentage of their runs of five words.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80

# Bytes of a passage that may stand in one place only; about 40 words.
PASSAGE_BYTES = 256

# Weight of the worst texts in the mix; the best weigh 1.
LEAST_QUALITY = 0.02


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null and empty texts go, and repeated rows share one fate."""
    return apply_rules(docs, good_labels(spark, tables_dir)).filter("kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of similar ones, once; documents without an id all stay."""
    grouped = join_similar(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)
    identified = F.col("doc_id").isNotNull()
    first = grouped.filter(identified & (F.col("doc_id") == F.col("component_id"))).dropDuplicates(["doc_id"])
    return first.unionByName(grouped.filter(~identified)).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every long passage left in its first place only; those left without a word go.

    A null text has no word. Repeated rows of one document keep the same text.
    """
    text = F.col("kept").cast("string")
    cut = remove_passages(docs, PASSAGE_BYTES, whole_characters=True, keep_first=True).filter(word_count(text) > 0)
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; the last one of a source is taken whole.

    Texts that score better are taken more often. The scores are stored, as the
    mix reads them twice. Repeated rows share one fate, and null texts, which
    have no words, are left out.
    """
    docs, back = set_aside(docs, ("score", "predicted", "_time"))
    scored = stored(score_quality(docs, train_quality_model(docs, good_labels(spark, tables_dir))))
    mixed = mix_sources(scored, quality=F.greatest(F.col("score"), F.lit(LEAST_QUALITY)))
    times = F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), times)).alias("_time")).drop("_time").withColumnsRenamed(back)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return encode_and_check(docs).select("doc_id", "lang", "source", "n_tokens", "token_ids", "decodes_back")


STAGES = [
    ("quality_rules", keep_good_texts),
    ("similar_documents", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = load_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
