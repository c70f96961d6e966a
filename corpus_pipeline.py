"""Turn raw documents into packed training sequences, one stored stage after another.

Each stage gets all documents that the one before kept.  Its result is written
to the shared folder and read back, so a lost executor costs no earlier stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.contamination import drop_contaminated
from granary.llm.packing import pack_sequences
from granary.llm.repetition import drop_repetitive
from granary.llm.secrets import redact_secrets
from granary.llm.simhash import keep_one_of_each
from granary.llm.tokens import read_tokenizer
from granary.session import job_dir
from granary.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves; null and empty texts are too short."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; null texts and texts without words are one group."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; null and empty texts hold none."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; null texts stay null, and every row stays."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences; a null or empty text is an end mark alone."""
    return pack_sequences(docs, read_tokenizer("word_bpe_49k.json")).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", F.crc32("ids").alias("ids_crc32"))


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("decontamination", decontamination),
          ("secret redaction", secret_redaction), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables and return the packed pieces."""
    docs, folder = read_table(spark, data_dir, "documents"), job_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
