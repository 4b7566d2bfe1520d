"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, documents, base_dir)`` and returns the documents it keeps, with the
columns they came with. ``run`` writes every stage's result to the cluster's shared folder
before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm import line_dedup, packing, quality, surrogates, text_links
from fieldlens.llm.steps import written
from fieldlens.sources.tables import new_run_dir, read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Bytes of words that packing remembers here: its workers still hold memory of earlier stages.
REMEMBERED_BYTES = 20_000_000
#: Documents packed together in one task. They carry their token ids here, which a task sorts.
PACKED_TOGETHER = 10_000


def keep_good_documents(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return documents.where(model.score(F.col("text")) >= quality.KEEP_FROM)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one; documents without text left go."""
    shorter = line_dedup.remove_repeated_lines(documents, new_run_dir(spark, "line-dedup"))
    left = shorter.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"(?U)\S"))
    return left.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    found = text_links.near_duplicates(documents, new_run_dir(spark, "text-links"))
    return documents.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def replace_personal_data(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates of the same form, under the session's key."""
    replaced = surrogates.replace_entities(documents, surrogates.session_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document and their place in training sequences."""
    pieces = packing.tokenize(documents, packing.read_tokenizer(), remembered_bytes=REMEMBERED_BYTES)
    return packing.pack(pieces, packing.packing_tasks(documents, PACKED_TOGETHER))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    folder = new_run_dir(spark, "corpus")
    documents = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        documents = written(stage(spark, documents, base_dir), f"{folder}/{number}")
    return documents
