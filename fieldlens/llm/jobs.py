"""Jobs over a folder of corpus tables: each takes ``(spark, base_dir)`` and returns one report.

``documents`` holds (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm import line_dedup, packing, pieces, quality, quality_rules, surrogates, text_links, toxicity, vector_links, vector_search, warc
from fieldlens.llm.samples import fold
from fieldlens.llm.steps import written
from fieldlens.sources.tables import new_run_dir, read_table


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of training."""
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    documents = read_table(spark, base_dir, "documents")
    rules = quality_rules.QualityRules(quality_rules.train(documents, read_table(spark, base_dir, "labels")))
    return documents.select("doc_id", rules.judge(F.col("text")).alias("found")).select("doc_id", "found.*")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and toxic sentences of every document; a third of the labels is held out."""
    documents = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
        F.col("found.sentences").alias("toxic_sentences"),
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    documents = read_table(spark, base_dir, "documents")
    pieces = packing.tokenize(documents, packing.read_tokenizer())
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(slim, packing.packing_tasks(documents))


def top_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best partners, among all vectors, of every hundredth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return vector_search.top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report every capture."""
    pages = read_table(spark, base_dir, "pages")
    folder = new_run_dir(spark, "archives")
    warc.write_archives(pages, f"{folder}/warc", f"{folder}/revisits")
    # The records without their payloads are small; written once, the archives are read once.
    records = written(warc.read_records(spark, f"{folder}/warc", payloads=False), f"{folder}/records")
    captures = warc.assemble(records).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        "record_id",
        "refers_to",
    )
    holders = captures.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("holder"))
    about = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    # Responses refer to nothing; joined as well, their nulls would all meet in one task.
    revisits = captures.where("refers_to is not null").join(holders, "refers_to", "left").select(*about, F.col("holder").alias("refers_to"))
    return captures.where("refers_to is null").select(*about, F.lit(None).cast("long").alias("refers_to")).union(revisits)


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, component and verdict of every vector among the near-duplicates of its label."""
    vectors = read_table(spark, base_dir, "embeddings")
    return vector_links.near_duplicates(vectors, new_run_dir(spark, "vector-links"))


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component and verdict of every document among those sharing 85 % of three-word shingles."""
    documents = read_table(spark, base_dir, "documents")
    return text_links.near_duplicates(documents, new_run_dir(spark, "text-links"), words=3, percent=85)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    documents = read_table(spark, base_dir, "documents")
    shorter = line_dedup.remove_repeated_lines(documents, new_run_dir(spark, "line-dedup"))
    return shorter.select("doc_id", "text", "removed_lines")


def documents_with_surrogates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced, and the number of replacements."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    replaced = surrogates.replace_entities(documents, surrogates.session_key(spark), report="replacements")
    return replaced.select("doc_id", "text", F.size("replacements").alias("n_replaced"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document and whether they decode to its text."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode(F.col("text"), vocabulary).alias("encoded")
    documents = read_table(spark, base_dir, "documents").select("doc_id", encoded)
    return documents.select("doc_id", "encoded.ids", "encoded.decodes")
