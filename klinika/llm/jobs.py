"""Corpus jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame. Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names, unless a path is
given.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klinika.llm import (
    alignment,
    language,
    licenses,
    mixing,
    near_texts,
    near_vectors,
    packing,
    page_text,
    pseudonyms,
    quality,
    token_counts,
    warc,
    whitening,
)
from klinika.session import scratch_folder
from klinika.sources.tables import read_table

# Sources in code point order get these weights in turn.
SOURCE_WEIGHTS = [3, 1, 2]

# Short wordings that name a licence by themselves.
LICENSE_PHRASES = [
    licenses.Template("mit", "phrase", "under the mit license"),
    licenses.Template("apache-2", "phrase", "apache license version 2"),
    licenses.Template("cc-by-nc", "phrase", "cc by nc"),
]


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that decides all pseudonyms: the session's setting ``spark.klinika.pseudonymKey``.

    Where it is missing, the session gets a random one, so that nobody can undo
    the pseudonyms, and other sessions' texts aren't linked to this one's.
    """
    if not spark.conf.get("spark.klinika.pseudonymKey", None):
        spark.conf.set("spark.klinika.pseudonymKey", secrets.token_hex(32))
    return spark.conf.get("spark.klinika.pseudonymKey")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of 150% of all words takes, sources weighing 3, 1, 2 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("words"))
    mixed = mixing.mix(docs, F.col("words"), mixing.cycled_weights(SOURCE_WEIGHTS))
    return mixing.words_taken(mixed).select("doc_id", "source", "size", "source_size", "target", "taken", "slot")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by three quarters of common five-word shingles."""
    return near_texts.near_text_groups(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC archives with equal payloads stored once, read back record by record."""
    archives = warc.write_warc(read_table(spark, data_dir, "pages"), scratch_folder(spark, "warc"))
    found = warc.read_warc(archives, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of 0.98 or more."""
    return near_vectors.near_vector_groups(read_table(spark, data_dir, "embeddings"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenised documents packed into training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over 512."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).drop("text")


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms of the same form."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    own = {name: measure("text") for name, measure in quality.MEASURES.items()}
    known = {name: F.col(name) for name in own}
    base, style = quality.base_rules(known), quality.style_rules(known)
    order = [*base, *quality.measured_order(docs, style, own)]
    judged = quality.cascade(docs.withColumns(own), base | style, order)
    return judged.select("doc_id", *own, (base["short"] | base["repetitive"]).alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language.learn_languages(docs.where("NOT held_out"), vocabulary("piece_bpe_32k.model"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their four leading principal components, each with variance 1."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.drop("embedding")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary overlap in every document, and how common these overlaps are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = vocabulary("piece_bpe_32k.model")
    found = alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return alignment.add_support(found.withColumn("groups_sha256", digest).drop("text", "groups"), pieces)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document, and the share of its words that do so."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, [*LICENSE_PHRASES, *licenses.LIBRARY])
    phrases = F.filter("licenses", lambda m: m["kind"] == "phrase")
    starts = F.transform("phrases", lambda m: m["start"])
    return found.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        *[F.array_join(F.array_sort(F.array_distinct(f"{c}.label")), ",").alias(n) for c, n in (("phrases", "base_labels"), ("licenses", "labels"))],
        F.coalesce(F.try_divide("license_words", "n_words"), F.lit(0.0)).alias("score"),
    )
