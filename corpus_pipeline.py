"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, and all but the
last return documents with the same columns. ``run`` writes every stage's
result to the shared work folder and reads it back, so a lost executor never
repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klinika.llm import jobs, language, mixing, near_texts, packing, pseudonyms
from klinika.session import scratch_folder
from klinika.sources.tables import read_table

# Below this probability no language is taken as recognised.
SURE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised, such as null texts and those without letters.

    If no document has a language to learn from, only these are dropped.
    """
    model = language.learn_languages(docs, jobs.vocabulary("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    found = language.identify_languages(rows, model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= SURE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_texts.one_of_each_group(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same form."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    found = pseudonyms.pseudonymise(rows, jobs.pseudonym_key(spark))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of sources that weigh more, in the order of the mix; every document stays at least once."""
    weights = mixing.cycled_weights(jobs.SOURCE_WEIGHTS)
    mixed = mixing.mix(docs, mixing.word_count("text"), weights, least=1.0, cut=False)
    return mixed.orderBy("slot", "place").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), jobs.vocabulary("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        folder = scratch_folder(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
