"""Suggest a diagnosis for symptom texts that miss the symptom lookup.

Two stages:

1. Normalised match: trim, collapse white space and case-fold both the
   visit text and the lookup keys; a hit takes the lookup's diagnosis
   (the most frequent one when a key has several).
2. A Spark ML pipeline for the rest (free text, typos): word tokens plus
   character trigrams, hashed term frequencies, IDF weighting and a
   multinomial Naive Bayes model trained on the lookup's symptom texts
   and on registrations whose symptom matched the lookup exactly,
   weighted by how often each text occurs.

Training and scoring are distributed Spark jobs; the only thing collected
is the fitted model, whose size is fixed by the feature width.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klinika.functions.keys import normalise_text
from klinika.operators.joins import broadcast_if_small

# Hashed feature width per family (words, trigrams): the model is dense in it.
FEATURE_BITS = 14


def _features(df: DataFrame, text: str) -> DataFrame:
    norm = normalise_text(F.col(text))
    words = F.split(norm, " ")
    chars = F.split(F.concat(F.lit(" "), norm, F.lit(" ")), "")
    return df.withColumn("_words", words).withColumn("_chars", chars)


def _pipeline() -> Pipeline:
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    tf_w = HashingTF(inputCol="_words", outputCol="_tf_w", numFeatures=1 << FEATURE_BITS)
    tf_c = HashingTF(inputCol="_trigrams", outputCol="_tf_c", numFeatures=1 << FEATURE_BITS)
    assemble = VectorAssembler(inputCols=["_tf_w", "_tf_c"], outputCol="_tf")
    idf = IDF(inputCol="_tf", outputCol="_features")
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", weightCol="_weight", modelType="multinomial",
                    smoothing=0.1)
    return Pipeline(stages=[trigrams, tf_w, tf_c, assemble, idf, nb])


def training_set(visits: DataFrame, symptom_lookup: DataFrame) -> DataFrame:
    """(gejala, diagnosis, _weight): lookup rows plus exact-match registrations by frequency."""
    lookup = symptom_lookup.where(F.col("gejala").isNotNull() & F.col("diagnosis").isNotNull())
    seen = visits.where(F.col("gejala").isNotNull()).groupBy("gejala").agg(F.count(F.lit(1)).alias("_n"))
    matched = seen.join(lookup, "gejala").select("gejala", "diagnosis", F.col("_n").cast("double").alias("_weight"))
    return lookup.select("gejala", "diagnosis", F.lit(1.0).alias("_weight")).unionByName(matched)


def fit(visits: DataFrame, symptom_lookup: DataFrame):
    """Fitted (pipeline model, diagnosis labels in index order)."""
    train = _features(training_set(visits, symptom_lookup), "gejala")
    indexer = StringIndexer(inputCol="diagnosis", outputCol="_label").fit(train)
    model = _pipeline().fit(indexer.transform(train))
    return model, list(indexer.labels)


def suggest(fitted, texts: DataFrame, symptom_lookup: DataFrame) -> DataFrame:
    """For each text in ``texts.gejala``: saran_diagnosis, skor and metode ('normal' or 'model')."""
    model, labels = fitted
    lookup = symptom_lookup.where(F.col("gejala").isNotNull() & F.col("diagnosis").isNotNull())
    by_norm = (
        lookup.groupBy(normalise_text(F.col("gejala")).alias("_norm"), "diagnosis")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("_norm")
        .agg(F.max(F.struct("_c", F.col("diagnosis"))).alias("_best"))
        .select("_norm", F.col("_best.diagnosis").alias("_normal_diag"))
    )
    by_norm, _ = broadcast_if_small(by_norm, 1_000_000)
    scored = model.transform(_features(texts, "gejala"))
    p = vector_to_array("probability")
    best = F.array_max(p)
    idx = F.array_position(p, best) - 1
    label_arr = F.array(*[F.lit(x) for x in labels])
    scored = scored.select(
        "gejala",
        F.element_at(label_arr, (idx + 1).cast("int")).alias("_model_diag"),
        best.alias("_model_score"),
    ).withColumn("_norm", normalise_text(F.col("gejala")))
    out = scored.join(by_norm, "_norm", "left")
    normal = F.col("_normal_diag").isNotNull()
    return out.select(
        "gejala",
        F.when(normal, F.col("_normal_diag")).otherwise(F.col("_model_diag")).alias("saran_diagnosis"),
        F.when(normal, F.lit(1.0)).otherwise(F.col("_model_score")).cast("double").alias("skor"),
        F.when(normal, F.lit("normal")).otherwise(F.lit("model")).alias("metode"),
    )


def symptom_diagnosis_classifier(visits: DataFrame, symptom_lookup: DataFrame) -> DataFrame:
    """Suggestions for every distinct registration symptom text with no exact lookup match."""
    keys = symptom_lookup.select("gejala").where(F.col("gejala").isNotNull()).distinct()
    keys, _ = broadcast_if_small(keys, 1_000_000)
    misses = (
        visits.where(F.col("gejala").isNotNull())
        .groupBy("gejala")
        .agg(F.count(F.lit(1)).cast("long").alias("kunjungan"))
        .join(keys, "gejala", "left_anti")
    )
    model = fit(visits, symptom_lookup)
    return suggest(model, misses, symptom_lookup).join(misses, "gejala")
