"""The corpus pipeline on tables with odd rows."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import plain

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def made_up(spark):
    """Documents made up for the test: copies, personal data, nulls, repeated rows and a clashing column."""
    plain_text = "the quick brown fox jumps over the lazy dog near the river bank today while we all watch it go"
    rows = [
        (1, plain_text, "en", "a", 0, 0.1),
        (2, plain_text + " again", "en", "b", 0, 0.1),
        (3, "write to jane.doe@mail.example.org about the meeting on 2021-03-04 please", "en", "b", 0, None),
        (4, "der schnelle braune fuchs springt heute über den faulen hund am fluss", "de", None, 0, 0.1),
        (4, "der schnelle braune fuchs springt heute über den faulen hund am fluss", "de", None, 0, 0.1),
        (5, None, None, "a", None, 0.1),
        (6, "12345 !!!", "en", "a", 0, 0.1),
        (None, "une phrase tout autre que les autres pour voir ce que devient un identifiant vide", "fr", "a", 0, 0.1),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_stages_on_made_up_documents(spark, odd_dir):
    docs = made_up(spark)
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == made_up(spark).columns
        seen.append(Counter(r.doc_id for r in docs.collect()))
    assert seen[0] == Counter({1: 1, 2: 1, 3: 1, 4: 2, None: 1})
    assert seen[1] == seen[2] == Counter({1: 1, 3: 1, 4: 1, None: 1})
    assert set(seen[3]) == set(seen[2]) and max(seen[3].values()) <= 2
    text = docs.where("doc_id = 3").first().text
    assert "jane.doe" not in text and "2021-03-04" not in text and "@" in text
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert {r.doc_id for r in packed.collect()} == set(seen[3])


def test_stages_on_an_empty_table(spark, odd_dir):
    docs = made_up(spark).where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.isEmpty()


def test_whole_run(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir).collect()
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    lettered = [(i, t) for i, t in docs if t and any(c.isalpha() for c in t)]
    kept = {i for i, _, _, kept in plain.near_texts(lettered) if kept}
    assert {p.doc_id for p in pieces} == kept


def test_documents_without_any_language_label(spark, odd_dir):
    docs = made_up(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, odd_dir)
    assert Counter(r.doc_id for r in kept.collect()) == Counter({1: 1, 2: 1, 3: 1, 4: 2, None: 1})
