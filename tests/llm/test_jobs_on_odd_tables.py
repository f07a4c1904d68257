"""Every corpus job against a brute-force version, on tables with nulls and repeated rows and keys."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from klinika.llm import jobs, near_vectors
from tests.llm import plain


def rows_of(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(*columns).collect()]


def test_mix_follows_targets(spark, odd_dir):
    docs = rows_of(spark, odd_dir, "documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += plain.measures(text)[0]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain.targets(sizes, {s: [3, 1, 2][k % 3] for k, s in enumerate(names)})
    found = jobs.mix_sources(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, plain.measures(t)[0]) for i, t, _ in docs)
    taken = Counter()
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in names)
    again = jobs.mix_sources(spark, odd_dir).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))


def test_near_duplicate_texts(spark, odd_dir):
    want = plain.near_texts(rows_of(spark, odd_dir, "documents", "doc_id", "text"))
    assert Counter(map(tuple, jobs.near_duplicate_texts(spark, odd_dir).collect())) == want


def test_archived_pages(spark, odd_dir):
    pages = rows_of(spark, odd_dir, "pages", "page_id", "html")
    data = [(i, (h or "").encode()) for i, h in pages]
    first = defaultdict(list)
    for i, p in data:
        if i is not None and len(p) >= 100:
            first[p].append(i)
    want = Counter()
    for i, p in data:
        other = min(first[p]) if first.get(p) and min(first[p]) != i else None
        want[i, len(p), hashlib.sha256(p).hexdigest(), "response" if other is None else "revisit", other] += 1
    assert Counter(map(tuple, jobs.archive_pages(spark, odd_dir).collect())) == want


def test_near_duplicate_vectors(spark, odd_dir):
    want = plain.near_vectors(rows_of(spark, odd_dir, "embeddings", "vec_id", "embedding", "label"))
    assert Counter(map(tuple, jobs.near_duplicate_vectors(spark, odd_dir).collect())) == want


def test_packed_documents(spark, odd_dir):
    tokenizer = Tokenizer.from_file(jobs.vocabulary("word_bpe_49k.json"))
    docs = rows_of(spark, odd_dir, "documents", "doc_id", "text")
    want = Counter()
    for i, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 2048):
            part = ids[k : k + 2048]
            want[i, k // 2048, k, len(part), zlib.crc32(part.tobytes())] += 1
    found = jobs.pack_documents(spark, odd_dir).collect()
    assert Counter(tuple(r)[:5] for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 2048 + 1


def test_token_counts(spark, odd_dir):
    tokenizer = Tokenizer.from_file(jobs.vocabulary("byte_bpe_50k.json"))
    want = Counter()
    for i, text in rows_of(spark, odd_dir, "documents", "doc_id", "text"):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[i, len((text or "").encode()), n, n > 512] += 1
    assert Counter(map(tuple, jobs.document_tokens(spark, odd_dir).collect())) == want


def test_quality_measures(spark, odd_dir):
    want = Counter()
    for i, text in rows_of(spark, odd_dir, "documents", "doc_id", "text"):
        m = plain.measures(text)
        want[i, *m, m[0] < 10 or 100 * m[4] > 20 * m[0]] += 1
    found = jobs.document_quality(spark, odd_dir).collect()
    assert Counter(tuple(r)[:7] for r in found) == want
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_keeps_good_documents(spark, medium_dir):
    labels = dict(rows_of(spark, medium_dir, "labels", "doc_id", "quality"))
    kept = {r.doc_id: r.kept for r in jobs.document_quality(spark, medium_dir).collect()}
    good = [kept[i] for i, q in labels.items() if q == 1]
    bad = [kept[i] for i, q in labels.items() if q == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_language_of_held_out_documents(spark, medium_dir):
    lang = dict(rows_of(spark, medium_dir, "documents", "doc_id", "lang"))
    found = jobs.document_languages(spark, medium_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    held = [r.lang_pred == lang[r.doc_id] for r in found if r.held_out]
    assert len(held) > 100 and sum(held) >= 0.97 * len(held)


def test_recall_without_sorted_start(spark, medium_dir, monkeypatch):
    """Rounds over shared neighbours find links that the first graph misses."""
    monkeypatch.setattr(near_vectors, "SORTINGS", 2)
    want = plain.near_vectors(rows_of(spark, medium_dir, "embeddings", "vec_id", "embedding", "label"))
    found = Counter(map(tuple, jobs.near_duplicate_vectors(spark, medium_dir).collect()))
    assert (found & want).total() >= 0.97 * want.total()
