"""Alignment of two vocabularies against all pairs of tokens."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from klinika.llm import alignment, byte_pairs, jobs

A, B = jobs.vocabulary("byte_bpe_50k.json"), jobs.vocabulary("piece_bpe_32k.model")


@cache
def libraries():
    byte_level = Tokenizer.from_file(A)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=B)


def tokens(text):
    """``(start, end, id)`` of both sides from the libraries; nothing if a side's bytes differ."""
    byte_level, pieces = libraries()
    alphabet, own = byte_pairs.byte_alphabet(), (" " + text).encode()
    sides = [
        [(k, bytes(alphabet[c] for c in byte_level.id_to_token(k))) for k in byte_level.encode(" " + text, add_special_tokens=False).ids],
        [(k, bytes([int(n[3:-1], 16)]) if pieces.is_byte(k) else n.replace("▁", " ").encode()) for k in pieces.encode(text) for n in [pieces.id_to_piece(k)]],
    ]
    if not text or any(b"".join(b for _, b in side) != own for side in sides):
        return [], []
    out = []
    for side in sides:
        at, found = 0, []
        for k, b in side:
            found.append((at, at + len(b), k))
            at += len(b)
        out.append(found)
    return out


def plain_alignment(texts):
    """The whole result per text, from all pairs of tokens of a text."""
    sides = [tokens(t or "") for t in texts]
    links = [[(a[2], b[2]) for a in x for b in y if a[0] < b[1] and b[0] < a[1]] for x, y in sides]
    docs = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    for (x, y), own in zip(sides, links):
        cuts = sorted({e for _, e, _ in x} & {e for _, e, _ in y})
        groups = [
            "|".join(",".join(str(k) for s, e, k in side if low <= s and e <= high) for side in (x, y)) for low, high in zip([0, *cuts], cuts)
        ]
        text = ";".join(groups)
        yield len(x), len(y), len(groups), len(own), text, sum(docs[p] == best[p[0]] for p in own), sum(docs[p] for p in own)


def made_up_texts():
    draw = random.Random(3)
    bits = ["the", " ", " ", "  ", "\n", "\t", "ing", "é", "日本", "<s>", "<|endoftext|>", "\xa0", "\x1c", "\r", "{", "42", "Ünder", "'s", "　", "\x00"]
    odd = [None, "", " ", "a ", " a", "x" * 50, "a▁b", "▁", "word  ", " \n b", "a\n  b"]
    return odd + ["".join(draw.choices(bits, k=draw.randint(1, 25))) for _ in range(300)]


def test_matches_all_pairs_of_tokens(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    want = dict(enumerate(plain_alignment(texts)))
    # With fewer frequent pairs, more go through the join.
    for frequent in (1, 20, alignment.FREQUENT):
        found = alignment.add_support(alignment.align_tokens(docs, A, B), B, frequent).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found} == want


def test_long_texts_in_stretches(monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH", 12)
    both = alignment.BothVocabularies(A, B)
    for text in made_up_texts():
        ((found,),) = alignment._rows(both, [text])
        (want,) = plain_alignment([text])
        assert (found["n_a"], found["n_b"], found["n_groups"], found["n_links"], found["groups"]) == want[:5]
        assert len(set(found["pairs"].tolist())) == len(found["pairs"]) and sum(found["times"]) == want[3]


def test_job_on_whole_table(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    short = {k for k, (_, t) in enumerate(rows) if len(t or "") < 1500}
    found = defaultdict(list)
    for r in jobs.token_alignment(spark, odd_dir).collect():
        found[r.doc_id].append((r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256))
    assert sum(map(len, found.values())) == len(rows)
    for k, want in zip(sorted(short), plain_alignment([rows[k][1] for k in sorted(short)])):
        digest = hashlib.sha256(want[4].encode()).hexdigest() if want[4] else ""
        assert (*want[:4], digest) in found[rows[k][0]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.add_support(alignment.align_tokens(docs, A, B), B).isEmpty()
