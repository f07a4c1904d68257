"""Parts of the corpus operators on small made-up values."""

import gzip
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from klinika.llm import jobs, language, mixing, near_texts, near_vectors, page_text, pseudonyms, quality, token_counts, warc
from klinika.session import scratch_folder
from tests.llm import plain


def test_word_probability_is_the_sum_over_segmentations():
    pieces = {"▁": 1, "a": 2, "b": 3, "ab": 4, "▁a": 5, "ba": 6, "aba": 7}
    odds = np.vstack([[0, 0], np.random.default_rng(1).random((7, 2))])
    model = language.LanguageModel(["x", "y"], pieces, odds, 0.0, frozenset(p[:k] for p in pieces for k in range(1, len(p))))
    words = ["abab", "a", "bba"]
    found = language.word_scores(model, words)
    for word, scores in zip(words, found, strict=True):
        full, total = language.START + word, np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(full) - 1):
            ends = [k + 1 for k, cut in enumerate(cuts) if cut] + [len(full)]
            parts = [full[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            if all(p in pieces for p in parts):
                total += np.prod([odds[pieces[p]] for p in parts], axis=0)
        assert scores == pytest.approx(np.log(total))


def test_counts_of_odd_texts_in_small_chunks(monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    path = jobs.vocabulary("byte_bpe_50k.json")
    library, count = Tokenizer.from_file(path), token_counts.TextCounter(path)
    draw = random.Random(5)
    bits = ["a", "the", " ", "  ", "\n", "'s", "'re", "<|endoftext|>", "é", "日本", "1", "--", "\xa0", "\x1c", "!", "ing"]
    texts = ["", "  ", "a" * 300, *("".join(draw.choices(bits, k=draw.randint(1, 30))) for _ in range(500))]
    assert [count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_counting_goes_on_with_the_words_of_earlier_tasks(monkeypatch):
    path = jobs.vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["Größe, größe... naïve×2 a_b_c", "don't, can't! x" + "y" * 200 + "!" * 200, "œuvre*** ǅ [link](a) «é»,"]
    token_counts.text_counter(path)(" " + " ".join(texts))
    monkeypatch.setattr(token_counts.CountTransducer, "_step", None)
    count = token_counts.text_counter(path)
    for text in [*(f" {t}" for t in texts), " größe*** œuvre, naïve×2"]:
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_archives_in_any_split(spark):
    """Payloads made up for the test: null, empty, repeated, and one that holds a gzip member's first bytes."""
    draw = random.Random(2)
    long = "".join(chr(draw.randint(32, 0x2FF)) for _ in range(30_000))
    rows = [(1, "http://a/ü b", "x" * 200), (2, None, "x" * 200), (None, "u", "x" * 200), (3, "u", None), (4, "u", ""), (5, "u", long), (5, "u", long)]
    rows += [(10 + k, "u", f"page {k} " * 30) for k in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = warc.write_warc(pages, scratch_folder(spark, "warc"))
    want = Counter((i, u, (h or "").encode()) for i, u, h in rows if i not in (2, None))
    for split in (100, 5_000, 1 << 20):
        found = warc.read_warc(archives, split=split).collect()
        assert Counter((r.page_id, r.url, bytes(r.payload)) for r in found if r.record_type == "response") == want
        assert {(r.page_id, r.refers_to, r.payload_bytes) for r in found if r.record_type == "revisit"} == {(2, 1, 200), (None, 1, 200)}
    data = open(archives.first().path.removeprefix("file:"), "rb").read()
    assert gzip.decompress(data).startswith(b"WARC/1.1")
    assert warc.read_warc(warc.write_warc(pages.limit(0), scratch_folder(spark, "warc"))).isEmpty()


def test_pseudonyms_keep_form_and_links():
    change = pseudonyms.Pseudonyms("a key made up for the test")
    text = "Card 4111 1111 1111 1111, mail a.b@mail.example.org, IBAN GB82 WEST 1234 5698 7654 32, on 29.02.2020, at 10.0.0.1"
    new, n = change(text)
    assert n == 5 and change(text) == (new, n)
    assert change(new)[1] == 5  # every pseudonym is valid in its own form
    assert "4111 1111 1111 1111" not in new and "a.b@mail" not in new and "29.02.2020" not in new
    assert change("Order 4111 1111 1111 1112, version 1.2.3, in 2020") == ("Order 4111 1111 1111 1112, version 1.2.3, in 2020", 0)
    permuted = pseudonyms.Permuter("k")
    assert sorted(permuted(v, 1000, "test") for v in range(1000)) == list(range(1000))


def test_values_next_to_other_digits():
    """Card and account numbers are well-known examples, not real ones."""
    change = pseudonyms.Pseudonyms("a key made up for the test")
    card, iban, phone = "4111 1111 1111 1111", "BE68 5390 0754 7034", "555 123 4567"
    for value in (card, iban, phone):
        new, n = change(value)
        assert n == 1 and new != value
        for before, after in (("", " 12/27"), ("", " 123"), ("", " 1234 12"), ("12 ", ""), ("no 7 ", " 99"), ("", " EUR")):
            if value == card or after in (" EUR", " 12/27"):
                assert change(before + value + after) == (before + new + after, 1)
    for month in range(1, 13):
        assert change(f"{card} {month:02}/27") == (f"{change(card)[0]} {month:02}/27", 1)


def test_dates_in_timestamps():
    change = pseudonyms.Pseudonyms("a key made up for the test")
    new = change("2021-03-04")[0]
    for time in ("T10:00", "T10:00:00Z", " 10:00", "T1000"):
        assert change(f"at 2021-03-04{time}") == (f"at {new}{time}", 1)
    assert change("version 2021-03-04Test") == ("version 2021-03-04Test", 0)


def test_main_text_of_a_page():
    page = (
        "<html><body><header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<main><article><header><h1>Title</h1></header><p>One &amp; two\n three.<p>More <b>bold</b> text, long enough to be dense."
        "<script>var x = '<p>';</script></article><section id=comments><p>A reader's comment that goes on for long.</p></section></main>"
        "<aside>Side</aside><form>Name</form><footer>End</footer></body></html>"
    )
    assert page_text.main_text(page) == "Title\n\nOne & two three.\n\nMore bold text, long enough to be dense."
    assert page_text.main_text(None) == page_text.main_text("<p></p>") == ""


@pytest.mark.parametrize("wrapper", ["div class='content-sidebar-wrap'", "div id=page class=no-comments", "form action=/"])
@pytest.mark.parametrize("inner", ["main", "article", "div"])
def test_article_inside_a_part_named_like_a_menu(wrapper, inner):
    text = "A paragraph of the article, long enough to be dense. " * 5
    comments = "<div id=comments><article class=comment><p>A reader's comment.</p></article></div>"
    page = f"<body><div class=menu>Menu</div><{wrapper}><{inner}><p>{text}</p><p>{text}</p></{inner}>{comments}<form>Search</form></{wrapper.split()[0]}></body>"
    assert page_text.main_text(page) == f"{text.strip()}\n\n{text.strip()}"


def test_long_comments_do_not_replace_the_article():
    page = f"<body><article><p>{'text ' * 200}</p></article><div id=comments>{'<p>' + 'comment ' * 200 + '</p>'}</div></body>"
    assert page_text.main_text(page) == ("text " * 200).strip()


def test_titles_and_sections_of_a_page_built_of_divs():
    title, long, short = "A title of some thirty letters", "l" * 600, "s" * 200
    sections = "".join(f"<div>{f'<p>{text}</p>' * 5}</div>" for text in (long, short))
    links = "<div><a href=/a>Another page</a> <a href=/b>One more page</a></div>"
    page = f"<body>{links}<div><h1><a href=/>{title}</a></h1>{links}{sections}</div></body>"
    assert page_text.main_text(page).split("\n\n") == [title, *[long] * 5, *[short] * 5]


def test_near_texts_with_odd_rows(spark):
    words = [f"w{k}" for k in range(60)]
    changed = [" ".join(words[:k] + ["other"] + words[k + 1 :]) for k in range(8, 50, 6)]
    rows = [(9, " ".join(words)), *enumerate(changed, 20), (3, None), (4, ""), (5, "Two Words"), (6, "two words"), (7, "two"), (20, changed[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS component_id", "2 AS node")
    found = near_texts.near_text_groups(docs)
    assert Counter(map(tuple, found.collect())) == plain.near_texts(rows)
    kept = near_texts.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 7, 9]


def test_group_of_copies_on_both_sides_of_the_threshold(spark):
    """Copies changed in few to many words: some are linked to the original, some to other copies only, some to none."""
    draw = random.Random(11)
    words = [f"w{k}" for k in range(150)]
    rows = []
    for k in range(150):
        changed = set(draw.sample(range(150), draw.randint(0, 9)))
        rows.append((k, " ".join(f"x{draw.randint(0, 20)}" if j in changed else w for j, w in enumerate(words))))
    found = near_texts.near_text_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == plain.near_texts(rows)


def test_odd_sketches_never_overstate_a_difference(spark):
    draw = random.Random(12)
    texts = [" ".join(f"w{draw.randint(0, 30)}" for _ in range(n)) for n in (0, 3, 40, 41, 900, 9000)] + [" ".join(f"w{k}" for k in range(40))]
    sketches = next(near_texts._odd_sketch(iter([pa.array(texts)]))).to_pylist()
    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    rows = spark.createDataFrame([(a, b, sketches[a], sketches[b]) for a, b in pairs], "a int, b int, x array<long>, y array<long>")
    for r in rows.select("a", "b", near_texts.least_difference(F.col("x"), F.col("y")).alias("least")).collect():
        assert 0 < r.least <= len(plain.shingles(texts[r.a]) ^ plain.shingles(texts[r.b]))


def test_near_vectors_with_odd_rows(spark):
    base = np.random.default_rng(3).standard_normal((6, 8))
    rows = [(k, [float(x) for x in base[k % 6] + 0.01 * k], k % 2) for k in range(30)]
    rows += [(40, None, 1), (41, [0.0] * 8, 1), (42, [math.nan] * 8, 1), (43, rows[1][1], None), (44, rows[1][1], 1), (45, [1.0], 1), (46, [None] * 8, 1), (47, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS node")
    found = near_vectors.near_vector_groups(vectors)
    exact = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    assert Counter(map(tuple, found.collect())) == plain.near_vectors(exact)
    assert near_vectors.near_vector_groups(vectors.limit(0)).isEmpty()


def test_tight_clusters_linked_to_each_other(spark, monkeypatch):
    """Every vector has more near ones in its own cluster than a list holds, and links to the whole other cluster of its label."""
    monkeypatch.setattr(near_vectors, "AUDITED", 0)
    draw = np.random.default_rng(4)
    sizes = {0: 24, 1: 400}
    rows = []
    for label, size in sizes.items():
        for k in range(size):
            centre = np.eye(64)[0] + (0.0872 if k % 2 else -0.0872) * np.eye(64)[1]
            rows.append((1000 * label + k, (centre + 0.002 * draw.standard_normal(64)).tolist(), label))
    found = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    want = Counter((i, sizes[label] - 1, 1000 * label, i == 1000 * label) for i, _, label in rows)
    assert Counter(map(tuple, found.collect())) == want


def test_cascade_gives_the_same_verdict_in_any_order(spark):
    docs = spark.createDataFrame([("a b c",), ("### ### ###",), (None,), ("A B C D",)], "text string")
    rules = quality.style_rules({name: measure("text") for name, measure in quality.MEASURES.items()})
    for order in (list(rules), list(reversed(rules))):
        found = quality.cascade(docs, rules, order).collect()
        assert [r.rejected_by is None for r in found] == [False, False, True, False]


def test_rejected_rows_skip_later_rules(spark):
    docs = spark.createDataFrame([(k % 10,) for k in range(500)], "n int")
    fails = F.when(F.col("n") < 9, F.raise_error(F.lit("computed for a rejected row")).cast("boolean")).otherwise(F.lit(False))
    found = quality.cascade(docs, {"costly": fails, "cheap": F.col("n") < 9}, ["cheap", "costly"])
    assert found.where("rejected_by = 'cheap'").count() == 450 and found.where("rejected_by IS NULL").count() == 50
    slow = F.aggregate(F.sequence(F.lit(1), F.lit(20_000)), F.col("n"), lambda total, k: (total + k) % 1_000) >= 0
    assert quality.measured_order(docs, {"slow": slow, "never": F.col("n") < 0, "quick": F.col("n") < 9})[0] == "quick"


def test_rules_on_the_form_of_texts(spark):
    """Texts made up for the test, each with one fault."""
    words = "some ordinary words stand here"
    texts = {
        "letterless": "12 345 6,7 8.9 -- 10 eleven 12:30 13 14 15 16",
        "list": "\n".join(f"- {words} {k}" for k in range(5)),
        "broken_off": "\n".join([*(f"{words} {k} …" for k in range(2)), f"{words}...", words]),
        None: f"{words}...\n- {words}\n\n- 12 {words}\nand an end.",
    }
    docs = spark.createDataFrame([(name, text) for name, text in texts.items()], "want string, text string")
    own = {name: measure("text") for name, measure in quality.MEASURES.items()}
    rules = quality.style_rules(own)
    found = quality.cascade(docs, rules, [*rules]).collect()
    assert [r.rejected_by for r in found] == [r.want for r in found]


def test_schedule_decides_the_mix(spark):
    """After any number of slots, each source has had about its share, and a slot takes one block of one source."""
    rows = [(k, source, k % 7) for k, source in enumerate("a" * 600 + "b" * 250 + "c" * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, target int")
    mixed = mixing.mix(docs, F.col("target"), mixing.cycled_weights([3, 1, 2]), block=10).cache()
    taken = [r for r in mixed.collect() if r.words]
    sizes, blocks, target = Counter(), defaultdict(set), {r.source_key: r.target for r in taken}
    for r in taken:
        sizes[r.slot] += r.words
        blocks[r.slot].add((r.source_key, r.copy))
    assert max(sizes.values()) == 10 and all(len(b) == 1 for b in blocks.values())
    order = sorted(sizes)
    for n in range(40, len(order), 40):
        had = Counter()
        for slot in order[:n]:
            had[next(iter(blocks[slot]))[0]] += sizes[slot]
        for source, words in target.items():
            assert abs(had[source] - words * sum(had.values()) / sum(target.values())) < 120
    found = mixing.words_taken(mixed)
    assert found.columns == ["doc_id", "source", "size", "source_size", "target", "taken", "slot"]
    totals = {r.source: r for r in found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert all(0 <= r.target - r.taken < 1 for r in totals.values())


def test_whole_documents_in_a_mix(spark):
    rows = [(k, source, size) for k, (source, size) in enumerate([("a", 35), ("a", 0), ("a", 3), (None, 0), ("b", 10), ("b", 0), ("b", 10), ("b", 1)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int")
    mixed = mixing.mix(docs, F.col("n"), mixing.cycled_weights([3, 1]), least=1.0, block=10, cut=False).collect()
    assert {r.row.doc_id for r in mixed} == set(range(8))
    assert all(r.slot is not None and r.words == r.size for r in mixed)
    assert max(Counter(r.row.doc_id for r in mixed).values()) <= 2


@pytest.mark.parametrize("name", ["related-work", "side-effects", "social-history", "search-algorithms", "alert-levels", "share-price"])
def test_names_that_describe_contents(name):
    text = "A paragraph of the article, long enough to be dense. " * 5
    part = f"<section class='{name}'><h2>A section</h2><p>{text}</p></section>"
    page = f"<body><article><h1>Title</h1><p>{text}</p>{part}<div class='ad-box'>Buy this now</div></article></body>"
    assert page_text.main_text(page) == "\n\n".join(["Title", text.strip(), "A section", text.strip()])
    menu = f"<div class='{name}'><a href=/a>One thing</a> <a href=/b>Another thing</a></div>"
    assert page_text.main_text(page.replace(part, menu)) == "\n\n".join(["Title", text.strip()])


def test_labels_in_tables_and_deep_pages():
    text = "A paragraph of the article, long enough to be dense. " * 5
    page = f"<article><p>{text}</p><table><tr><td><label>Weight</label></td><td>3 kg</td></tr></table></article>"
    assert page_text.main_text(page) == f"{text.strip()}\n\nWeight\n\n3 kg"
    assert page_text.main_text("<div>" * 20_000 + f"<p>{text}") == text.strip()


def test_letters_and_their_marks():
    assert language.letters("² ½ Ⅷ 12 _") == []
    assert language.letters("हिन्दी में Straße") == ["हिन्दी", "में", "straße"]
