"""Licence templates on texts made up for the test, and phrases against a plain search."""

import re

import pytest

from klinika.llm import jobs, licenses
from klinika.llm.license_texts import TEXTS

MIT = dict(TEXTS)["mit"]


def filled(template, **parts):
    """A template's text with all optional parts, and replaceable ones as originally worded unless given."""
    text = re.sub(r"<<(begin|end)Optional>>", "", template.replace("<<beginOptional>>www<<endOptional>>", ""))
    return re.sub(r'<<var;name="(.*?)";original="(.*?)";.*?>>', lambda m: parts.get(m[1], m[2]), text, flags=re.S)


def accepted(template, text):
    words = licenses.words_of(text)
    return licenses.WordAutomaton(template).end(words, 0) == len(words)


def test_optional_and_replaceable_parts():
    template = 'keep <<beginOptional>>all <<beginOptional>>of<<endOptional>> <<endOptional>>this <<var;name="a";original="";match="|one|the other">> text by <<var;name="b";original="";match=".+">> unchanged'
    for fine in ("Keep this text by me unchanged", "keep all, of this THE OTHER text by a b c unchanged.", "keep all this one text by unchanged unchanged"):
        assert accepted(template, fine)
    for wrong in (
        "keep of this text by me unchanged",
        "keep this other text by me unchanged",
        "keep this text by unchanged",
        "keep this text by me",
        "keep this text by " + "x " * (licenses.REPLACED + 1) + "unchanged",
    ):
        assert not accepted(template, wrong)


@pytest.mark.parametrize("template", ["", "<<beginOptional>>a<<endOptional>>", '<<var;name="a";match=".+">> a', '<<var;match="[ab]">> a', "a <<other>>"])
def test_templates_that_cannot_be_used(template):
    with pytest.raises(ValueError):
        licenses.WordAutomaton(template)


def test_whole_texts_match_only_with_their_wording(spark):
    own = filled(MIT, copyright="(c) 2020 A made-up Company", holders="THE MADE-UP COMPANY")
    rows = [
        (1, "intro words " + own.upper().replace("\n", "\n * ") + " tail", "own"),
        (2, own.replace("free of charge", "for a small charge"), "own"),
        (3, None, "own"),
        (4, "", "own"),
        (5, "This work is licensed under the GNU General Public License, version 3. SPDX-License-Identifier: MIT", "own"),
        (6, "under license version permission " * 20_000, "own"),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words string"))
    by_id = {r.doc_id: r for r in found.collect()}
    whole = [m for m in by_id[1].licenses if m.label == "mit"]
    assert [(m.kind, m.start, m.end) for m in whole if m.start == 2] == [("text", 2, by_id[1].n_words - 1)]
    assert by_id[1].license_words == by_id[1].n_words - 3
    assert [m for m in by_id[2].licenses if m.kind == "text"] == []
    assert [(by_id[k].n_words, by_id[k].licenses) for k in (3, 4)] == [(0, []), (0, [])]
    assert [m.label for m in by_id[5].licenses] == ["gpl-3", "mit"]
    assert by_id[6].licenses == [] and by_id[6].n_words == 80_000
    assert licenses.find_licenses(found.limit(0)).isEmpty()


def test_every_template_accepts_its_own_text():
    for template in licenses.LIBRARY:
        assert accepted(template.wording, filled(template.wording)), template


def test_phrases_against_plain_search(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, t.label) for t in jobs.LICENSE_PHRASES for k in range(len(words)) if words[k : k + len(t.wording.split())] == t.wording.split()]
        starts = [k for k, _ in places]
        want.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    found = jobs.document_licenses(spark, odd_dir).collect()
    assert sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == sorted(want)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)
