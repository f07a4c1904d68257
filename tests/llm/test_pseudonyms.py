"""Pseudonyms of long values and local numbers, and of a whole table. Values in texts are made up for the test."""

import random
import re
import string
import time

import pytest

from klinika.llm import jobs, pseudonyms

KEY = "a key made up for the test"


def test_no_part_of_a_long_token_stays():
    change, draw = pseudonyms.Pseudonyms(KEY), random.Random(1)
    for length in (30, 170, 171, 400, 1_000, 300_000):
        token = "".join(draw.choices(string.ascii_letters + string.digits, k=length))
        other = token[:-1] + ("1" if token[-1] == "0" else "0" if token[-1].isdigit() else "z" if token[-1] == "y" else "y" if token[-1].islower() else "Q" if token[-1] == "P" else "P")
        new, n = change(f"token {token} end")
        assert n == 1 and len(new) == length + 10 and new == change(f"token {token} end")[0]
        same = sum(a == b for a, b in zip(new[6:-4], token, strict=True))
        assert same < 8 + length * 0.12
        # A change at the end of a value changes all of its pseudonym.
        changed = change(f"token {other} end")[0]
        assert sum(a == b for a, b in zip(new[6:-4], changed[6:-4], strict=True)) < 8 + length * 0.12


def test_signs_of_long_values_are_permuted():
    change = pseudonyms.Permuter(KEY)
    found = {tuple(change.signs([a, b, c], [4, 5, 6], "test")) for a in range(4) for b in range(5) for c in range(6)}
    assert len(found) == 120 and all(a < 4 and b < 5 and c < 6 for a, b, c in found)


@pytest.mark.parametrize(("run", "seconds"), [("%20", 1), ("a.", 1), ("a-", 1), ("1.", 2), ("0 1 ", 20), ("AB12 ", 40), ("+1 (2)", 20)])
def test_long_runs_take_little_time(run, seconds):
    begun = time.process_time()
    pseudonyms.Pseudonyms(KEY)(run * (1_000_000 // len(run)) + "@")
    assert time.process_time() - begun < seconds


def test_local_numbers_are_linked_to_international_ones():
    change = pseudonyms.Pseudonyms(KEY)
    for local, abroad, code in (("0812 3456 7890", "+62 812-3456-7890", "62"), ("081234567890", "+6281234567890", "62"), ("(212) 555-1234", "+12125551234", "1")):
        new = [re.sub(r"\D", "", change(f"call {t} now")[0]) for t in (local, abroad)]
        assert new[0].removeprefix("0") == new[1].removeprefix(code) != re.sub(r"\D", "", local).removeprefix("0")


def test_dates_of_other_centuries():
    change = pseudonyms.Pseudonyms(KEY)
    for day, first, last in (("1850-02-03", 1000, 1899), ("2150-02-03", 2100, 2999), ("1999-12-31", 1900, 2099)):
        new, n = change(day)
        assert n == 1 and new != day and first <= int(new[:4]) <= last


def test_a_key_is_needed(spark, odd_dir):
    docs = spark.createDataFrame([(1, "a@b.example.org")], "doc_id long, text string")
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(docs, "")
    spark.conf.unset("spark.klinika.pseudonymKey")
    drawn = jobs.pseudonym_key(spark)
    assert len(drawn) == 64 and drawn == jobs.pseudonym_key(spark)


def test_whole_table_against_a_plain_search(spark, odd_dir):
    """Addresses that a plain search finds are replaced alike everywhere, and text without digits or @ stays."""
    plain = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w")
    old = sorted(tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").where("text IS NOT NULL").collect())
    found = jobs.pseudonymise_documents(spark, odd_dir).collect()
    assert all(r.n_replaced == 0 for r in found if r.text is None)
    texts = sorted((r.doc_id, r.text) for r in found if r.text is not None)
    assert [i for i, _ in texts] == [i for i, _ in old]
    new_of, seen = {}, 0
    for (i, before), (_, after) in zip(old, texts, strict=True):
        if old.count((i, before)) > 1 or sum(k == i for k, _ in old) > 1:
            continue
        assert len(before) == len(after) or re.search(r"\d", before)
        if not re.search(r"[\d@]", before):
            assert before == after
        addresses = plain.findall(before), plain.findall(after)
        for a, b in zip(*addresses, strict=True):
            seen += 1
            assert a != b and new_of.setdefault(a, b) == b
    assert seen and len(set(new_of.values())) == len(new_of)
