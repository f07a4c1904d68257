import datetime as dt

import pytest
from pyspark.sql import functions as F

from klinika.functions.keys import dated_id, email_from_name, sequence_id
from klinika.functions.masking import mask_email, mask_phone

# Contact values below are made up for the test.
PHONES = [
    ("080000000098", "+62**********98"),
    ("+1 555 0100", "+62**********00"),
    ("0812 ", "+62**********2 "),
    ("7", "+62**********7"),
    ("", "+62**********"),
    (None, None),
    ("08123456789é", "+62**********9é"),
]
EMAILS = [
    ("sample@example.com", "sam*********@example.com"),
    ("ab@example.com", "ab@*********@example.com"),
    ("a@example.com", "a@e*********@example.com"),
    ("abcd@x@y", "abc*********@x"),
    ("abcd@", "abc*********@"),
    ("no-at-sign", None),
    ("", None),
    (None, None),
    ("Ägnes Ölund@Mail.ID", "Ägn*********@Mail.ID"),
]


@pytest.mark.parametrize("value,expected", PHONES)
def test_mask_phone(spark, value, expected):
    df = spark.createDataFrame([(value,)], "p string")
    assert df.select(mask_phone("p")).first()[0] == expected


@pytest.mark.parametrize("value,expected", EMAILS)
def test_mask_email(spark, value, expected):
    df = spark.createDataFrame([(value,)], "e string")
    assert df.select(mask_email("e")).first()[0] == expected


def test_sequence_and_dated_ids(spark):
    df = spark.createDataFrame([(7,), (999,), (1200,), (None,)], "k long")
    assert [r[0] for r in df.select(sequence_id(F.col("k"))).collect()] == ["P007", "P999", "P1200", None]
    days = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 29), 1200)], "d date, k long")
    assert [r[0] for r in days.select(dated_id(F.col("d"), F.col("k"))).collect()] == [
        "REG20240101001",
        "REG202402291200",
    ]


def test_email_from_name(spark):
    df = spark.createDataFrame([("Sample Name",), ("Dr. A  B, S.T.",)], "n string")
    assert [r[0] for r in df.select(email_from_name(F.col("n"))).collect()] == [
        "sample.name@email.com",
        "dr..a..b,.s.t.@email.com",
    ]
