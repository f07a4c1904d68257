from collections import Counter

import pytest
from klinika.sources import json_files
from klinika.sources.tables import read_table
from tests import plain_ingest


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
@pytest.mark.parametrize("kind", ["pendaftaran", "pasien"])
def test_ingest_matches_plain_python(spark, request, which, kind):
    d = request.getfixturevalue(which)
    files = read_table(spark, d, f"berkas_{kind}")
    accepted, quarantine = json_files.ingest(files, kind)
    expected, audit = plain_ingest.ingest_rows([tuple(r) for r in files.collect()], kind)
    assert Counter(map(tuple, accepted.collect())) == Counter(expected)
    assert Counter(map(tuple, json_files.audit(files, kind).collect())) == Counter(audit)
    rejected = sum(a[7] for a in audit) + sum(1 for a in audit if a[4])
    assert quarantine.count() == rejected
