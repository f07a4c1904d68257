"""Every query with a plain-SQL statement gives the same rows as DuckDB running it."""

import pytest

from klinika import jobs
from klinika.plans.sql import available, load
from tests.helpers import bag, duck

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    rel = duck(odd_dir).sql(load(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert bag(df.collect()) == bag(rel.fetchall())
