"""Every query with a DuckDB statement returns what the statement returns."""

import pytest

from cyclewise.plans import oracles
import compare

# Queries whose plans rebuild model windows are compared on the smallest
# tables only; the others also on the dirty tables.
WINDOW_QUERIES = {
    "sliding_sequences", "next_step_sequences", "prepare_training_sequences", "prepare_test_sequences",
    "latest_window", "assemble_features", "ordered_split",
}


def _queries():
    from cyclewise.plans import curation, fleet, readings, requests, sequences, streams, text

    table = {}
    for mod in (curation, fleet, readings, requests, sequences, streams, text):
        for name in oracles.statements():
            if hasattr(mod, name) and getattr(getattr(mod, name), "__module__", "") == mod.__name__:
                table[name] = getattr(mod, name)
    return table


JOBS = _queries()


def _check(spark, folder, name):
    got = JOBS[name](spark, folder).toPandas()
    want = compare.duck(folder).execute(oracles.statement(name)).fetchdf()
    msg = compare.compare(got, want)
    assert msg is None, f"{name}: {msg}"


def test_every_statement_has_a_job():
    assert set(oracles.statements()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(oracles.statements()))
def test_small_tables(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", sorted(set(oracles.statements()) - WINDOW_QUERIES))
def test_dirty_tables(spark, odd, name):
    _check(spark, odd, name)
