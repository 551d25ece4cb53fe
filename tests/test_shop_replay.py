"""The replay of the log over all tables against one request at a time."""

import pytest

from atelier.operators.shop import KEYS
from atelier.plans import shop as jobs
from atelier.sources.tables import Shop

from tests.sequential_shop import SequentialShop


def dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def by_key(rows, keys):
    return {tuple(r[k] for k in keys): r for r in rows}


@pytest.fixture(scope="module")
def shop(spark, odd):
    return Shop(spark, odd)


@pytest.fixture(scope="module")
def replayed(shop):
    log = {r["seq"]: r for r in dicts(shop.raw_requests)}
    given = {name: dicts(df) for name, df in jobs.shop_tables(shop).items()}
    plain = SequentialShop(given, dicts(shop.promos))
    for seq in sorted(log):
        plain.apply(log[seq])
    return given, plain.tables(), plain.rejects, sorted(log)


def check(store, replayed):
    given, wanted, rejects, _ = replayed
    for name, keys in KEYS.items():
        found, want = by_key(dicts(store.read(name)), keys), by_key(wanted[name], keys)
        assert found.keys() == want.keys(), name
        wrong = [(found[k], want[k]) for k in want if found[k] != want[k]]
        assert not wrong, (name, len(wrong), wrong[0])


def test_one_run(shop, replayed, tmp_path):
    """Tables, counts and rejects of a single run."""
    given, wanted, rejects, _ = replayed
    counts = {r["table_name"]: r for r in jobs.refresh_shop(shop.spark, shop.root, str(tmp_path)).collect()}
    store = jobs.shop_store(shop, str(tmp_path))
    check(store, replayed)
    for name, keys in KEYS.items():
        before, after = by_key(given[name], keys), by_key(wanted[name], keys)
        changed = sum(before[k] != after[k] for k in before.keys() & after.keys())
        assert tuple(counts[name])[1:] == (len(after.keys() - before.keys()), changed, len(before.keys() - after.keys()), len(after)), name
    assert {r.seq for r in store.read_other(1, "rejects").collect()} == rejects


def test_restarts_resume_after_the_last_request(shop, replayed, tmp_path):
    """Two runs, each over half of the log, and a third that finds nothing."""
    seqs = replayed[-1]
    for upto in (seqs[len(seqs) // 2], None):
        jobs.apply_next_batch(shop, jobs.shop_store(shop, str(tmp_path)), upto)
    store = jobs.shop_store(shop, str(tmp_path))
    assert jobs.apply_next_batch(shop, store) is None
    check(store, replayed)
    store.compact()
    check(store, replayed)
