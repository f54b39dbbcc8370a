"""Dimension loads against a plain-Python merge of the same feeds."""

from __future__ import annotations

import datetime as dt

from mention_analytics.operators import dimensions
from mention_analytics.sources.tables import read_table

NOW = dt.datetime(2025, 7, 1, 0, 0, 0)


def _expected(master, feed, name, fold):
    known = {fold(r[name].strip(" ")) for r in master}
    winners = {}
    for r in sorted(feed, key=lambda r: (r.received_at, r.feed_id)):
        n = r[name].strip(" ") if r[name] is not None else None
        if not n or fold(n) in known or fold(n) in winners:
            continue
        winners[fold(n)] = (r, n)
    return [w for w in winners.values()]


def test_load_brands(spark, sf001):
    master = read_table(spark, sf001, "brand_master")
    feed = read_table(spark, sf001, "brand_feed")
    out = dimensions.load_brands(master, feed, NOW)
    top = max(r.brand_id for r in master.collect())
    want = _expected(master.collect(), feed.collect(), "brand_name", str.upper)
    added = sorted((r for r in out.collect() if r.brand_id > top), key=lambda r: r.brand_id)
    assert [(r.brand_id, r.brand_name, r.is_active) for r in added] == [
        (top + i + 1, n, True if f.is_active is None else f.is_active) for i, (f, n) in enumerate(want)]
    assert all(r.created_at == NOW == r.updated_at for r in added)
    assert out.count() == master.count() + len(want)
    again = dimensions.load_brands(out, feed, NOW)
    assert again.count() == out.count()


def test_load_platforms(spark, sf001):
    master = read_table(spark, sf001, "platform_master")
    feed = read_table(spark, sf001, "platform_feed")
    out = dimensions.load_platforms(master, feed, NOW)
    top = max(r.platform_id for r in master.collect())
    want = _expected(master.collect(), feed.collect(), "platform_name", str.lower)
    added = sorted((r for r in out.collect() if r.platform_id > top), key=lambda r: r.platform_id)
    assert [(r.platform_name, r.platform_type) for r in added] == [(n, f.platform_type) for f, n in want]
    assert dimensions.load_platforms(out, feed, NOW).count() == out.count()
