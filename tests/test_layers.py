"""Views served from stored layers equal the views computed from raw posts."""

from __future__ import annotations

import os

from mention_analytics.plans import layers, queries as q

from .oracle import diff

JOBS = {"raw_sentiment_processed": "processed_sentiment", "staging_social_posts": "stage_posts",
        "staging_brands": "load_brands", "staging_platforms": "load_platforms",
        "pipeline_execution_log": "execution_log",
        **{name: name for name in layers.LAYERS[5:]}}


def test_views_from_layers_match(spark, sf001, scratch):
    held = {r.table_name: r for r in layers.build_layers(spark, sf001, scratch).collect()}
    assert set(held) == set(layers.LAYERS)
    for name, job in JOBS.items():
        rows = getattr(q, job)(spark, sf001)
        assert held[name].row_count == rows.count() > 0, name
    assert os.path.isdir(f"{scratch}/daily_brand_sentiment")
    served = layers.views_from_layers(spark, sf001, scratch)
    for name, df in served.items():
        direct = getattr(q, name)(spark, sf001)
        only_a, only_b = diff(df.select(*direct.columns).collect(), [tuple(r) for r in direct.collect()])
        assert not only_a and not only_b, name


def test_building_again_replaces_other_content(spark, sf001, odd, scratch):
    first = sorted(map(tuple, layers.build_layers(spark, odd, scratch).collect()))
    layers.build_layers(spark, sf001, scratch)
    assert sorted(map(tuple, layers.build_layers(spark, odd, scratch).collect())) == first
