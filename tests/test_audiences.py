"""Shared audiences against a plain loop, also where a person saw more campaigns than fit into one block."""

from __future__ import annotations

import random
from itertools import combinations

from adtide.operators import audiences


def test_people_with_many_campaigns(spark, monkeypatch):
    monkeypatch.setattr(audiences, "BLOCK", 4)
    rng = random.Random(5)
    seen = {user: set(rng.sample(range(30), rng.choice([1, 2, 4, 5, 25]))) for user in range(60)}
    events = spark.createDataFrame([(" Impression", user, ad) for user, ads in seen.items() for ad in ads], "event_type string, user_id long, ad_id long")
    columns = "ad_id long, campaign_id long, updated_at long, adset_id long, account_id long, ad_name string, adset_name string, campaign_name string, "
    catalog = spark.createDataFrame(
        [(ad, ad // 2, 1, *[None] * 8) for ad in range(30)], columns + "objective string, buying_type string, effective_status string"
    )
    reached = {campaign: {user for user, ads in seen.items() if ads & {2 * campaign, 2 * campaign + 1}} for campaign in range(15)}
    expected = {
        (a, b, len(reached[a]), len(reached[b]), len(reached[a] & reached[b])) for a, b in combinations(range(15), 2) if reached[a] & reached[b]
    }
    found = audiences.audience_overlap(events, catalog).collect()
    assert len(found) == len(expected) and {tuple(row)[:5] for row in found} == expected
