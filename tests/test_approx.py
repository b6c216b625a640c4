"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from adtide.plans import report_jobs

from .compare import duck_rows

EXACT_USERS = """
WITH ev AS (
    SELECT event_id, any_value(user_id) AS user_id, any_value(ad_id) AS ad_id,
           lower(trim(any_value(event_type))) AS event_type, strftime(any_value(ts), '%Y-%m-%d') AS dt
    FROM ad_events GROUP BY event_id
),
cat AS (
    SELECT ad_id, account_id, campaign_id FROM ad_catalog
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
)
SELECT ev.dt, cat.account_id, cat.campaign_id, ev.user_id
FROM ev JOIN cat ON ev.ad_id = cat.ad_id WHERE ev.event_type = 'impression'
"""


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_daily_reach_estimate_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    _, rows = duck_rows(root, EXACT_USERS)
    exact: dict[tuple, set] = {}
    imps: dict[tuple, int] = {}
    for day, account, _, user in rows:
        exact.setdefault((day, account), set())
        imps[(day, account)] = imps.get((day, account), 0) + 1
        if user is not None:
            exact[(day, account)].add(user)
    got = {(r.dt, r.account_id): r for r in report_jobs.approx_daily_reach(spark, root).collect()}
    assert got.keys() == exact.keys()
    for key, users in exact.items():
        assert got[key].impressions == imps[key]
        n = len(users)
        est = got[key].reach_estimate
        if n == 0:
            assert est == 0
        else:
            assert abs(est - n) <= 0.05 * n, (key, est, n)


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_frequency_quantiles_within_one_percent_of_rank(spark, request, which):
    root = request.getfixturevalue(which)
    _, rows = duck_rows(root, EXACT_USERS)
    per_user: dict[tuple, int] = {}
    for _, _, campaign, user in rows:
        if user is not None:
            per_user[(campaign, user)] = per_user.get((campaign, user), 0) + 1
    by_campaign: dict[int, list[int]] = {}
    for (campaign, _), n in per_user.items():
        by_campaign.setdefault(campaign, []).append(n)
    got = {r.campaign_id: r for r in report_jobs.approx_frequency_quantiles(spark, root).collect()}
    assert got.keys() == by_campaign.keys()
    for campaign, values in by_campaign.items():
        values.sort()
        users = len(values)
        assert got[campaign].users == users
        for q, reported in ((0.5, got[campaign].p50), (0.9, got[campaign].p90)):
            target = math.ceil(q * users)
            ranks = [i + 1 for i, v in enumerate(values) if v == reported]
            assert ranks, (campaign, q, reported)
            slack = 0.01 * users
            assert min(abs(r - target) for r in ranks) <= max(slack, 0), (campaign, q, reported, target)


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_period_reach_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    _, rows = duck_rows(root, """
        WITH ev AS (
            SELECT event_id, any_value(user_id) AS user_id, any_value(ad_id) AS ad_id,
                   lower(trim(any_value(event_type))) AS event_type, any_value(ts) AS ts
            FROM ad_events GROUP BY event_id
        ),
        cat AS (SELECT * FROM ad_catalog QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1),
        seen AS (
            SELECT user_id, adset_id, campaign_id, account_id, ad_id, period, date_trunc(period, ts)::DATE AS period_start
            FROM ev JOIN cat USING (ad_id), (VALUES ('week'), ('month')) p(period) WHERE event_type = 'impression'
        )
        SELECT level, entity_id, period, period_start, count(*), count(DISTINCT user_id) FROM (
            SELECT *, unnest(['ad', 'adset', 'campaign', 'account']) AS level, unnest([ad_id, adset_id, campaign_id, account_id]) AS entity_id FROM seen
        ) GROUP BY ALL
    """)
    exact = {tuple(row[:4]): row[4:] for row in rows}
    found = {tuple(row)[:4]: tuple(row)[4:] for row in report_jobs.period_reach(spark, root).collect()}
    assert found.keys() == exact.keys()
    for key, (impressions, persons) in exact.items():
        assert found[key][0] == impressions
        assert found[key][1] == pytest.approx(persons, rel=0.05)
