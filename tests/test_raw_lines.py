"""Raw lines read alike by the scan, the quarantine, the audit and the registered table; made-up lines cover the odd cases."""

from __future__ import annotations

import gzip
import os

import pytest

from adtide.operators.analytics import late_arrival_profile

CURRENT, LEGACY = "snapshot=2026-03-24/dt=2026-03-21", "snapshot_date=2026-03-24/date=2026-03-21"
# Deliberately damaged and odd report lines, made up for the test.
LINES = [
    (CURRENT, '{"ad_id":"1","spend":"3.5"}', None),
    (CURRENT, '{"ad_id":"2","spend":2} \t\r', None),
    (CURRENT, '{"ad_id":"3","spend":1} {"spend":2}', "malformed"),
    (CURRENT, '{"ad_id":"4","spe', "malformed"),
    (CURRENT, "", None),
    (LEGACY, '{"ad_id":"5","spend":"n/a"}', "bad_value"),
    (LEGACY, '{"ad_id":"6","ad_id":"6","spend":7}', None),
    (LEGACY, '{"unique_inline_link_clicks_ctr":"1","unique_inline_link_click_ctr":2}', None),
    (LEGACY, '[{"spend":1}]', "malformed"),
    (LEGACY, '{"spend":1}]}', "malformed"),
    (LEGACY, '{"ad_id":"1"},{"ad_id":"2"}]', "malformed"),
    (LEGACY, '{"ad_id":"1"},', "malformed"),
    (LEGACY, '{"ad_id":"1"}]', "malformed"),
    (LEGACY, '[{"ad_id":"1"},{"ad_id":"2"}', "malformed"),
]
READABLE = [("1", 3.5), ("2", 2.0), ("5", None), ("6", 7.0), (None, None)]


@pytest.fixture
def lines(spark):
    rows = [(f"{folder}/a.json.gz", n, line) for n, (folder, line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_delays_do_not_depend_on_the_time_zone(spark):
    # Clocks in New York went forward on 8 March 2026 at 2:00.
    events = spark.sql("select 1L event_id, timestamp_ntz'2026-03-08 01:30:00' ts, timestamp_ntz'2026-03-08 03:30:00' received_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert late_arrival_profile(events).first().max_delay_seconds == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
