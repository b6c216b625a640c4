"""Fetching reports with retries, from a made-up service."""

from __future__ import annotations

from adtide.sources.report_service import FetchError, Patience, PendingDate, fetch_date, read_reports

AT_ONCE = Patience(pauses=(0, 0, 0, 0), poll=0.01, deadline=0.05)


def request(api_id: int, account: int, dt: str, attempt: int) -> list[str] | None:
    """Account 2 answers the first day from the third attempt on, and never the third day; it is never done with the fourth."""
    if account == 2 and (dt == "day3" or (dt == "day1" and attempt < 3)):
        raise FetchError("gave up")
    if account == 2 and dt == "day4":
        return None
    return [] if dt == "day2" and account == 1 else [f"{api_id} {account} {dt} {attempt}"]


def test_a_date_gives_all_accounts_of_one_attempt_or_nothing(spark):
    pending = spark.createDataFrame([(7, f"day{n}") for n in (1, 2, 3, 4, 1)], "api_id long, dt string")
    rows = sorted(map(tuple, read_reports(spark, pending, [1, 2], request, AT_ONCE).collect()))
    assert rows == [(7, "day1", 1, 3, "7 1 day1 3"), (7, "day1", 2, 3, "7 2 day1 3"), (7, "day2", 2, 1, "7 2 day2 1")]


def test_no_pending_dates(spark):
    assert read_reports(spark, spark.createDataFrame([], "api_id long, dt string"), [1], request).count() == 0


def test_a_date_is_tried_five_times():
    tried = []

    def failing(api_id: int, account: int, dt: str, attempt: int) -> list[str]:
        tried.append((account, attempt))
        raise FetchError("gave up")

    assert list(fetch_date(failing, PendingDate(1, "day"), [5, 6], AT_ONCE)) == []
    assert tried == [(5, attempt) for attempt in range(1, 6)]
