"""Fetching report rows from recorded answers of the reporting service.

A fetch asks every configured account for one data date on a run day, in up to
five attempts. It succeeds with the first attempt in which all accounts
complete; answers of other attempts are never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPLETED = "Job Completed"
MAX_ATTEMPTS = 5
FETCH = ["snapshot", "api_id", "dt"]


def fetch_outcomes(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per fetch, attempt and configured account: the outcome, and whether attempt and date succeeded.

    The configured accounts are the active ones. They are the job's settings,
    so their ids are put into the plan.
    """
    configured = [r.account_id for r in accounts.where(F.col("account_status") == 1).select("account_id").distinct().collect()]
    wanted = F.array(*map(F.lit, configured)).cast("array<bigint>")
    completed = F.when(F.col("status") == COMPLETED, F.col("account_id"))
    attempts = responses.where(F.col("attempt").between(1, MAX_ATTEMPTS)).groupBy(*FETCH, "attempt").agg(
        F.collect_set("account_id").alias("answered"), F.collect_set(completed).alias("completed")
    )
    judged = attempts.withColumn("attempt_succeeded", F.size(F.array_except(wanted, "completed")) == 0)
    judged = judged.withColumn("date_succeeded", F.max("attempt_succeeded").over(Window.partitionBy(*FETCH)))
    outcome = (
        F.when(F.array_contains("completed", F.col("account_id")), "completed")
        .when(F.array_contains("answered", F.col("account_id")), "failed")
        .otherwise("missing")
    )
    rows = judged.withColumn("account_id", F.explode(wanted))
    return rows.select(*FETCH, "attempt", "account_id", outcome.alias("outcome"), "attempt_succeeded", "date_succeeded")


def fetched_objects(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Report objects as JSON text in ``line``, with the fetch they belong to; failed dates have none."""
    used = outcomes.where("attempt_succeeded").groupBy(*FETCH).agg(F.min("attempt").alias("attempt"))
    asked = outcomes.select(*FETCH, "attempt", "account_id").join(used, [*FETCH, "attempt"])
    answers = responses.dropDuplicates([*FETCH, "attempt", "account_id"]).join(asked, [*FETCH, "attempt", "account_id"], "left_semi")
    # A line break is white space in JSON text.
    return answers.select(*FETCH, F.explode("body").alias("line")).withColumn("line", F.translate("line", "\r\n", "  "))


def ledger_after_run(api_calls: DataFrame, staged: DataFrame, run_date: str) -> DataFrame:
    """Every ledger row as a run leaves it, and whether the run started its download and its upload.

    ``staged`` has the (``api_id``, ``dt``) whose data is there at the end of
    the run. Of several rows for a connector and date, the last one created is
    worked on.
    """
    same_date = Window.partitionBy("api_id", "dt")
    today = F.to_date("created_at") == F.lit(run_date).cast("date")
    ready = staged.select("api_id", "dt").distinct().withColumn("staged", F.lit(True))

    def started(pending):  # type: ignore[no-untyped-def]
        return F.coalesce(pending & (F.col("call_id") == F.max(F.when(pending, F.col("call_id"))).over(same_date)), F.lit(False))

    def done(start: str, flag: str):  # type: ignore[no-untyped-def]
        return F.when(F.col(start) & F.col("staged"), 1).otherwise(F.col(flag)).cast("int")

    rows = api_calls.join(ready, ["api_id", "dt"], "left")
    rows = rows.withColumn("download_started", started((F.col("downloaded") == 0) & (today | (F.col("required") == 1))))
    rows = rows.withColumn("downloaded", done("download_started", "downloaded"))
    rows = rows.withColumn("upload_started", started((F.col("downloaded") == 1) & (F.col("uploaded") == 0) & today))
    rows = rows.withColumn("uploaded", done("upload_started", "uploaded"))
    return rows.select("call_id", "api_id", "dt", "download_started", "downloaded", "upload_started", "uploaded")
