"""Reading reports from the remote reporting service as a Spark data source.

Pending dates are dealt to partitions, so Spark fetches dates side by side and
fetches them again if their executor is lost. A date asks every account in turn. It succeeds with the first attempt in which all accounts answer, and
only then gives rows. A date that fails gives none and stops no other.

The caller supplies the request itself, so the source works with any client
library, and with recorded answers.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: A request: connector, account, data date and attempt (from 1) give the report objects as JSON texts. It gives
#: None while the service is still at work, and raises FetchError if the service gives up.
Request = Callable[[int, int, str, int], "Sequence[str] | None"]
#: Tasks per core. More dates than that share tasks, as starting a task takes longer than many a short report.
TASKS_PER_CORE = 32
ROW = "api_id bigint, dt string, account_id bigint, attempt int, line string"


class FetchError(Exception):
    """The service gave up on a report."""


@dataclass(frozen=True)
class Patience:
    """How long to try: ``pauses`` in seconds between attempts, ``poll`` between looks at a running report, and its ``deadline``."""

    pauses: tuple[float, ...] = (2, 4, 8, 16)
    poll: float = 5
    deadline: float = 1800


@dataclass
class PendingDate:
    """One data date that a connector must fetch."""

    api_id: int
    dt: str


@dataclass
class PendingDates(InputPartition):
    """Dates that one task fetches one after the other."""

    dates: list[PendingDate]


def answer(request: Request, pending: PendingDate, account: int, attempt: int, patience: Patience) -> Sequence[str]:
    """Wait for one account's report. FetchError if it isn't there by the deadline."""
    until = time.monotonic() + patience.deadline
    while (found := request(pending.api_id, account, pending.dt, attempt)) is None:
        if time.monotonic() + patience.poll > until:
            raise FetchError(f"account {account}, {pending.dt}: no report in time")
        time.sleep(patience.poll)
    return found


def fetch_date(request: Request, pending: PendingDate, accounts: Sequence[int], patience: Patience) -> Iterator[tuple]:
    """All accounts' report objects of the first attempt that is complete; nothing if none is."""
    for attempt, pause in enumerate((0, *patience.pauses), 1):
        time.sleep(pause)
        try:
            found = [(account, answer(request, pending, account, attempt, patience)) for account in accounts]
        except FetchError:
            continue
        for account, lines in found:
            for line in lines:
                yield pending.api_id, pending.dt, account, attempt, line
        return


def read_reports(
    spark: SparkSession, pending: DataFrame, accounts: Sequence[int], request: Request, patience: Patience | None = None
) -> DataFrame:
    """The report objects of every ``pending`` date (``api_id``, ``dt``) that all ``accounts`` have a report for.

    The dates are the job's work list, one row per connector and day, so they are
    planned on the driver. Reading the result twice asks the service twice: write
    it first.
    """
    dates = [PendingDate(row.api_id, row.dt) for row in pending.select("api_id", "dt").distinct().orderBy("api_id", "dt").collect()]
    asked, patient = list(accounts), patience or Patience()
    share = -(-len(dates) // (TASKS_PER_CORE * spark.sparkContext.defaultParallelism)) or 1
    shares = [PendingDates(dates[at:at + share]) for at in range(0, len(dates), share)]

    class Reader(DataSourceReader):
        def partitions(self) -> Sequence[InputPartition]:
            return shares

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            return (row for pending in partition.dates for row in fetch_date(request, pending, asked, patient))

    class ReportService(DataSource):
        @classmethod
        def name(cls) -> str:
            return "report_service"

        def schema(self) -> str:
            return ROW

        def reader(self, schema: object) -> DataSourceReader:
            return Reader()

    if not dates:
        return spark.createDataFrame([], ROW)
    spark.dataSource.register(ReportService)
    return spark.read.format("report_service").load()
