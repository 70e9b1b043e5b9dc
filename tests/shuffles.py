"""Helpers to simulate large inputs with small data and inspect shuffles in the Spark event log."""

import json
import re
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from eventmart.runtime import configured
from eventmart.sources.event_log import recording
from tests.rows import day, make_delivery, micros_at, param, write_feeds

SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
# Number of events per task at this advisory partition size.
TASK_ROWS = 256


@dataclass
class ShuffleLog:
    """Physical plans per SQL execution and shuffle records read per output-writing task."""

    plans: list[str] = field(default_factory=list)
    rows_fetched: list[int] = field(default_factory=list)

    def plans_with(self, *substrings: str) -> list[str]:
        return [
            plan
            for plan in self.plans
            if all(substring in plan for substring in substrings)
        ]

    def assert_loads_shuffle_once(self) -> None:
        markers = (
            "InsertIntoHadoopFsRelationCommand",
            "WindowGroupLimit",
            "exported_at",
        )
        assert self.plans_with(*markers), "nothing was loaded"
        assert not self.plans_with(
            *markers, "REBALANCE"
        ), "winners were shuffled again to be written"

    def assert_texts_travel_packed(self) -> None:
        exchanges = re.findall(r"\) Exchange\nInput .*_task#.*", "\n".join(self.plans))
        assert exchanges, "no events were shuffled"
        assert not re.search(
            "user_pseudo_id|page_location|event_params", "".join(exchanges)
        )


def write_large_dataset(spark: SparkSession, output_dir: Path, jobs_from: str) -> str:
    """Write a job history and a few days of overlapping feeds, just enough to count as large."""
    # The control characters in these URLs are synthetic test data.
    pages = ["/", "", None, "/a\x1fb", "\x1e", '/"é"']
    events = [
        make_delivery(
            offset,
            f"visitor {i % 20}",
            event_name="page_view" if i % 7 else "purchase",
            event_timestamp=micros_at(day(offset)) + i,
            event_params=[
                param("ga_session_id", number=1),
                param("page_location", page),
            ],
        )
        for offset in (-40, -5, -3, 0)
        for i, page in enumerate(pages * 30)
    ]
    feeds = write_feeds(spark, output_dir, events[::2], events[::3])
    shutil.copy(Path(jobs_from, "warehouse_jobs.parquet"), output_dir)
    return feeds.root


@contextmanager
def large_inputs(spark: SparkSession, scratch: Path) -> Iterator[ShuffleLog]:
    """Shrink partitions so test tables need many tasks. The yielded log is populated on exit."""
    log = ShuffleLog()
    with configured(spark, SMALL_TASKS), recording(spark, str(scratch / "log")):
        yield log
    (log_path,) = scratch.glob("log/*/events_*")
    with log_path.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"].endswith("SQLExecutionStart"):
                log.plans.append(event["physicalPlanDescription"])
            elif (task := event.get("Task Metrics")) and task["Output Metrics"][
                "Records Written"
            ]:
                log.rows_fetched.append(
                    task["Shuffle Read Metrics"]["Total Records Read"]
                )
