"""Date-partitioned tables with range reads, latest-date lookup and date-window overwrites."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from eventmart.periods import DateWindow
from eventmart.tables import files
from eventmart.tables.partitioned import TASK, PartitionedTable


class UnfinishedLoad(RuntimeError):
    """Raised when an incomplete load could expose a mix of old and new partitions."""


class DateTable(PartitionedTable):
    """A table with one partition per date."""

    def dates_in(self, window: DateWindow) -> list[str]:
        return [
            name for name in self.partitions() if date.fromisoformat(name) in window
        ]

    def newest_date(self, until: date | None = None) -> date | None:
        """Return the latest non-empty partition's date, using only directory listings."""
        newest_first = reversed(self.dates_in(DateWindow(end=until)))
        return next(map(date.fromisoformat, filter(self.has_rows, newest_first)), None)

    def read(self, start: date, end: date | None = None) -> DataFrame:
        """Read from ``start`` to ``end``, inclusive. Use :meth:`read_all` for a full scan."""
        if start is None:
            raise ValueError(
                f"reading {self.path} needs a start date; read_all() scans history"
            )
        return self.read_partitions(self.dates_in(DateWindow(start, end)))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, raising if any is in a partially overwritten window."""
        if (start := self._half_swapped_from()) and any(
            name >= start for name in partitions
        ):
            raise UnfinishedLoad(
                f"the dates of {self.path} from {start} on are half replaced"
            )
        return super().read_partitions(partitions)

    def replace_window(self, df: DataFrame, start: date | None) -> None:
        """Overwrite the partitions from ``start`` onward, or the whole table if it is ``None``.

        A row dated before ``start`` fails the write before anything is committed, since it would
        otherwise overwrite its entire partition. A full overwrite also replaces the schema.
        """
        window = DateWindow(start)
        range_error = raise_error(
            lit(f"a row is dated outside the window that starts on {start}")
        )
        valid_date = when(window.covers(self.partition_by), col(self.partition_by))
        df = df.withColumn(self.partition_by, valid_date.otherwise(range_error))
        if not self.exists():
            self.declare(df.schema)
        self.recover()
        start_partition = (start or date.min).isoformat()
        if not (incomplete_from := self._half_swapped_from()):
            self.notes.update(
                swap={
                    "from": start_partition,
                    "old_files": self._a_file_per_date(start_partition),
                }
            )
        elif incomplete_from < start_partition:
            raise UnfinishedLoad(
                f"{self.path} must be replaced from {incomplete_from} on"
            )
        else:
            self.notes.update(swap={"from": start_partition, "old_files": None})
        self.replace(df, self.dates_in(window), declare=start is not None)
        schema = df.drop(TASK).schema.toNullable() if start is None else self.schema()
        self.notes.update(swap=None, schema=schema.jsonValue())

    def unfinished_from(self) -> date | None:
        """The first date of a load that has not finished. Dates from there on may be partial."""
        start = self.notes.get("unfinished_from")
        return start and date.fromisoformat(start)

    def require_finished(self) -> None:
        """Raise if a load is running or was interrupted, to protect downstream jobs."""
        if start := self.unfinished_from():
            raise UnfinishedLoad(
                f"the load of {self.path} from {start} on has not finished"
            )

    @contextmanager
    def loading_from(self, start: date | None) -> Iterator[date | None]:
        """Mark the dates from ``start`` onward as incomplete until the block succeeds.

        Yields the effective start date, which precedes ``start`` if an incomplete load began at
        an earlier date.
        """
        effective_start = min(start or date.min, self.unfinished_from() or date.max)
        self.notes.update(unfinished_from=effective_start.isoformat())
        yield None if effective_start == date.min else effective_start
        self.notes.update(unfinished_from=None)

    def _half_swapped_from(self) -> str | None:
        """Return the start date of any incomplete overwrite that has already modified files."""
        swap = self.notes.get("swap")
        if swap and swap["old_files"] != self._a_file_per_date(swap["from"]):
            return swap["from"]
        return None

    def _a_file_per_date(self, start_partition: str) -> list[str]:
        """Return one data file path per partition from ``start_partition`` onward.

        File names are unique per write, so the list changes once any partition is overwritten.
        """
        directories = (
            self._folder(name)
            for name in self._partition_folders()
            if name >= start_partition
        )
        sample_files = (
            files.find_data_file(self.spark, directory) for directory in directories
        )
        return [path.removeprefix(self.path) for path in sample_files if path]
