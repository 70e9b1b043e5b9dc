"""Configuration for a scheduled run, loaded from a TOML file."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any, Self

from pyspark.sql import SparkSession

from eventmart.checks.thresholds import Thresholds
from eventmart.periods import BACKFILL_LOOKBACK_DAYS, LOOKBACK_DAYS, MODEL_LOOKBACK_DAYS
from eventmart.plans.two_tier import MODELS, SESSIONS_ONLY
from eventmart.sources.feeds import Feeds, FeedTables, ShardFolders

SOURCE_LAYOUTS = {"tables": FeedTables, "shards": ShardFolders}


@dataclass(frozen=True)
class Settings:
    """Source, target and date range settings for a run.

    The current time is captured once at construction, so all actions use the same date even if
    the run crosses midnight.
    """

    source: str
    target: str
    source_layout: str = "tables"
    source_overrides: dict[str, str] = field(default_factory=dict)
    job_history: str | None = None
    run_date: date | None = None
    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    lookback_days: int = LOOKBACK_DAYS
    backfill_lookback_days: int = BACKFILL_LOOKBACK_DAYS
    model_lookback_days: int = MODEL_LOOKBACK_DAYS
    backfill_day: int = 1
    models: Sequence[str] = SESSIONS_ONLY
    checkpoint_test_mode: bool = False
    assertion: bool = False
    thresholds: Thresholds = field(default_factory=Thresholds)

    def __post_init__(self) -> None:
        if self.source_layout not in SOURCE_LAYOUTS:
            raise ValueError(f"source_layout must be one of {sorted(SOURCE_LAYOUTS)}")
        if (
            min(
                self.lookback_days,
                self.backfill_lookback_days,
                self.model_lookback_days,
            )
            < 0
        ):
            raise ValueError("a lookback cannot be negative")
        if not 1 <= self.backfill_day <= 28:
            raise ValueError("backfill_day must be a day that every month has")
        if unknown := set(self.models).difference(MODELS):
            raise ValueError(
                f"unknown models {sorted(unknown)}; choose from {list(MODELS)}"
            )
        if self.now.tzinfo is None:
            raise ValueError("now needs a time zone")
        if self.run_date is None:
            object.__setattr__(self, "run_date", self.now.astimezone(UTC).date())

    @classmethod
    def load(cls, path: str | Path, **overrides: Any) -> Self:
        """Load settings from a TOML file. Unknown keys raise an error."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        config["thresholds"] = Thresholds(**config.get("thresholds", {}))
        config["models"] = tuple(config.get("models", SESSIONS_ONLY))
        return cls(**config | overrides)

    def feeds(self, spark: SparkSession) -> Feeds:
        feeds_cls = SOURCE_LAYOUTS[self.source_layout]
        return feeds_cls(
            spark, self.source, overrides=self.source_overrides
        ).with_all_fields()
