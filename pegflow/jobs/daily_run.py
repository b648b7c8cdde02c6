"""Resumable daily pipeline from raw tables to the analyst brief."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, explode, lit

from pegflow.config import Lookback
from pegflow.defaults import WINDOW
from pegflow.jobs.briefs import BRIEF_FILE, CONTEXT_FILE, write_brief
from pegflow.jobs.exports import export_marts, read_exports, reports_folder
from pegflow.jobs.warehouse import Warehouse, build
from pegflow.operators.brief import TABLE_ROW_PREFIX
from pegflow.operators.exports import file_name
from pegflow.operators.reshape import union_by_name
from pegflow.sources import files
from pegflow.sources.scratch import resolve_target

log = logging.getLogger(__name__)

STAGES = ("build", "export", "brief")
PROGRESS_FILE = "daily_run.json"


@dataclass
class RunProgress:
    """A run's fixed parameters, its attempt count, and the attempt that completed each stage."""

    as_of: str
    lookback_days: int
    attempts: int = 0
    finished: dict[str, int] = field(default_factory=dict)
    source: str | None = None
    registry_csv: str | None = None

    @property
    def window(self) -> Lookback:
        return Lookback(date.fromisoformat(self.as_of), self.lookback_days)

    @property
    def pending(self) -> list[str]:
        return [stage for stage in STAGES if stage not in self.finished]


class DailyRun:
    """A daily run with its state stored in ``target``. Each stage reads only the previous stage's stored output."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        registry_csv: str | None = None,
    ):
        self.spark = spark
        self.source = source
        self.target = target
        self.registry_csv = registry_csv
        self.reports = reports_folder(target)
        self._progress_path = f"{target}/{PROGRESS_FILE}"

    def progress(self) -> RunProgress | None:
        if not files.exists(self.spark, self._progress_path):
            return None
        return RunProgress(
            **json.loads(files.read_text(self.spark, self._progress_path))
        )

    def attempt(
        self,
        as_of: date | None = None,
        lookback_days: int = 30,
        through: str = STAGES[-1],
    ) -> RunProgress:
        """Run the pending stages up to and including ``through``.

        Without ``as_of``, an unfinished run keeps its original date, even after midnight, and a new run
        uses today's. Changing the recorded date, lookback, source or registry file starts a new run.
        """
        requested_stages = STAGES[: STAGES.index(through) + 1]
        progress = self._resume_or_start(as_of, lookback_days)
        if stages := [stage for stage in progress.pending if stage in requested_stages]:
            progress.attempts += 1
            self._record(progress)
        else:
            log.warning(
                "Nothing to do: the run as of %s has already finished its %s stage",
                progress.as_of,
                through,
            )
        for stage in stages:
            self._run_stage(stage, progress.window)
            progress.finished[stage] = progress.attempts
            self._record(progress)
        return progress

    def artifacts(self) -> DataFrame:
        """List a completed run's artifacts, each with its stage, attempt number and item count read from storage."""
        spark = self.spark
        attempt_by_stage = self.progress().finished
        context = spark.read.json(
            f"{self.reports}/{CONTEXT_FILE}",
            schema="asset_highlights array<string>, top_wallets array<string>",
            multiLine=True,
        )
        artifacts_by_stage = {
            "build": Warehouse(spark, self.target).marts().by_name(),
            "export": {
                file_name(mart): df
                for mart, df in read_exports(spark, self.reports).by_name().items()
            },
            "brief": {
                CONTEXT_FILE: context.select(
                    explode(concat("asset_highlights", "top_wallets"))
                ),
                BRIEF_FILE: spark.read.text(f"{self.reports}/{BRIEF_FILE}").filter(
                    col("value").startswith(TABLE_ROW_PREFIX)
                ),
            },
        }
        return union_by_name(
            df.agg(
                lit(artifact).alias("artifact"),
                lit(stage).alias("stage_name"),
                lit(attempt_by_stage[stage]).cast("long").alias("attempt_no"),
                count("*").alias("item_count"),
            )
            for stage, artifacts in artifacts_by_stage.items()
            for artifact, df in artifacts.items()
        )

    def _resume_or_start(self, as_of: date | None, lookback_days: int) -> RunProgress:
        saved_run = self.progress()
        if as_of is None and saved_run and saved_run.pending:
            as_of = saved_run.window.as_of
        window = (
            Lookback(as_of, lookback_days)
            if as_of
            else Lookback.ending_today(lookback_days)
        )
        new_run = RunProgress(
            window.as_of.isoformat(),
            window.days,
            source=self.source,
            registry_csv=self.registry_csv,
        )
        return (
            saved_run
            if saved_run and replace(saved_run, attempts=0, finished={}) == new_run
            else new_run
        )

    def _run_stage(self, stage: str, window: Lookback) -> None:
        if stage == "build":
            build(self.spark, self.source, self.target, window, self.registry_csv)
        elif stage == "export":
            export_marts(self.spark, self.target, self.reports)
        else:
            write_brief(self.spark, self.reports, self.reports)

    def _record(self, progress: RunProgress) -> None:
        files.write_text(
            self.spark, self._progress_path, json.dumps(asdict(progress), indent=2)
        )


def daily_reporting_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
    pause_after: tuple[str, ...] = ("build",),
) -> DataFrame:
    """Run the pipeline from raw tables to the brief, and list the stored artifacts.

    An attempt ends after each stage in ``pause_after``, and the next resumes using only the stored progress,
    as happens when a scheduler runs the build and the reports as separate tasks.
    """
    target = resolve_target(spark, target, "warehouse")
    for last_stage in (*pause_after, STAGES[-1]):
        DailyRun(spark, source, target).attempt(
            window.as_of, window.days, through=last_stage
        )
    return DailyRun(spark, source, target).artifacts()
