"""Persist trained models and their evaluation metrics for later scoring."""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from pegflow.sources import files

log = logging.getLogger(__name__)


class ModelStore:
    """Versioned storage for one model. ``report.json`` holds the current version's metrics and relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def publish(
        self, metrics: dict[str, object], model: PipelineModel | None = None
    ) -> None:
        """Save the model, if given, then write the report, so it never references a partially written model."""
        report = dict(metrics)
        if model:
            version_path = files.TempFolder(self.spark, self.path, "model").path
            model.save(version_path)
            report["model"] = version_path.removeprefix(f"{self.path}/")
        files.write_text(
            self.spark, f"{self.path}/report.json", json.dumps(report, indent=2)
        )
        log.info("%s: %s", self.path, metrics)

    def report(self) -> dict[str, object]:
        return json.loads(files.read_text(self.spark, f"{self.path}/report.json"))

    def load(self) -> PipelineModel:
        if not (version_path := self.report().get("model")):
            raise FileNotFoundError(f"no model was trained at {self.path}")
        return PipelineModel.load(f"{self.path}/{version_path}")
