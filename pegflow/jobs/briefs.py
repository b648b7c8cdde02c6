"""Write the analyst brief and its JSON context file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pegflow.config import Lookback, Scope
from pegflow.defaults import SCOPE, WINDOW
from pegflow.jobs.exports import read_exports, refresh_exports, reports_folder
from pegflow.jobs.warehouse import Warehouse, replace_marts
from pegflow.operators import brief
from pegflow.operators.exports import select_export_rows
from pegflow.operators.marts import Marts
from pegflow.operators.quality import find_empty_relations
from pegflow.operators.reports import apply_scope
from pegflow.sources import files
from pegflow.sources.scratch import MaterializedFrame, resolve_target

log = logging.getLogger(__name__)

CONTEXT_FILE = "llm_context.json"
BRIEF_FILE = "weekly_brief.md"
SCOPED_BRIEF_FILE = "stablecoin_ops_brief.md"


def _write_documents(summary: DataFrame, output: str, brief_file: str) -> DataFrame:
    """Materialize the single-row summary once, write both documents from it, and return it."""
    summary = MaterializedFrame(summary).rows
    for name, render in {
        CONTEXT_FILE: brief.summary_json,
        brief_file: brief.brief_markdown,
    }.items():
        files.write_text(
            summary.sparkSession, f"{output}/{name}", render(summary).first()[0] + "\n"
        )
    return summary


def write_brief(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Write the brief and context file from the four CSV files in ``exports``, and return the summary."""
    return _write_documents(
        brief.build_ops_summary(read_exports(spark, exports)), output, BRIEF_FILE
    )


def write_scoped_brief(marts: Marts, scope: Scope, output: str) -> DataFrame:
    """Write the brief and context file for a scope, and return its summary.

    ``marts`` come from ``Warehouse.marts()`` or ``read_edited_exports``; either way only the exported wallets
    are considered. If a mart or the scope is empty, log a warning, write nothing and return an empty DataFrame.
    """
    scoped_marts, is_estimated = apply_scope(select_export_rows(marts), scope)
    summary = brief.build_ops_summary(scoped_marts, signed=True).withColumn(
        "share_is_estimated", lit(is_estimated)
    )
    required_relations = {
        **marts.by_name(),
        "flows in scope": scoped_marts.flows,
        "share in scope": scoped_marts.share,
    }
    if empty_relations := find_empty_relations(required_relations).first()[0]:
        log.warning(
            "No brief written: there are no rows in %s", ", ".join(empty_relations)
        )
        return summary.limit(0)
    return _write_documents(summary, output, SCOPED_BRIEF_FILE)


def ops_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Refresh the exports and the brief, and return the latest metrics, asset highlights and wallets to review."""
    reports_dir = refresh_exports(spark, source, target, window)
    return write_brief(spark, reports_dir, reports_dir)


def ops_brief(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
) -> DataFrame:
    """Refresh the exports and the brief, and return the brief's lines with their metric values."""
    return brief.render_brief_lines(ops_summary(spark, source, target, window))


def scoped_ops_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: Lookback = WINDOW,
    scope: Scope = SCOPE,
) -> DataFrame:
    """Rebuild the marts, then write and return the summary for the selected dates, assets and wallet segment."""
    target = resolve_target(spark, target, "warehouse")
    marts = replace_marts(Warehouse(spark, target).ledger(source, window), target)
    return write_scoped_brief(marts, scope, f"{reports_folder(target)}/scoped")
