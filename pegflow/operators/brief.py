"""The analyst brief: a one-row summary of the marts, rendered as JSON and as Markdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    nullif,
    posexplode,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from pegflow.functions.amounts import zero_if_null
from pegflow.functions.text import format_metric
from pegflow.operators.exports import get_export_sort_order
from pegflow.operators.marts import Marts
from pegflow.operators.ranking import with_row_number, top_k_per_group
from pegflow.operators.reports import compare_latest_to_prior
from pegflow.operators.reshape import cross_join_single_rows, union_by_name
from pegflow.sources.schemas import FLOWS_MART, WALLETS_MART, WALLETS_KEY

REVIEW_WALLET_LIMIT = 5

# Summary column -> (source mart column, field of the prior-week comparison struct).
NETWORK_METRICS = {
    "transaction_count": ("transaction_count", "latest"),
    "avg_prior_7d_transaction_count": ("transaction_count", "prior"),
    "transaction_delta_vs_prior_7d": ("transaction_count", "delta"),
    "gas_paid_eth": ("total_gas_paid_eth", "latest"),
    "avg_prior_7d_gas_paid_eth": ("total_gas_paid_eth", "prior"),
    "gas_delta_vs_prior_7d": ("total_gas_paid_eth", "delta"),
}
SHARE_METRICS = {
    "share_of_network_transactions": ("share_of_network_transactions", "latest"),
    "avg_prior_7d_share_of_network_transactions": (
        "share_of_network_transactions",
        "prior",
    ),
    "share_delta_vs_prior_7d": ("share_of_network_transactions", "delta"),
    "stablecoin_transaction_count": ("stablecoin_transaction_count", "latest"),
    "stablecoin_quantity_transferred": ("stablecoin_quantity_transferred", "latest"),
}
HIGHLIGHT_FIELDS = (
    "asset_symbol",
    "issuer",
    "quantity_transferred",
    "net_issuance",
    "active_wallet_count",
)
WALLET_FIELDS = (
    "asset_symbol",
    "wallet_address",
    "issuer",
    "net_flow",
    "transaction_count",
)

TITLE = "# Stablecoin operations brief"
HEADINGS = {
    "day": "## Reporting day",
    "network": "## The network",
    "share": "## Monitored assets on the network",
    "assets": "## Asset by asset\n| Asset | Issuer | Moved | Change in supply | Wallets |\n|---|---|--:|--:|--:|",
    "wallets": "## Wallets worth a look\n| Asset | Wallet | Net flow | Transactions |\n|---|---|--:|--:|",
}
# Each line is a (template, {field: decimal places}) pair; None marks a text field.
SUPPORTED_DECIMAL_PLACES = (0, 2, 4)
_CHANGE_TEMPLATE = "  - a change of %s from the mean of the week before"
METRIC_LINE_TEMPLATES = {
    "day": [("Figures run through %s.", {"latest_day": None})],
    "network": [
        ("- %s transactions", {"transaction_count": 0}),
        (_CHANGE_TEMPLATE, {"transaction_delta_vs_prior_7d": 2}),
        ("- %s ETH spent on fees", {"gas_paid_eth": 4}),
        (_CHANGE_TEMPLATE, {"gas_delta_vs_prior_7d": 4}),
    ],
    "share": [
        ("- a share of %s of all transactions", {"share_of_network_transactions": 4}),
        (_CHANGE_TEMPLATE, {"share_delta_vs_prior_7d": 4}),
        ("- %s transactions", {"stablecoin_transaction_count": 0}),
        ("- %s tokens moved, at face value", {"stablecoin_quantity_transferred": 2}),
    ],
}
TABLE_ROW_PREFIX = "| **"
ASSET_ROW_TEMPLATE = (
    TABLE_ROW_PREFIX + "%s** | %s | %s | %s | %s |",
    {
        "asset_symbol": None,
        "issuer": None,
        "quantity_transferred": 2,
        "net_issuance": 2,
        "active_wallet_count": 0,
    },
)
WALLET_ROW_TEMPLATE = (
    TABLE_ROW_PREFIX + "%s** | `%s` | %s | %s |",
    {
        "asset_symbol": None,
        "wallet_address": None,
        "net_flow": 2,
        "transaction_count": 0,
    },
)
FOLLOW_UP_QUESTIONS = """## Questions to follow up
- Is the change in volume down to one asset or issuer, or spread across them?
- Do monitored assets account for the change in network usage, or does other activity?
- Can any of the wallets above be identified as a service and given a label?"""


def _get_sort_order(mart: DataFrame, mart_name: str) -> list[Column | str]:
    """Return the original row order for a mart read from a file, otherwise the export sort order."""
    return ["row_no"] if "row_no" in mart.columns else get_export_sort_order(mart_name)


def _with_ranked_entry(ranked: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add an ``entry`` struct of rank and record, replacing null metrics with 0 and an empty issuer with null."""
    filled = ranked.fillna(0).withColumn("issuer", nullif("issuer", lit("")))
    return filled.withColumn(
        "entry", struct("rank_no", struct(*fields).alias("record"))
    )


def _collect_sorted_records() -> Column:
    return sort_array(collect_list("entry"))["record"]


def build_daily_highlights(flows: DataFrame) -> DataFrame:
    """Return one row per day with an array of per-asset metrics."""
    ranked = with_row_number(
        flows.dropna(subset="block_date"),
        _get_sort_order(flows, FLOWS_MART),
        within=["block_date"],
    )
    return (
        _with_ranked_entry(ranked, HIGHLIGHT_FIELDS)
        .groupBy("block_date")
        .agg(_collect_sorted_records().alias("highlights"))
    )


def select_wallets_to_review(
    wallets: DataFrame, signed: bool = False, k: int = REVIEW_WALLET_LIMIT
) -> DataFrame:
    """Return the top ``k`` wallet rows by absolute net flow or, if ``signed``, by net inflow."""
    sort_order = (
        [zero_if_null("net_flow").desc(), *WALLETS_KEY]
        if signed
        else _get_sort_order(wallets, WALLETS_MART)
    )
    return top_k_per_group(wallets, sort_order, k)


def _summarize_latest_metrics(
    daily: DataFrame, metric_specs: dict[str, tuple[str, str]], date_alias: str
) -> DataFrame:
    metrics = sorted({metric for metric, _ in metric_specs.values()})
    return compare_latest_to_prior(daily, metrics).select(
        col("block_date").alias(date_alias),
        *[
            col(metric)[field].alias(name)
            for name, (metric, field) in metric_specs.items()
        ],
    )


def build_ops_summary(marts: Marts, signed: bool = False) -> DataFrame:
    """Build a one-row summary of the latest metrics versus the prior week, asset highlights and wallets to review.

    The latest row is selected independently from the network and share marts, so their dates may differ.
    """
    latest_dates = union_by_name(
        daily.agg(F.max("block_date").alias("block_date"))
        for daily in (marts.share, marts.network)
    )
    latest_flows = marts.flows.join(latest_dates, "block_date", "left_semi")
    highlights = map_from_entries(collect_list(struct("block_date", "highlights")))
    combined = cross_join_single_rows(
        _summarize_latest_metrics(marts.network, NETWORK_METRICS, "network_day"),
        _summarize_latest_metrics(marts.share, SHARE_METRICS, "share_day"),
        build_daily_highlights(latest_flows).agg(highlights.alias("highlights_by_day")),
        _with_ranked_entry(
            select_wallets_to_review(marts.wallets, signed), WALLET_FIELDS
        ).agg(_collect_sorted_records().alias("top_wallets")),
    )
    latest_day = coalesce("share_day", "network_day")
    return combined.select(
        latest_day.alias("latest_day"),
        *NETWORK_METRICS,
        *SHARE_METRICS,
        coalesce(col("highlights_by_day")[latest_day], array()).alias(
            "asset_highlights"
        ),
        "top_wallets",
    )


def summary_json(summary: DataFrame) -> DataFrame:
    """Return a single row with the summary serialized as pretty-printed JSON for downstream consumers."""
    document = struct(
        "latest_day",
        struct(*NETWORK_METRICS).alias("network"),
        struct(*SHARE_METRICS).alias("stablecoin_network_share"),
        "asset_highlights",
        "top_wallets",
    )
    return summary.select(
        to_json(document, {"pretty": "true", "ignoreNullFields": "false"}).alias("json")
    )


def _build_line_spec(
    record: Column, template: str, decimals_by_field: dict[str, int | None]
) -> Column:
    """Build a struct of a line's template and each field's unformatted string value and decimal places."""
    values = [
        struct(
            record[name].cast("string").alias("text"),
            lit(decimals).cast("int").alias("places"),
        )
        for name, decimals in decimals_by_field.items()
    ]
    return struct(lit(template).alias("template"), array(*values).alias("values"))


def _format_value(value: Column) -> Column:
    format_cases = [
        when(value["places"] == decimals, format_metric(value["text"], decimals))
        for decimals in SUPPORTED_DECIMAL_PLACES
    ]
    return coalesce(*format_cases, value["text"], lit(""))


def render_brief_lines(summary: DataFrame) -> DataFrame:
    """Render the brief's templated lines, returning one row per line."""
    record = struct("latest_day", *NETWORK_METRICS, *SHARE_METRICS)
    line_specs = {
        name: array(*[_build_line_spec(record, *line) for line in lines])
        for name, lines in METRIC_LINE_TEMPLATES.items()
    }
    line_specs["assets"] = transform(
        "asset_highlights", lambda asset: _build_line_spec(asset, *ASSET_ROW_TEMPLATE)
    )
    line_specs["wallets"] = transform(
        "top_wallets", lambda wallet: _build_line_spec(wallet, *WALLET_ROW_TEMPLATE)
    )
    sections = map_from_arrays(lit(list(line_specs)), array(*line_specs.values()))
    interleaved = zip_with(
        split("template", "%s"),
        "figures",
        lambda fragment, value: concat_ws("", fragment, value),
    )
    return (
        summary.select(explode(sections).alias("section_name", "lines"))
        .select("section_name", posexplode("lines").alias("position", "line"))
        .select(
            "section_name",
            (col("position") + 1).cast("long").alias("line_no"),
            transform("line.values", _format_value).alias("figures"),
            "line.template",
        )
        .withColumn("line_text", array_join(interleaved, ""))
        .drop("template")
    )


def brief_markdown(summary: DataFrame) -> DataFrame:
    """Return a single row with the brief rendered as a human-readable Markdown document."""

    def render_section(name: str) -> Column:
        lines = collect_list(
            when(col("section_name") == name, struct("line_no", "line_text"))
        )
        return concat_ws("\n", lit(HEADINGS[name]), sort_array(lines)["line_text"])

    document = concat_ws(
        "\n\n", lit(TITLE), *map(render_section, HEADINGS), lit(FOLLOW_UP_QUESTIONS)
    )
    return render_brief_lines(summary).agg(document.alias("markdown"))
