"""Run data quality checks before publishing, producing a report and a pass/fail result."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetide.operators import cleaning, quality
from pricetide.operators.relational import union_all
from pricetide.operators.sales_index import base_prices, category_levels, overall_index
from pricetide.operators.summaries import sku_daily
from pricetide.runtime.scratch import materialize, scratch_scope
from pricetide.schemas import SKU_SUMMARY_KEY
from pricetide.settings import BASE_DATE, INDEX_PERIOD, Period
from pricetide.sources import formats

log = logging.getLogger(__name__)

REPORT_FILE = "quality/checks.json"
VERDICT_FILE = "quality/verdict.json"
QUARANTINE_FOLDER = "quality/quarantine"


@dataclass(frozen=True)
class QualityGateResult:
    """The stored check report and the names of the failed checks."""

    report: DataFrame
    failed_checks: list[str]

    @property
    def publishable(self) -> bool:
        return not self.failed_checks


def run_quality_gate(
    quotes: DataFrame,
    known_domains: DataFrame,
    root: str,
    period: Period = INDEX_PERIOD,
    base_date: date = BASE_DATE,
) -> QualityGateResult:
    """Run every check, even if some fail, and write the report and the overall result."""
    quotes = quality.conform_quotes(quotes)
    spark = quotes.sparkSession
    with scratch_scope(spark):
        clean_df = cleaning.clean_quotes(quotes, period)
        clean_df = materialize(
            clean_df.select(*SKU_SUMMARY_KEY, "shop_id", "price", "sales")
        )
        base_summary = sku_daily(clean_df.filter(col("date") == base_date))
        base_index = overall_index(
            category_levels(base_summary, base_prices(base_summary, base_date))
        )
        checks = union_all(
            [
                quality.check_keys(quotes, period),
                quality.check_domains(quotes, known_domains),
                quality.check_clean(clean_df),
                quality.check_sku_coverage(quotes, clean_df),
                quality.check_base_index(base_index, base_date),
            ]
        )
        formats.write_json_array(checks, f"{root}/{REPORT_FILE}")

    report = formats.read_json_array(spark, f"{root}/{REPORT_FILE}", checks.schema)
    summary = report.selectExpr(
        "bool_and(passed) AS publishable",
        "sort_array(collect_list(if(passed, NULL, check_name))) AS failed_checks",
    )
    formats.write_json_array(summary, f"{root}/{VERDICT_FILE}")
    result = QualityGateResult(report, summary.first().failed_checks)
    if not result.publishable:
        log.warning(
            "not publishable; failed checks: %s", ", ".join(result.failed_checks)
        )
    return result


def quarantine_quotes(
    quotes: DataFrame, root: str, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Overwrite the quarantine dataset with all quotes rejected by cleaning and read it back."""
    rejected_df = cleaning.rejected_quotes(quality.conform_quotes(quotes), period)
    path = f"{root}/{QUARANTINE_FOLDER}"
    formats.overwrite_output(rejected_df, path, "parquet")
    return quotes.sparkSession.read.schema(rejected_df.schema).parquet(path)
