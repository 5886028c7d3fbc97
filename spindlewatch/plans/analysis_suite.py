"""Run the standard analyses and write their results as report tables."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from spindlewatch.analyses import fleet, outliers, precursors, summaries, timeline, wear
from spindlewatch.session import run_concurrently
from spindlewatch.sources.storage import Folder, create_local_dataframe

logger = logging.getLogger(__name__)

Analysis = Callable[[DataFrame], DataFrame]

STANDARD_ANALYSES: dict[str, Analysis] = {
    "readings_overview": summaries.readings_overview,
    "failure_mode_share": summaries.failure_mode_share,
    "failure_rate_by_type": summaries.failure_rate_by_type,
    "top_failing_machines": fleet.top_failing_machines,
    "top_wear_readings": wear.top_wear_readings,
    "failure_transitions": timeline.failure_transitions,
    "failure_rolling_avgs": timeline.failure_rolling_avgs,
    "pre_failure_readings": precursors.pre_failure_readings,
    "failure_rate_by_wear": summaries.failure_rate_by_wear,
    "failure_pattern_hints": precursors.failure_pattern_hints,
    "lifecycle_halves": summaries.lifecycle_halves,
    "failure_rate_by_power": summaries.failure_rate_by_power,
    "heat_failure_profile": partial(summaries.failure_mode_profile, mode="hdf"),
    "mode_by_type_crosstab": summaries.mode_by_type_crosstab,
    "multi_fault_machines": fleet.multi_fault_machines,
    "temperature_outlier_summary": outliers.temperature_outlier_summary,
    "power_band_summary": summaries.power_band_summary,
    "failure_signals": timeline.failure_signals,
}

SUMMARY_COLUMNS = "analysis_no int, analysis string, row_count bigint, column_count int, passed boolean, error string"


def run_analyses(
    readings: DataFrame,
    output: Folder,
    analyses: Mapping[str, Analysis] = STANDARD_ANALYSES,
) -> DataFrame:
    """Write each analysis of ``readings`` as a table and return ``suite_summary`` with their sizes and statuses.

    Analyses run concurrently. A failure is recorded in ``error`` and does not stop the other analyses.
    """

    def run_analysis(analysis_no: int, name: str) -> dict[str, Any]:
        try:
            report = output.write(name, analyses[name](readings))
            result = {
                "passed": True,
                "row_count": report.count(),
                "column_count": len(report.columns),
            }
        except Exception as error:
            logger.exception("Analysis %s failed", name)
            result = {"passed": False, "error": str(error)}
        return {"analysis_no": analysis_no, "analysis": name, **result}

    results = run_concurrently(
        output.spark,
        [
            partial(run_analysis, analysis_no, name)
            for analysis_no, name in enumerate(analyses, 1)
        ],
    )
    return output.write(
        "suite_summary", create_local_dataframe(output.spark, results, SUMMARY_COLUMNS)
    )
