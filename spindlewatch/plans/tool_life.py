"""Tool life survival report."""

from pyspark.sql import DataFrame

from spindlewatch.analyses.tool_lives import survival_by_wear, tool_lives
from spindlewatch.sources.storage import Folder


def report_tool_life(readings: DataFrame, output: Folder) -> DataFrame:
    """Write ``tool_lives`` and their ``survival`` by quality variant and wear, and return the survival table."""
    return output.write(
        "survival", survival_by_wear(output.write("tool_lives", tool_lives(readings)))
    )
