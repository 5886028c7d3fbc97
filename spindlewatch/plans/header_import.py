"""Import CSV exports with any column order, mapping columns by each file's header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.operators.totals import join_group_values
from spindlewatch.schema import LABEL, SENSORS
from spindlewatch.session import checkpoint_dataframe, run_concurrently
from spindlewatch.sources.exports import (
    HEADER,
    cleaned_readings,
    first_lines,
    is_reordered_header,
    is_well_formed,
    numbered_lines,
    placed_exports,
)
from spindlewatch.sources.storage import Folder


def import_by_header(exports_path: str, output: Folder) -> DataFrame:
    """Write ``cleaned``, ``rejected_lines`` and ``import_report``, and return the report, one row per file.

    A file's first line must contain exactly the 14 column names, in the ``standard`` order or ``reordered``.
    Otherwise the file is ``refused``: all its lines are rejected, and the other files are still imported. Cleaned
    rows include the source file name; rejected lines include the file name and line number. Empty lines and
    repeats of a valid header are skipped.
    """
    column_names = HEADER.split(",")
    lines = placed_exports(output.spark, exports_path)
    status = (
        F.when(F.col("line") == HEADER, "standard")
        .when(is_reordered_header(), "reordered")
        .otherwise("refused")
    )
    positions = F.transform(
        F.lit(column_names),
        lambda name: F.array_position(F.split("line", ","), name).cast("int"),
    )
    file_headers = checkpoint_dataframe(
        first_lines(lines).select(
            "file_name",
            status.alias("header_status"),
            F.when(status != "refused", F.col("line")).alias("header"),
            F.when(status == "reordered", positions).alias("places"),
        )
    )

    needs_reorder = F.col("places").isNotNull() & (
        F.size("fields") == len(column_names)
    )
    reordered_line = F.concat_ws(
        ",",
        *(F.element_at("fields", F.col("places")[i]) for i in range(len(column_names))),
    )
    normalized_lines = (
        join_group_values(lines, file_headers, ["file_name"])
        .withColumns({"text": F.col("line"), "fields": F.split("line", ",")})
        .withColumn(
            "line", F.when(needs_reorder, reordered_line).otherwise(F.col("line"))
        )
    )
    has_valid_header = F.col("header").isNotNull()
    is_empty_or_header = (F.col("text") == "") | F.col("text").eqNullSafe(
        F.col("header")
    )

    def write_rejected() -> DataFrame:
        rejected = numbered_lines(
            normalized_lines,
            ~is_empty_or_header & ~(has_valid_header & is_well_formed()),
            "text",
        )
        return output.write("rejected_lines", rejected)

    def write_cleaned() -> DataFrame:
        return output.write(
            "cleaned",
            cleaned_readings(
                normalized_lines.filter(has_valid_header), keep=["file_name"]
            ),
        )

    return output.write(
        "import_report",
        _build_import_report(
            file_headers,
            *run_concurrently(output.spark, [write_cleaned, write_rejected]),
        ),
    )


def _build_import_report(
    file_headers: DataFrame, cleaned: DataFrame, rejected: DataFrame
) -> DataFrame:
    load_stats = cleaned.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.min("udi").alias("first_udi"),
        F.max("udi").alias("last_udi"),
        *(F.avg(sensor).alias(f"avg_{sensor}") for sensor in SENSORS),
        F.count_if(F.col(LABEL) == 1).alias("failures"),
    )
    return (
        file_headers.join(load_stats, "file_name", "left")
        .join(
            rejected.groupBy("file_name").agg(F.count("*").alias("rejected_lines")),
            "file_name",
            "left",
        )
        .fillna(0, ["loaded_rows", "rejected_lines", "failures"])
        .select(
            "file_name",
            "header_status",
            "loaded_rows",
            "rejected_lines",
            *load_stats.columns[2:],
        )
    )
