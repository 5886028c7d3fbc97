"""Tool survival analysis: split each machine's history into tool lives and estimate survival by wear."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.functions.labels import type_at
from spindlewatch.operators.ordered import OrderedRows
from spindlewatch.schema import LABEL
from spindlewatch.session import checkpoint_dataframe

# Fixed-point scale. Logs are summed as integers scaled by this factor and its square, so sums are exact in any order.
LOG_STEPS = 2**26


def tool_lives(readings: DataFrame) -> DataFrame:
    """Return one row per tool life. A life starts at a machine's first reading and whenever its wear decreases.

    ``type`` and ``entry_wear`` come from the life's first reading. ``exit_wear`` comes from its first failure if it
    ``failed``, otherwise from its last reading. Machines and lives with many rows are split across tasks to avoid skew.
    """
    keys = ["product_id"]
    wear = F.col("tool_wear_min")
    flagged = OrderedRows(
        readings.select(*keys, "udi", "type", wear, LABEL), ["udi"], keys, behind=1
    ).windowed(nearby=lambda window: {"new_tool": wear < F.lag(wear).over(window)})
    wear_at_failure = F.min_by(wear, F.when(F.col(LABEL) == 1, F.col("udi")))
    return (
        OrderedRows(checkpoint_dataframe(flagged), ["udi"], keys)
        .windowed({"earlier_tools": "int(new_tool)"})
        .groupBy(*keys, F.expr("earlier_tools + 1 AS life_no"))
        .agg(
            type_at("udi").alias("type"),
            F.min("udi").alias("first_udi"),
            F.max("udi").alias("last_udi"),
            F.min(wear).alias("entry_wear"),
            F.coalesce(wear_at_failure, F.max(wear)).alias("exit_wear"),
            wear_at_failure.isNotNull().alias("failed"),
        )
    )


def survival_by_wear(lives: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate for each ``type`` and exit wear.

    A life is ``at_risk`` from its entry wear to its exit wear, so a tool first observed partly worn does not affect
    estimates at lower wear (left truncation). A life without a failure is right-censored: it counts only while observed.
    """
    events = F.expr(
        "stack(2, entry_wear, 1, 0, 0, exit_wear, 0, int(failed), int(NOT failed))"
    )
    count_cols = ("entered", "failed_lives", "censored_lives")
    counts_by_wear = checkpoint_dataframe(
        lives.select("type", events.alias("tool_wear_min", *count_cols))
        .groupBy("type", "tool_wear_min")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    exits = checkpoint_dataframe(
        OrderedRows(counts_by_wear, ["tool_wear_min"], ["type"])
        .windowed({"staying": "entered - failed_lives - censored_lives"})
        .filter("failed_lives + censored_lives > 0")
        .selectExpr(
            "type",
            "tool_wear_min",
            "staying + failed_lives + censored_lives AS at_risk",
            *count_cols[1:],
        )
    )
    scaled_neg_log = f"-log1p(-failed_lives / at_risk) * {LOG_STEPS}"
    running_totals = {
        "coarse": f"floor({scaled_neg_log})",
        "fine": f"bigint(rint(({scaled_neg_log}) % 1 * {LOG_STEPS}))",
        "wiped_out": "int(failed_lives = at_risk)",
    }
    survival = f"if(wiped_out > 0, 0d, exp(-(coarse + fine / {LOG_STEPS}) / {LOG_STEPS})) AS survival"
    return (
        OrderedRows(exits, ["tool_wear_min"], ["type"])
        .windowed(running_totals)
        .selectExpr(*exits.columns, survival)
    )
