"""Integer quantisation of embeddings, for exact sums and distances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.llm.expressions import bind, literal

STEPS_PER_UNIT = 64
OFFSET = 1_000_000


def lattice_point(vector: Column) -> Column:
    """Quantise each component c to ``floor(64 c) + 1000000``, or null if null, non-finite or too large for 64 bits."""

    def quantise(component: Column) -> Column:
        scaled = STEPS_PER_UNIT * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + OFFSET)

    return F.transform(vector, quantise)


def scaled_deviation(point: Column, points_df: DataFrame, count: int) -> Column:
    """Sum ``(n x - S)**2`` over the components x of ``point``, where S is the sum of the n vectors in ``points_df``.

    This equals n squared times the squared distance from their mean. The result is exact, or null on 64-bit overflow.
    """
    components_df = points_df.select(
        F.posexplode(points_df.columns[0]).alias("place", "entry")
    )
    sums = sorted(
        components_df.groupBy("place")
        .agg(F.sum(F.col("entry").cast("decimal(28)")))
        .collect()
    )
    means = [
        dict(zip(("whole", "rest"), divmod(int(total), count))) for _, total in sums
    ]

    def squared_deviation(component: Column, mean: Column) -> Column:
        deviation = F.try_subtract(
            F.try_multiply(F.lit(count), F.try_subtract(component, mean["whole"])),
            mean["rest"],
        )
        return bind(deviation, lambda value: F.try_multiply(value, value))

    squares = F.zip_with(
        point,
        literal(means, "array<struct<whole: bigint, rest: bigint>>"),
        squared_deviation,
    )
    return F.aggregate(squares, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x))
