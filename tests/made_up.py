"""Small synthetic test tables with deliberate edge cases and corrupted values."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spindlewatch.schema import (
    FEED_SCHEMA,
    FLAGS,
    MODES,
    READING_COLUMNS,
    READING_SCHEMA,
    REQUEST_SCHEMA,
    SENSORS,
)

START = datetime(2025, 3, 1, tzinfo=UTC)
DEFAULT_SENSOR_VALUES = dict(zip(SENSORS, (298.1, 308.6, 1500, 40.0, 100)))

SCHEMAS = {
    "sensor_readings": to_arrow_schema(READING_SCHEMA),
    "reading_feed": to_arrow_schema(FEED_SCHEMA),
    "scoring_requests": to_arrow_schema(REQUEST_SCHEMA),
    "csv_lines": pa.schema(
        {
            "line_id": "int64",
            "file_name": "string",
            "line_no": "int32",
            "line": "string",
        }
    ),
    "machine_roster": pa.schema(
        {
            "product_id": "string",
            "type": "string",
            "created_at": pa.timestamp("us", "UTC"),
        }
    ),
    "score_log": pa.schema(
        {
            "udi": "int64",
            "model": "string",
            "split": "string",
            "label": "int32",
            "score": "double",
        }
    ),
    "model_bundles": None,
}


def reading(udi, **changes):
    """Build a default healthy reading, overriding its fields with ``changes``."""
    return {
        "udi": udi,
        "product_id": "L1",
        "type": "L",
        **DEFAULT_SENSOR_VALUES,
        **dict.fromkeys(FLAGS, 0),
        **changes,
    }


def make_failure(udi, *modes, **changes):
    return reading(udi, machine_failure=1, **dict.fromkeys(modes, 1), **changes)


def make_request(request_id, **changes):
    return {"request_id": request_id, "type": "M", **DEFAULT_SENSOR_VALUES, **changes}


def make_feed_rows(rows, first_arrival_id=1):
    return [
        {
            "arrival_id": arrival_id,
            "received_at": START + timedelta(microseconds=arrival_id * 7919 % 1000),
            **row,
        }
        for arrival_id, row in enumerate(rows, first_arrival_id)
    ]


def to_csv_line(row):
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in READING_COLUMNS
    )


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def make_noisy_readings(spark, num_rows):
    """Generate readings whose failure rate rises with torque and wear, with random failures as label noise."""
    rng, rows = random.Random(5), []
    for udi in range(num_rows):
        air_temp = round(rng.gauss(300, 2), 1)
        torque = round(rng.gauss(40, 10), 1)
        wear = rng.randrange(250)
        sensors = (
            air_temp,
            round(air_temp + rng.gauss(10, 1), 1),
            rng.randrange(1200, 2000),
            torque,
            wear,
        )
        failed = rng.random() < 0.05 or torque + wear / 10 + rng.gauss(0, 5) > 70
        rows.append(
            reading(
                udi,
                type=rng.choice("LMH"),
                machine_failure=int(failed),
                **dict(zip(SENSORS, sensors)),
            )
        )
    return make_dataframe(spark, "sensor_readings", rows)


def write_tables(tables, directory: Path) -> str:
    """Write all seven tables as Parquet; any missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def make_learnable_tables():
    """Build edge-case readings, including zero temperatures and speeds, labelled by a torque threshold."""
    readings = _generate_readings(random.Random(7), 1500, first_udi=-40)
    return {
        "sensor_readings": [
            row | {"machine_failure": int(row["torque_nm"] > 70)} for row in readings
        ]
    }


def _generate_readings(rng, num_rows, first_udi):
    """Generate readings with a hot key (a third of rows), large UDI gaps, failure runs and many ties at max wear."""
    edge_case_ids = [
        "l1",
        "L1 ",
        "",
        "café",
        "café",
        "\U0001f527",
        "Ｌ1",
        'a"b\\',
        "x" * 3000,
    ]
    product_ids = edge_case_ids + [f"M{i}" for i in range(25)]
    rows, udi = [], first_udi
    for index in range(num_rows):
        udi += rng.choices([1, 2, 11, 2**45], [80, 15, 4, 1])[0]
        failed = index > 20 and (300 <= index < 340 or rng.random() < 0.1)
        modes = {mode: int(rng.random() < (0.3 if failed else 0.01)) for mode in MODES}
        sensors = (
            0.0 if index % 97 == 0 else round(rng.gauss(300, 2), 1),
            round(rng.gauss(310, 2), 1),
            0 if index % 89 == 0 else int(rng.gauss(1500, 150)),
            round(rng.uniform(0, 80), 1),
            rng.choice(
                [
                    -1,
                    0,
                    50,
                    51,
                    200,
                    201,
                    250,
                    251,
                    260,
                    260,
                    260,
                    260,
                    260,
                    rng.randrange(250),
                ]
            ),
        )
        product_id = (
            "L1"
            if rng.random() < 1 / 3
            else f"H{index}" if index % 10 == 0 else rng.choice(product_ids)
        )
        fields = {
            "product_id": product_id,
            "type": rng.choice("LLLM"),
            "machine_failure": int(failed),
        }
        rows.append(reading(udi, **fields, **dict(zip(SENSORS, sensors)), **modes))
    return rows


def _generate_dirty_feed(rng, existing_rows=()):
    """Generate out-of-order readings mixed with duplicates, conflicts, a hot key and every kind of invalid value."""
    new_rows = _generate_readings(rng, 700, first_udi=2**52)
    corruptions = [
        *({name: None} for name in READING_COLUMNS),
        *({flag: value} for flag in FLAGS for value in (2, -1)),
        *({"torque_nm": value} for value in (math.nan, math.inf, -math.inf, -999.0)),
        *({"type": text} for text in ("", "l", " M", "Ｌ", "H")),
        {"air_temp_k": math.nan, "type": None},
    ]
    rows = (
        new_rows
        + rng.sample(new_rows, 30)
        + [new_rows[5]] * 300
        + list(existing_rows[:20])
    )
    rows += [
        rng.choice(new_rows[300:360]) | corruption for corruption in corruptions * 2
    ]
    rows += [
        make_failure(2**60 + i, "hdf", "rnf") | corruption
        for i, corruption in enumerate(corruptions)
    ]
    return rng.sample(rows, len(rows))


def _generate_requests(rng):
    edge_values = (
        None,
        math.nan,
        math.inf,
        -1e-6,
        0.0,
        100.0,
        250.0,
        249.99,
        350.0,
        400.01,
        500.0,
        5000.0,
        1e12,
    )
    changes = [{sensor: value} for sensor in SENSORS for value in edge_values]
    changes += [{"type": text} for text in (None, "", "H", "L", "l", "M ")]
    changes += [
        {name: row[name] for name in ("type", *SENSORS)}
        for row in _generate_readings(rng, 100, first_udi=0)
    ]
    rows = [
        make_request(request_id, **change) for request_id, change in enumerate(changes)
    ]
    return rows + rows[:20] + rows[:1] * 100


def _generate_score_log(rng, readings):
    """Generate model scores with threshold-grid ties, tight clusters, a single label or split, and exact duplicates."""
    scorers = {
        "linear_v0": lambda label: rng.betavariate(1 + 2 * label, 3),
        "forest_v0": lambda label: round(rng.betavariate(1 + label, 2), 2),
        "tree_v0": lambda label: rng.choice([0.0, 0.29, 0.57, 1.0]),
        "crowded": lambda label: 1 - 1e-9 * rng.betavariate(3, 1 + 3 * label),
        "constant": lambda label: 0.07,
        "Constant": lambda label: 0.07,
    }

    def make_entry(row, model, split, score):
        return {
            "udi": row["udi"],
            "model": model,
            "split": split,
            "label": row["machine_failure"],
            "score": score,
        }

    rows = [
        make_entry(
            row,
            model,
            ("test", "validation", "validation", "Test")[i % 4],
            scorer(row["machine_failure"]),
        )
        for model, scorer in scorers.items()
        for i, row in enumerate(readings[:800])
    ]
    rows += [
        make_entry(row, "network_v0", "test", rng.random()) for row in readings[700:900]
    ]
    rows += [
        make_entry(row, "boosting_v0", "validation", rng.random())
        for row in readings[290:400]
    ]
    for model, subset in (
        ("no failures", readings[:20]),
        ("only failures", readings[300:320]),
    ):
        rows += [
            make_entry(row, model, rng.choice(["test", "validation"]), rng.random())
            for row in subset
        ]
    corruptions = [
        {"label": None},
        {"label": 2},
        {"score": None},
        {"score": math.nan},
        {"score": -1.0},
        {"score": 1.5},
    ]
    rows += [
        make_entry(row, "linear_v0", "test", 0.5) | corruption
        for row, corruption in zip(readings[1000:], corruptions)
    ]
    return rows + rows[:50]


def make_bundles():
    """Build three small model bundles with arbitrary weights."""
    rng = random.Random(11)
    inputs = [
        {"feature": "torque_nm", "fill": 41.0, "mean": 40.0, "scale": 20.0},
        {"feature": "temp_ratio", "fill": 1.04, "mean": 1.03, "scale": 0.01},
        {"feature": "tool_wear_min", "fill": 90.0, "mean": 100.0, "scale": 80.0},
        {"feature": "type_m", "fill": 0.0, "mean": 0.0, "scale": 1.0},
    ]

    def make_layer(activation, input_dim, units):
        weights = [[rng.uniform(-1, 1) for _ in range(input_dim)] for _ in range(units)]
        return {
            "activation": activation,
            "weights": weights,
            "biases": [rng.uniform(-1, 1) for _ in range(units)],
        }

    def make_node(input_index, threshold, left, right):
        return {
            "input_no": input_index,
            "cut": threshold,
            "low": left,
            "high": right,
            "probability": None,
        }

    def make_leaf(probability):
        return make_node(None, None, None, None) | {"probability": probability}

    model_specs = {
        "forest": {
            "threshold": 0.5,
            "trees": [
                [
                    make_node(0, 0.0, 2, 1),
                    make_leaf(0.75),
                    make_node(3, 0.5, 3, 4),
                    make_leaf(0.0),
                    make_leaf(0.25),
                ],
                [make_leaf(0.5)],
                [make_node(1, 0.5, 1, 2), make_leaf(0.25), make_leaf(1.0)],
            ],
        },
        "autoencoder": {
            "threshold": 2.0,
            "inputs": inputs[:3],
            "layers": [make_layer("relu", 3, 5), make_layer("linear", 5, 3)],
            "background": [
                [rng.gauss(40, 9), rng.gauss(1.03, 0.01), rng.gauss(99, 50)]
                for _ in range(50)
            ],
        },
        "network": {
            "threshold": 0.25,
            "layers": [make_layer("relu", 4, 6), make_layer("sigmoid", 6, 1)],
            "knots": [
                {"raw": raw, "probability": value}
                for raw, value in ((0.3, 0.1), (0.5, 0.25), (0.7, 0.9))
            ],
        },
    }
    defaults = {"layers": [], "trees": [], "knots": [], "background": []}
    return [
        {"model": model, "inputs": inputs, **defaults, **spec}
        for model, spec in model_specs.items()
    ]
