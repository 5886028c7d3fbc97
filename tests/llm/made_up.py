"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spindlewatch.sources.storage import create_local_dataframe

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def prose(
    seed: int, words: int = 80, syllables: str = "ka lo mi ren tus ve pa dor"
) -> str:
    """Generate text from random syllables, with a stop word as every fourth word."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 4 == 3
            else "".join(rng.choices(syllables.split(), k=3))
        )
        for i in range(words)
    )


def table(spark, rows, schema_ddl: str):
    column_names = spark.createDataFrame([], schema_ddl).columns
    return create_local_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema_ddl
    )


def make_documents(spark, texts):
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_column(df, name: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return tables with nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    documents = [
        (1, prose(1), "xa"),
        (1, prose(1), "xa"),
        (2, prose(1), None),
        (3, prose(1) + " end", "xa"),
        (4, None, "xa"),
        (5, "", "xa"),
        (6, " \t\r\n\v\f", None),
        (7, prose(7, 40_000), "xa"),
        (8, prose(8), "xa"),
        (8, prose(9), "xa"),
        (None, prose(10), "xa"),
        (None, None, None),
        (11, "12 345 ...", "xb"),
        (12, "Zwei  Wörter\u00a0😀", "xb"),
        (13, "zwei Wörter\u00a0😀\n", "xb"),
        (
            -14,
            prose(14, syllables="zu ich ög fü sch ach") + " token=made-up-for-the-test",
            "xb",
        ),
        (2**62, prose(15, syllables="zu ich ög fü sch ach"), "xb"),
        (16, "- one...\n- one...\n\n- TWO# " + "echo " * 30, None),
    ]
    embeddings = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (20, None),
        (None, [3.0, 3.0]),
        (3, [0.0, 0.0]),
    ]
    items = [
        (1, prose(1, 9)),
        (1, "END"),
        (2, None),
        (3, ""),
        (None, "the"),
        (4, "ZWEI 345 wörter"),
        (5, "?"),
    ]
    return {
        "documents": [
            (doc_id, text, lang, None, text and len(text) or None)
            for doc_id, text, lang in documents
        ],
        "labels": [
            (1, 0),
            (1, 0),
            (2, 1),
            (3, None),
            (None, 1),
            (4, 1),
            (8, 0),
            (-14, 1),
            (99, 1),
        ],
        "embeddings": embeddings,
        "benchmark": items,
    }


def write_corpus(tables: dict[str, list[tuple]], folder: Path) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
