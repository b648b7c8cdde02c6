"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "nu",
    "pe",
    "ra",
    "si",
    "tö",
    "vé",
    "zu",
    "ban",
    "dor",
    "fel",
    "gim",
)


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def perturb_words(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = random_text(rng, 1)
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return null, empty, blank and very long texts, unusual characters, null and duplicate ids, and duplicate rows."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 80)
    null_id_text = random_text(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "İ ß ſ K 😀 a b c \x00 \x1c \x85 日本語のテキスト\n\n"),
        (9007, random_text(rng, 60_000)),
        (9008, "x" * 5_000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9009, random_text(rng, 50)),
        (None, null_id_text),
        (None, random_text(rng, 60)),
        (None, None),
        (-5, null_id_text),
    ]


def make_docs_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def read_stored_rows(
    source: str, table: str = "documents", id_column: str = "doc_id"
) -> list[Row]:
    columns = pq.read_table(
        f"{source}/{table}.parquet", columns=[id_column, "text"]
    ).to_pydict()
    return list(zip(columns[id_column], columns["text"], strict=True))


def write_corpus(
    output_dir: Path,
    rows: Iterable[Row],
    labels: Iterable[tuple] = (),
    items: Iterable[Row] = (),
) -> str:
    """Write the documents, quality labels and benchmark items as Parquet tables and return their directory."""
    string_type, long_type = pa.string(), pa.int64()
    documents = [
        (doc_id, text, None if doc_id is None else "en", "web", len(text or ""))
        for doc_id, text in rows
    ]
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            documents,
        ),
        "labels": ({"doc_id": long_type, "quality": pa.int32()}, labels),
        "benchmark": ({"item_id": long_type, "text": string_type}, items),
    }
    for name, (columns, table_rows) in tables.items():
        records = [dict(zip(columns, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
