from __future__ import annotations

import csv

import pytest
from pyspark.sql.functions import array, col, get, lit

from pegflow.sources import files
from pegflow.sources.csv_files import read_csv_records, write_ordered_csv
from tests.settings import session_settings


@pytest.mark.parametrize("concat", [True, False])
def test_merges_part_files_in_order_with_or_without_concat(
    spark, tmp_path, monkeypatch, concat
):
    if not concat:
        monkeypatch.setattr(files, "_can_concat", lambda *_: False)
    folder = files.TempFolder(spark, str(tmp_path), "parts")
    for name, text in {"a": "last\n", "b": "", "c": "first é\n"}.items():
        files.write_text(spark, f"{folder.path}/{name}", text)
    (tmp_path / "joined").write_text("an earlier edition")
    folder.join(["c", "b", "a"], str(tmp_path / "joined"))
    assert (tmp_path / "joined").read_text() == "first é\nlast\n"


def test_numbers_records_when_fields_span_input_splits(spark, tmp_path):
    texts = [
        "plain",
        None,
        "",
        'é,"',
        '"',
        "a\r\nb",
        '"\n\n",',
        "long\n" * 90,
        " padded ",
    ]
    text_col = get(array(*map(lit, texts)), (col("id") % len(texts)).cast("int"))
    path = tmp_path / "export.csv"
    write_ordered_csv(
        spark.range(0, 45, 1, 3).select(
            text_col.alias("a,b"), "id", text_col.alias("c")
        ),
        str(path),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        records = read_csv_records(spark, str(path)).collect()
    with path.open(newline="", encoding="utf-8") as csv_file:
        assert sorted(map(tuple, records)) == list(enumerate(csv.reader(csv_file)))
    assert [row.cells[0] for row in sorted(records)] == [
        "a,b",
        *(text or "" for text in texts * 5),
    ]
