from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from pegflow.llm.queries import read_table
from pegflow.llm.tokenizer import decode_pieces
from tests.llm.corpora import edge_case_rows, random_text, perturb_words, write_corpus


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    footer = random_text(rng, 25)
    page = random_text(rng, 300)
    item = random_text(rng, 30)
    unique_texts = {doc_id: random_text(rng, 80) for doc_id in range(1, 8)}
    rows = [(doc_id, random_text(rng, 40)) for doc_id in range(100, 170)]
    labels = [(doc_id, 1) for doc_id, _ in rows] + [(20, 0)]
    rows += [
        (0, footer),
        *((doc_id, f"{unique_texts[doc_id]}\n{footer}") for doc_id in (1, 2, 3)),
    ]
    rows += [
        (10, page),
        (11, perturb_words(rng, page, 2)),
        (12, page),
        (15, f"{unique_texts[4]} {item.upper()} {unique_texts[5]}"),
    ]
    rows += [
        (20, unique_texts[6].replace(" ", " ### ")),
        (21, unique_texts[7].replace(" ", " $$$ ")),
        *edge_case_rows(),
    ]
    source = write_corpus(tmp_path, rows, labels, [(1, item)])

    conflicting_columns = ("kept", "original", "row", "leaks", "kept_text")
    docs = read_table(spark, source, "documents").withColumns(
        {name: lit("mine") for name in conflicting_columns}
    )
    input_dtypes, removed_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, source).write.parquet(str(tmp_path / name))
        ids_before, docs = Counter(
            row.doc_id for row in docs.collect()
        ), spark.read.parquet(str(tmp_path / name))
        removed_by_stage[name] = ids_before - Counter(
            row.doc_id for row in docs.collect()
        )
    assert removed_by_stage == {
        "quality_rules": Counter(
            [20, 21, 9001, 9002, 9003, 9004, 9005, 9006, 9008, None]
        ),
        "line_dedup": Counter([0]),
        "near_dedup": Counter([11, 12, 9009, None]),
        "decontamination": Counter([15]),
        "tokenization": Counter(),
    }
    decoded_by_id = {row.doc_id: row for row in decode_pieces(docs).collect()}
    assert (decoded_by_id[1].decoded_text, decoded_by_id[1].n_chars) == (
        unique_texts[1],
        len(unique_texts[1]),
    )
    assert decoded_by_id[3].decoded_text == f"{unique_texts[3]}\n{footer}"
    assert {
        row[name] for row in decoded_by_id.values() for name in conflicting_columns
    } == {"mine"}


def test_detects_leak_after_line_dedup_removes_its_inner_lines(spark, tmp_path):
    rng = random.Random(2)
    lines = [random_text(rng, num_words) for num_words in (13, 12, 12, 3)]
    item = "\n".join(lines)
    rows = [
        (doc_id, f"{random_text(rng, 40)} {item} {random_text(rng, 40)}")
        for doc_id in (1, 2, 3)
    ] + [(4, random_text(rng, 80))]
    source = write_corpus(tmp_path, rows, items=[(1, item)])
    deduped_df = corpus_pipeline.drop_shared_lines(
        spark, read_table(spark, source, "documents"), source
    )
    assert sorted(
        sum(line in row.text for line in lines) for row in deduped_df.collect()
    ) == [0, 2, 2, 4]
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_contaminated(
            spark, deduped_df, source
        ).collect()
    ] == [4]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "piece_ids",
        "round_trip",
        "n_pieces",
    ]
    assert result.isEmpty()
