"""Test that each corpus pipeline stage removes only the test data it targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table
from tests.llm.support import random_text
from tests.support import create_df, rows_of

# Nonsense words used as a placeholder for toxic content.
TOXIC_TEXT = "grumblor snarfle thwomp"


def write_input_tables(
    spark, data_dir, texts: dict[int, str | None], benchmark_items: list[str]
) -> str:
    rows = [(doc_id, text, None, len(text or "")) for doc_id, text in texts.items()]
    docs_df = create_df(
        spark, "doc_id long, text string, lang string, n_chars long", rows + rows[-1:]
    )
    labels = [
        (doc_id, 1, int(TOXIC_TEXT in text))
        for doc_id, text in texts.items()
        if doc_id < 60
    ]
    tables = {
        "documents": docs_df.withColumns(
            {name: F.lit(name) for name in ("row", "kept", "rejected")}
        ),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    footer = "All of this is only a footer"
    story = random_text(200, "story")
    benchmark_item = random_text(30, "item")
    texts = {n: f"{random_text(40, n)} {TOXIC_TEXT * (n % 4 == 0)}" for n in range(60)}
    texts |= {
        100: f"{TOXIC_TEXT} {random_text(40, 100)}\n{footer}",
        101: f"{random_text(40, 101)}\n{footer}",
        102: f"{random_text(40, 102)}\n{footer}.",
        103: story,
        104: story,
        105: f"{story} with three more",
        106: f"{random_text(40, 106)} {benchmark_item}",
        107: None,
        108: "",
        109: random_text(20_000, 109),
    }
    data_dir = write_input_tables(spark, tmp_path, texts, [benchmark_item])
    docs_df = read_table(spark, data_dir, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == previous_df.dtypes
        dropped_df = previous_df.select("doc_id").subtract(docs_df.select("doc_id"))
        dropped_ids[name] = [doc_id for (doc_id,) in rows_of(dropped_df)]
    assert dropped_ids == {
        "toxicity": [*range(0, 60, 4), 100],
        "line_dedup": [104],
        "minhash_near_dedup": [105],
        "benchmark_decontamination": [106],
    }
    texts[102] = random_text(40, 102)
    for row in docs_df.collect():
        assert (row.text, row.n_chars, row.row) == (
            texts[row.doc_id],
            len(row.text or ""),
            "row",
        )

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert rows_of(packed_df.filter("piece = 0"), "doc_id") == rows_of(
        docs_df, "doc_id"
    )
    assert packed_df.filter(
        "sequence_id IS NULL OR length(ids) <> 4 * length"
    ).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_empty_inputs_return_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, {}, [])
    ).isEmpty()
