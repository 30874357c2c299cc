"""Tests for CSV record splitting, idempotent staging and profiling. All data is synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tallyhouse.plans.erp import full_load, tables
from tallyhouse.plans.wine.any_columns import Charts, write_numeric_report
from tallyhouse.session import default_settings
from tallyhouse.sources import queries, staging
from tallyhouse.sources.records import read_records
from tests.support import create_df, rows_of

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*?)'


def parse_records_sequentially(text: str) -> list[str]:
    records = re.findall(
        rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*|[^\n]*?)\r?\n", text + "\n"
    )
    return [record for record in records if record]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_read_records_matches_sequential_parser_for_any_split_size(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    tokens = ['"', '"', ",", ",", "a", "\n", "\n", "\r\n", '""']
    texts = ["".join(rng.choices(tokens, k=600)) for _ in range(5)]
    texts += ['a,"\n",5\n' * 50, '"\n', '"']
    for file_index, text in enumerate(texts):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = [
            body
            for _, body in rows_of(
                read_records(spark, str(tmp_path)), "line_no", "body"
            )
        ]
    assert actual == [
        record for text in texts for record in parse_records_sequentially(text)
    ]


def test_folder_is_staged_incrementally_and_imported(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    header = "Precio,Descripción,Nombre,Disponible,Categoría"
    text = f'{header}\r\n5,"Cut off\r\n7,"Two\r\n""lines""",Lumo,1,TV\r\n'
    erp = tables.open_erp(spark, str(tmp_path / "erp"))
    for file_name, expected_count in [("b.csv", 1), ("b.csv", 0), ("a_copy.csv", 1)]:
        (input_dir / file_name).write_bytes(text.encode("utf-8-sig"))
        staging_store = staging.open_staging(spark, str(tmp_path / "staging"))
        assert (
            staging.stage_folder(staging_store, "products", str(input_dir))[
                staging.STAGED
            ].count()
            == expected_count
        )

    assert rows_of(staging_store[staging.FILES], "file_id", "base_name") == [
        (1, "b.csv"),
        (2, "a_copy.csv"),
    ]
    rejected_rows = rows_of(
        staging_store[staging.REJECTED], "record_no", "status", "body"
    )
    assert rejected_rows == [(1, "malformed", '5,"Cut off')] * 2
    full_load.load_inbox(erp, staging.to_inbox_lines(staging_store), ["products"])
    assert rows_of(erp[tables.PRODUCTS]) == [
        (1, "Lumo", "TV", 7, True, 'Two\r\n"lines"')
    ]


def test_csv_record_load_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        rows_of(queries.csv_record_load(spark, odd_dir, str(tmp_path))) for _ in "ab"
    )
    assert first == second


def test_numeric_report_profiles_arbitrary_table_with_configured_charts(
    spark, tmp_path
):
    rows = [(1, 2, "x"), (1, 2, "x"), (1, 2, "y"), (4, 8, "x")]
    df = create_df(spark, "a int, b double, note string", rows)
    chart_config = Charts({"a.b": 3, "absent": 5}, ["A.B"], [("a.b", "A.B")])
    report = write_numeric_report(
        df.toDF("a.b", "A.B", "note"), str(tmp_path), chart_config
    )
    assert rows_of(report["summary"], "n", "summary_line") == [
        (3, "A.B: mean = 4.00, standard deviation = 3.46"),
        (3, "a.b: mean = 2.00, standard deviation = 1.73"),
    ]
    assert rows_of(report["histograms"], "measure", "n") == [
        ("a.b", 0),
        ("a.b", 1),
        ("a.b", 2),
    ]
    assert rows_of(report["scatter_points"]) == [
        ("a.b", "A.B", 1, 2, 2),
        ("a.b", "A.B", 4, 8, 1),
    ]
    row_counts = [
        report[name].count() for name in ("correlations", "density_curves", "box_stats")
    ]
    assert row_counts == [4, 200, 1]
