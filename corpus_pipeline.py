"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory, which contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Null and empty texts pass every filter and are encoded as a single end-of-text token. Empty input
produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import remove_duplicate_lines
from tallyhouse.llm.minhash_dedup import drop_near_duplicates
from tallyhouse.llm.packing import pack_pieces, assemble_sequences
from tallyhouse.llm.queries import SEQUENCE_TOKENS, context_pieces, toxicity_model
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.scratch import materialize
from tallyhouse.session import build_session
from tallyhouse.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), reject_on=["toxic"])


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed for documents whose text changed.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_duplicate_lines(docs.select("doc_id", "text", metadata))
    is_changed = F.col("exact_lines_removed") + F.col("near_lines_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    should_keep = ~is_changed | F.col("text").rlike(r"\S")
    return deduped_df.filter(should_keep).select(row.alias("row")).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    return pack_pieces(context_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("minhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    assemble_sequences(run(build_session(), data_folder)).write.parquet(output_folder)
