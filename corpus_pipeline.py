"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input directory. All but the last
preserve their input columns. The first stage drops rows with null text; handling of null ids, ties
and duplicate rows depends on the operator that each stage calls.

    spark-submit corpus_pipeline.py /data/crawl /data/corpus
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, size, when, xxhash64

from tallyhouse.llm.chunk_dedup import remove_repeated_passages
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.jobs import PACKING_END_ID, read_benchmark_items, read_table
from tallyhouse.llm.packing import pack_sequences, build_piece_manifest
from tallyhouse.llm.repetition import drop_repetitive
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tallyhouse.session import start_session
from tallyhouse.sources.inputs import input_path
from tallyhouse.sources.scratch import passing_scratch, scratch_path
from tallyhouse.sources.tables import Table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop any document this empties."""
    deduped = remove_repeated_passages(docs)
    is_unchanged = size("removed_spans") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered = deduped.filter(is_unchanged | (col("text") != ""))
    return filtered.withColumn("n_chars", n_chars).drop("removed_spans")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and ids."""
    return build_piece_manifest(
        pack_sequences(docs, get_tokenizer_path(), PACKING_END_ID)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the `documents` table, writing each result to Parquet and reading it back.

    With an `output_dir`, the `stage_tables` persist after the application exits, and an interrupted
    run resumes after the last completed stage. A stage is recomputed if its upstream data (the
    input files or the previous stage's table) has changed. After changing a stage's code, drop its
    table to force a rerun.
    """
    tables = stage_tables(spark, output_dir or scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    input_version = _compute_input_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        table = tables[name]
        if table.notes() != {"made_from": input_version}:
            with passing_scratch(spark):
                table.overwrite(
                    stage(spark, docs, sf_dir), {"made_from": input_version}
                )
        docs = table.read()
        input_version = table.version()
    return docs


def stage_tables(spark: SparkSession, output_dir: str) -> dict[str, Table]:
    """Return each stage's output table, keyed by stage name."""
    return {name: Table(spark, f"{output_dir}/{name}") for name, _ in STAGES}


def _compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> int | None:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    paths = [input_path(sf_dir, name) for name in ("documents", "benchmark")]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "input_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="keeps each stage's result; a stopped run resumes here"
    )
    args, spark = parser.parse_args(), start_session()
    run(spark, args.input_dir, args.output_dir)
    for name, table in stage_tables(spark, args.output_dir).items():
        print(f"{name}: {table.read().count():,} rows")


if __name__ == "__main__":
    main()
