"""Predefined corpus jobs. Each takes a SparkSession and a directory of the tables in `SCHEMAS`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from tallyhouse.llm.chunk_dedup import remove_repeated_passages
from tallyhouse.llm.decontamination import find_leaks, split_questions_and_answers
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard_join import assign_similarity_classes
from tallyhouse.llm.packing import pack_sequences, build_piece_manifest
from tallyhouse.llm.repetition import measure_repetition
from tallyhouse.llm.suffix_dedup import remove_repeated_strings
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tallyhouse.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from tallyhouse.operators.skew import coalesce_by_size
from tallyhouse.sources.inputs import input_path
from tallyhouse.sources.scratch import scratch_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
# Default (verdict, host, path) rules, used when none are provided.
STARTER_URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
PACKING_END_ID = 1
FILE_END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_questions_and_answers(read_table(spark, data_dir, "benchmark"))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: DataFrame | None = None
) -> DataFrame:
    """Return each page's allow or block verdict and the rule that matched its host and path."""
    if rules is None:
        default_rules = array(*(struct(*map(lit, rule)) for rule in STARTER_URL_RULES))
        rules = spark.tvf.inline(default_rules.cast(f"array<struct<{RULE_SCHEMA}>>"))
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context `limit`."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def repeated_strings(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document exactly duplicates earlier ones, with a hash of the rest."""
    docs = read_table(spark, data_dir, "documents")
    return coalesce_by_size(remove_repeated_strings(docs, min_bytes), docs).select(
        "doc_id", "n_bytes", *_removal_totals(), sha2("kept", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_sequences(docs, get_tokenizer_path(tokenizer_dir), PACKING_END_ID)
    return build_piece_manifest(sequences).drop("ids")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's internal repetition metrics and whether it should be kept."""
    return measure_repetition(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, without markup, menus, ads or comments."""
    pages = read_table(spark, data_dir, "pages")
    texts = coalesce_by_size(extract_main_text(pages), pages)
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document containing a benchmark item, with the item and the amount of overlap."""
    return find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near-duplicates, and its linked document count."""
    return assign_similarity_classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return the remaining text and bytes removed."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = coalesce_by_size(
        remove_repeated_passages(docs.select("doc_id", "text")), docs
    )
    return deduplicated.select("doc_id", "text", *_removal_totals())


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    path = output_dir or scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, get_tokenizer_path(tokenizer_dir), FILE_END_ID)
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _removal_totals() -> tuple[Column, Column]:
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return removed_bytes.alias("n_removed"), size("removed_spans").cast("long").alias(
        "n_spans"
    )
