"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, whatever their names. Every stage handles texts of any length without truncation, and
returns an empty table for empty input.

    spark-submit corpus_pipeline.py --input /data/corpus --output /data/prepared
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.frames import (
    checkpoint,
    unwrap_original_columns,
    wrap_original_columns,
)
from staymart.llm.jaccard_join import drop_near_duplicates
from staymart.llm.line_dedup import dedup_lines
from staymart.llm.memory import limit_arrow_batch_size
from staymart.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from staymart.llm.packing import assemble_sequences, pack_documents
from staymart.llm.quality import (
    PROSE_RULES,
    RULE_SLICE_BYTES,
    apply_quality_rules,
    first_rejection,
)
from staymart.llm.queries import SOURCE_WEIGHTS, read_corpus, with_checksums
from staymart.llm.text import map_texts, word_count
from staymart.session import build_session, configure
from staymart.sources.warehouse import Warehouse

SCRAP_PERCENT = 20


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicates get the same result."""
    return unwrap_original_columns(
        apply_quality_rules(_select_working_columns(spark, docs, "text")).where("kept")
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first by document id, and update ``n_chars``.

    A document that lost lines is dropped if it now fails a quality rule or retains less than ``SCRAP_PERCENT``
    percent of its text: it is the remainder of a near-duplicate, which the next stage could no longer detect.
    Unchanged documents are always kept, including null and empty texts. Exact duplicate rows get the same result.
    """
    working_df = _select_working_columns(spark, docs, "doc_id", "text")
    deduped_df = dedup_lines(
        working_df.withColumns(
            {
                "original": _row_with_blanked_field("text"),
                "bytes_before": F.octet_length("text"),
            }
        )
    )
    is_changed = F.size("removed_lines") > 0
    check_quality = partial(first_rejection, cascade=PROSE_RULES)
    rejection_reason = map_texts(
        F.when(is_changed, F.col("text")), check_quality, "STRING", RULE_SLICE_BYTES
    )
    is_mostly_removed = F.octet_length("text") < F.col("bytes_before") * (
        SCRAP_PERCENT / 100
    )
    deduped_df = deduped_df.where(
        ~(is_changed & (is_mostly_removed | rejection_reason.isNotNull()))
    )
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("bigint"))
    return unwrap_original_columns(deduped_df.withColumn("original", updated_row))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near-duplicates. Documents with no words are kept."""
    limit_arrow_batch_size(configure(spark))
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep the original document id.

    A null source counts as its own source, and a null text has zero weight. Exact duplicate rows are sampled the
    same number of times.
    """
    working_df = _select_working_columns(spark, docs, "doc_id", "text", "source")
    return unwrap_original_columns(
        explode_copies(
            mix_sources(
                working_df,
                assign_cyclic_weights(docs, SOURCE_WEIGHTS),
                word_count("text"),
            )
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence piece, with its token ids. Duplicates are all packed; null text counts as empty."""
    limit_arrow_batch_size(configure(spark))
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", remove_duplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def prepare(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run the pipeline, persist each stage, and return the tables by name, ending with the padded ``sequences``.

    Each table is committed to the warehouse in ``output_dir`` as ``corpus.<name>`` once complete, so a failed run
    resumes after its last completed stage. Existing tables are never rebuilt: use a new directory for new input.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_corpus(spark, data_dir)
    tables = {}
    for name, stage in [*STAGES, ("sequences", _assemble_packed_sequences)]:
        if not warehouse.has(table_name := f"corpus.{name}"):
            with warehouse.transaction():
                warehouse.replace(table_name, stage(spark, docs, data_dir))
        docs = tables[name] = warehouse.read(table_name)
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``prepare`` from the command line and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to resume"
    )
    args = parser.parse_args(argv)

    spark = build_session("corpus-pipeline")
    tables = prepare(spark, args.input, args.output)
    warehouse = Warehouse(spark, args.output)
    for name, df in tables.items():
        print(name, df.count(), *warehouse.folders(f"corpus.{name}"), sep="\t")


def _assemble_packed_sequences(
    spark: SparkSession, pieces: DataFrame, sf_dir: str
) -> DataFrame:
    return assemble_sequences(pieces)


def _select_working_columns(
    spark: SparkSession, docs: DataFrame, *columns: str
) -> DataFrame:
    """Select an operator's input columns plus the original row as a struct, so its output cannot overwrite the row."""
    limit_arrow_batch_size(configure(spark))
    return wrap_original_columns(docs, **{name: F.col(name) for name in columns})


def _row_with_blanked_field(field_name: str) -> Column:
    """Return the original row struct with a large field set to null, to avoid shuffling that field twice."""
    return F.col("original").withField(field_name, F.lit(None).cast("string"))


if __name__ == "__main__":
    main()
