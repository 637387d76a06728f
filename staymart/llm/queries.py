"""Queries that run each corpus operator on a full table from a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession

from staymart.llm.embedding_dedup import dedup_embeddings
from staymart.llm.frames import checkpoint
from staymart.llm.jaccard_join import jaccard_join
from staymart.llm.line_dedup import dedup_lines
from staymart.llm.mixing import assign_cyclic_weights, mix_sources
from staymart.llm.packing import pack_documents
from staymart.llm.quality import apply_quality_rules
from staymart.llm.sentence_pieces import decode_pieces, encode_pieces
from staymart.llm.sharding import assign_shards
from staymart.llm.text import fingerprint, word_count
from staymart.llm.text_measures import TEXT_STATISTICS
from staymart.llm.token_counts import count_tokens
from staymart.llm.toxicity import fit_toxicity
from staymart.llm.url_filter import UrlRule, filter_urls
from staymart.operators.frames import project
from staymart.session import configure

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
ROW_OVERHEAD_BYTES = 8
TOKEN_LIMIT = 1024

_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, FALSE)"
_TEXT_BYTES = "bigint(coalesce(octet_length(text), 0))"


def read_corpus(
    spark: SparkSession, sf_dir: str, table: str = "documents"
) -> DataFrame:
    return configure(spark).read.parquet(f"{sf_dir}/{table}.parquet")


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's count of same-label matches at cosine similarity >= 0.93, its component and a kept flag."""
    dedup_results = dedup_embeddings(read_corpus(spark, sf_dir, "embeddings"))
    return dedup_results.select("vec_id", "n_links", "component_id", "kept")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token sequences, with a checksum of its token ids."""
    return with_checksums(pack_documents(read_corpus(spark, sf_dir))).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum to each packed piece so that readers can verify its token ids."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicate lines removed, and the indices of the removed lines."""
    cleaned_docs = dedup_lines(read_corpus(spark, sf_dir).select("doc_id", "text"))
    return project(
        cleaned_docs,
        "doc_id",
        "text",
        "n_lines",
        "removed_lines",
        n_removed="bigint(size(removed_lines))",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to its host's link graph scores."""
    classified_pages = filter_urls(read_corpus(spark, sf_dir, "pages"), URL_RULES)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the prose rules, and if it fails on length or repetition."""
    evaluated_docs = apply_quality_rules(
        read_corpus(spark, sf_dir), reported=TEXT_STATISTICS
    )
    base_failed = "n_words < 50 OR 2 * n_repeat_words > n_words"
    return project(
        evaluated_docs, "doc_id", *TEXT_STATISTICS, base_failed=base_failed, kept="kept"
    )


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    docs = read_corpus(spark, sf_dir).withColumn("text_key", fingerprint("text"))
    size = f"{_TEXT_BYTES} + {ROW_OVERHEAD_BYTES}"
    keys = checkpoint(
        project(
            docs,
            "doc_id",
            "text_key",
            size=size,
            text_crc32="crc32(coalesce(text, ''))",
        )
    )
    assignments = assign_shards(keys, SHARDS, "size", "text_key", "doc_id")
    return project(
        assignments,
        "doc_id",
        "size",
        "text_crc32",
        law="'bytes'",
        shard="shard",
        slot="slot",
        grown_shard="int(NULL)",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_corpus(spark, sf_dir).withColumn("words", word_count("text"))
    doc_sizes = checkpoint(
        project(docs, "doc_id", "source", "words", text_hash="xxhash64(text)")
    )
    weights = assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    mixed_docs = mix_sources(
        doc_sizes, weights, doc_sizes["words"], key_columns=("doc_id", "text_hash")
    )
    return project(
        mixed_docs,
        "doc_id",
        "size",
        "source_size",
        "target",
        taken="size * copies",
        copies="copies",
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(read_corpus(spark, sf_dir))
    return project(
        counts,
        "doc_id",
        n_bytes=_TEXT_BYTES,
        n_tokens="n_tokens",
        over_limit=f"n_tokens > {TOKEN_LIMIT}",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_corpus(spark, sf_dir), count_links=False).select(
        "doc_id", "n_shingles", "component_id"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. 20% of labels are held out, and non-toxic labels are used only for the prior."""
    docs = read_corpus(spark, sf_dir)
    train_labels = read_corpus(spark, sf_dir, "labels").where(
        f"doc_id IS NOT NULL AND NOT {_HELD_OUT}"
    )
    [prior] = train_labels.selectExpr("coalesce(avg(int(toxic = 1)), 0)").first()
    scored_docs = fit_toxicity(docs, train_labels.where("toxic = 1"), prior).score(docs)
    return project(
        scored_docs,
        "doc_id",
        held_out=_HELD_OUT,
        score="score",
        predicted="int(score >= 0.5)",
    )


def sentence_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with checksums of the token ids and the decoded text."""
    return project(
        decode_pieces(
            encode_pieces(
                read_corpus(spark, sf_dir).select("doc_id", "text"), packed=True
            ).drop("text")
        ),
        "doc_id",
        n_tokens="length(ids) DIV 4",
        ids_sha256="sha2(ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
