"""Tests for the corpus queries on the sample tables."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staymart.llm import queries, queries_sql
from staymart.llm.sentence_pieces import read_piece_model
from staymart.llm.tokenizer import read_tokenizer
from tests.llm.support import words_of
from tests.support import (
    assert_matches_sql,
    multiset,
    collect_dicts,
    read_rows,
    collect_multiset,
)


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_rows(folder, "documents")}


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "near_duplicate_documents", "quality_verdicts"]
)
def test_query_matches_sql(spark, folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, folder),
        getattr(queries_sql, name.upper()),
        folder,
    )


def test_token_counts_and_packed_ids_match_library(spark, folder, docs):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    ids_by_doc = {
        doc_id: [*tokenizer.encode(row["text"]).ids, 1] for doc_id, row in docs.items()
    }
    counts = {
        row["doc_id"]: row["n_tokens"] + 1
        for row in collect_dicts(queries.token_counts(spark, folder))
    }
    assert counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

    pieces = collect_dicts(queries.packed_pieces(spark, folder))
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in token_ids)
        )
    assert sum(piece["length"] for piece in pieces) == sum(counts.values())
    assert sum(counts.values()) > 0.99 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )


def test_sentence_piece_digests_match_library(spark, folder, docs):
    processor = SentencePieceProcessor(model_proto=read_piece_model().file)
    expected = Counter()
    for doc_id, row in docs.items():
        ids = processor.encode(row["text"], add_bos=True, add_eos=True)
        packed = b"".join(token.to_bytes(4, "little") for token in ids)
        decoded = processor.decode(ids).encode()
        expected[
            doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()
        ] += 1
    assert collect_multiset(queries.sentence_piece_digests(spark, folder)) == expected


def test_shards_are_balanced_and_colocate_identical_texts(spark, folder, docs):
    shard_sizes = Counter()
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in collect_dicts(queries.shard_layout(spark, folder)):
        text = docs[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        shard_sizes[row["shard"]] += row["size"]
        group_sizes[text] += row["size"]
        shards_by_text[text].add(row["shard"])
    assert sorted(shard_sizes) == list(range(24)) and {
        len(shards) for shards in shards_by_text.values()
    } == {1}
    assert max(shard_sizes.values()) <= shard_sizes.total() / 24 + max(
        group_sizes.values()
    )


def test_source_mix_preserves_corpus_size_and_meets_targets(spark, folder, docs):
    sampled_sizes = Counter()
    targets = {}
    rows = collect_dicts(queries.source_mix(spark, folder))
    for row in rows:
        assert (
            row["size"] == len(words_of(docs[row["doc_id"]]["text"]))
            and row["copies"] <= 3
        )
        sampled_sizes[source := docs[row["doc_id"]]["source"]] += row["taken"]
        targets[source] = row["target"]
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert sampled_sizes == pytest.approx(
        targets, abs=max(row["size"] for row in rows) / 2
    )


def test_sharding_and_source_mix_treat_null_text_as_empty(spark, tmp_path):
    rows = {
        "doc_id": [1, 2, 3],
        "text": [None, "", "two words"],
        "source": [None, "a", "a"],
    }
    pq.write_table(pa.table(rows), tmp_path / "documents.parquet")
    assert collect_multiset(
        queries.shard_layout(spark, str(tmp_path)), "doc_id", "size"
    ) == multiset((1, 8), (2, 8), (3, 17))
    mixed = queries.source_mix(spark, str(tmp_path))
    assert collect_multiset(mixed, "doc_id", "size", "target", "taken") == multiset(
        (1, 0, 0.0, 0), (2, 0, 2.0, 0), (3, 2, 2.0, 2)
    )
    assert not any("documents.parquet" in file for file in mixed.inputFiles())


def test_line_dedup_returns_each_document_once_without_duplicate_lines(
    spark, folder, docs
):
    rows = collect_dicts(queries.deduplicated_lines(spark, folder))
    line_counts = Counter()
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        lines, removed_indices = docs[row["doc_id"]]["text"].split("\n"), set(
            row["removed_lines"]
        )
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        assert (row["text"], row["n_lines"]) == ("\n".join(retained_lines), len(lines))
        line_counts.update(filter(words_of, retained_lines))
    assert set(line_counts.values()) == {1}


def test_url_verdicts_use_longest_matching_rule_and_fall_back_to_links(spark, tmp_path):
    # All URLs are synthetic.
    expected = {
        "https://WWW.Example.net/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com/de/#top": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.org/fr/": ("example.org", "/fr/", "org/fr/", "allow"),
        "http://quiet.test/": ("quiet.test", "/", None, "allow"),
        "http://linker.test/": ("linker.test", "/", None, "block"),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    html = {"http://linker.test/": '<a href="https://example.net/de/">offer</a>'}
    pages = [
        {"page_id": page_id, "url": url, "html": html.get(url)}
        for page_id, url in enumerate(expected)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    actual = collect_multiset(
        queries.url_verdicts(spark, str(tmp_path)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == multiset(
        *((page_id, *row) for page_id, row in enumerate(expected.values()))
    )


def test_toxicity_meets_f1_threshold_on_held_out_labels(spark, samples):
    folder = str(samples / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
    scored = collect_dicts(queries.toxicity_scores(spark, folder))
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored
        if row["held_out"]
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.95
    )
