"""Tests for each corpus pipeline stage using synthetic documents."""

import random
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from staymart.llm.frames import checkpoint
from tests.llm.support import EDGE_CASE_TEXTS, frame, random_text
from tests.support import collect_dicts

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def documents(spark, texts: list[tuple]):
    rows = [
        (doc_id, text, None, "rare" if doc_id in (1, 2) else None, len(text or ""))
        for doc_id, text in texts
    ]
    return frame(spark, rows, **COLUMNS)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(13)
    clean = {doc_id: random_text(rng, 80) for doc_id in range(1, 21)}
    footer = random_text(rng, 30)
    words = clean[2].split()
    injected = {
        1: f"{clean[1]}\n{footer}",
        3: f"{clean[3]}\n{footer}!",
        31: clean[4].upper(),
        32: clean[5],
        33: "\n".join(
            " ".join(words[start : start + 20]) for start in range(0, 80, 20)
        ),
    }
    docs = documents(spark, list((clean | injected).items()))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, "unused"))
        results[name] = collect_dicts(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }

    assert id_counts["quality_rules"] == Counter([*clean, 32, 33])
    assert id_counts["line_dedup"] == Counter([*clean, 33])
    assert {
        row["doc_id"]: row["text"] for row in results["near_duplicates"]
    } == clean | {1: injected[1]}
    assert all(
        list(row) == list(COLUMNS) and row["n_chars"] == len(row["text"])
        for row in results["source_mix"]
    )
    assert (
        id_counts["source_mix"][1] == id_counts["source_mix"][2] == 3
        and 12 < len(id_counts["source_mix"]) < 20
    )
    assert (
        Counter(row["doc_id"] for row in results["packing"] if row["start"] == 0)
        == id_counts["source_mix"]
    )


def test_line_dedup_drops_leftover_fragments_of_near_duplicates(spark):
    rng = random.Random(16)
    lines = [random_text(rng, 30) for _ in range(20)]
    unique_line = random_text(rng, 80)
    texts = [
        lines,
        [*lines[:-1], random_text(rng, 15)],
        [random_text(rng, 70), *lines[2:]],
        [unique_line, lines[0]],
        ["short"],
    ]
    docs = documents(spark, list(enumerate(map("\n".join, texts))))
    deduplicated = collect_dicts(
        corpus_pipeline.remove_duplicate_lines(spark, docs, "unused")
    )
    assert {row["doc_id"]: row["text"] for row in deduplicated} == {
        0: "\n".join(lines),
        3: unique_line,
        4: "short",
    }


def test_packing_handles_edge_cases_and_column_name_collisions(spark):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(random.Random(14), 20_000)),
    ]
    docs = documents(spark, texts).selectExpr("*", "'mine' AS ids", "'mine' AS start")
    pieces = collect_dicts(corpus_pipeline.pack(spark, docs, "unused"))
    first_pieces = [piece for piece in pieces if piece["start"] == 0]
    assert Counter(piece["doc_id"] for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in texts
    )
    assert sum(piece["length"] for piece in pieces) == sum(
        piece["doc_tokens"] for piece in first_pieces
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, stage):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(14), 20_000)]
    extra_columns = ["kept", "copies", "size", "n_lines", "original", "node", "id"]
    docs = documents(spark, [*enumerate(texts), *enumerate(texts), (None, "no id")])
    docs = docs.selectExpr("*", *(f"'mine' AS {column}" for column in extra_columns))
    result = stage(spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    assert {
        row[column] for row in collect_dicts(result) for column in extra_columns
    } == {"mine"}


def test_empty_input_returns_no_pieces(spark, tmp_path):
    pq.write_table(pa.schema(COLUMNS).empty_table(), tmp_path / "documents.parquet")
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    rng = random.Random(15)
    output = str(tmp_path / "prepared")
    texts = [random_text(rng, 60), random_text(rng, 60), "too short"]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first_stage = corpus_pipeline.STAGES[0]
    last_stage = corpus_pipeline.STAGES[-1]

    def fail_on_write(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('planned stop')) AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], fail_on_write)]
    )
    with pytest.raises(Exception, match="planned stop"):
        corpus_pipeline.prepare(spark, str(tmp_path), output)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], fail_on_write), last_stage]
    )
    capsys.readouterr()
    corpus_pipeline.main(["--input", str(tmp_path), "--output", output])
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [
        ["quality_rules", "2"],
        ["packing", "2"],
        ["sequences", "1"],
    ]
    [sequence] = collect_dicts(spark.read.parquet(report[-1][2]))
    assert sorted(sequence["doc_ids"]) == [0, 1] and len(sequence["ids"]) == 4 * 2048


def test_module_runs_as_script():
    assert "--output" in subprocess.check_output(
        [sys.executable, corpus_pipeline.__file__, "--help"], text=True
    )


def test_line_dedup_skips_shuffle_and_quality_recheck_for_unchanged_documents(
    spark, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = frame(spark, [(1, "a shared line\nand its own"), (2, "a shared line")])
    corpus_pipeline.remove_duplicate_lines(spark, checkpoint(docs), "").explain()
    unchanged_plan = capsys.readouterr().out.split("\n   +- ")[-1]
    assert (
        "Exchange" not in unchanged_plan
        and unchanged_plan.count("ArrowEvalPython") == 1
    )
