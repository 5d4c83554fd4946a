"""Test each corpus pipeline stage on injected documents, and full runs on edge-case corpora."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playmart.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS


def write_corpus(
    output_dir: Path, data_dir: str, texts: list[str | None], limit: int | None
) -> str:
    """Write up to ``limit`` source documents plus ``texts`` (ids from 9000), with conflicting columns."""
    source_table = pq.read_table(f"{data_dir}/documents.parquet")
    extra_rows = [{"doc_id": 9000 + i, "text": text} for i, text in enumerate(texts)]
    docs_table = pa.concat_tables(
        [source_table[:limit], pa.Table.from_pylist(extra_rows, source_table.schema)]
    )
    for name in ("toxicity", "n_removed", "kept", "slot"):
        docs_table = docs_table.append_column(
            name, pa.array(["mine"] * docs_table.num_rows, pa.string())
        )
    pq.write_table(docs_table, output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tiny_data, tmp_path):
    # Synthetic inputs: clean text, toxic text, a repeated line, a duplicate and a rewrapped duplicate.
    words = [str(number) for number in range(120)]
    clean_text = " ".join(words)
    rewrapped_text = "\n".join(" ".join(words[i : i + 30]) for i in range(0, 120, 30))
    texts = [
        clean_text,
        "The stupid idiot is a loser, a moron.",
        f"-1 -2\n{clean_text}",
        clean_text,
        rewrapped_text,
    ]
    corpus_dir = write_corpus(tmp_path, tiny_data, texts, None)

    docs_df = input_df = read_table(spark, corpus_dir)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    non_toxic, line_deduped, doc_deduped, mixed, encoded = stage_outputs

    retained_indices = [
        [doc_id - 9000 for doc_id in sorted(output) if doc_id >= 9000]
        for output in stage_outputs[:3]
    ]
    assert retained_indices == [[0, 2, 3, 4], [0, 2, 4], [0, 2]]
    assert len(non_toxic) > 0.8 * input_df.count()
    assert (line_deduped[9002].text, line_deduped[9002].n_chars) == ("-1 -2", 5)
    assert 0.6 * len(doc_deduped) < len(mixed) < len(doc_deduped)
    assert all(row == doc_deduped[doc_id] for doc_id, row in mixed.items())
    assert encoded.keys() == mixed.keys()
    assert all(
        row.round_trips and row.toxicity == row.slot == "mine"
        for row in encoded.values()
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_handles_edge_case_corpora(spark, tiny_data, tmp_path, texts):
    rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, tiny_data, texts, 0)
    ).collect()
    assert sorted(row.doc_id - 9000 for row in rows) == list(range(min(len(texts), 10)))
    assert all(row.round_trips for row in rows)
