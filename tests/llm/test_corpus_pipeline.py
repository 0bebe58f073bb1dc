"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tarnhouse.llm.queries import read_table
from tarnhouse.runtime.scratch import materialize
from tests.llm import brute
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import extract_readme_example


def test_each_stage_produces_expected_output(spark, sample_dir, sample_labels):
    input_df = docs_df = read_table(spark, sample_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(
            sorted(map(tuple, docs_df.select("doc_id", "text").collect()))
        )
    filtered, deduplicated, trimmed, mixed = stage_outputs

    filtered_by_id = dict(filtered)
    misclassified_ids = [
        doc_id
        for doc_id, label in sample_labels.items()
        if label["quality"] != (doc_id in filtered_by_id)
    ]
    assert len(misclassified_ids) <= 0.01 * len(sample_labels)
    assert deduplicated == sorted(
        (doc_id, filtered_by_id[doc_id])
        for doc_id in {row[2] for row in brute.find_near_duplicate_groups(filtered)}
    )
    span_results = brute.find_repeated_spans(deduplicated, 200)
    assert trimmed == [
        (doc_id, brute.remove_spans(filtered_by_id[doc_id], spans))
        for doc_id, spans, remaining in span_results
        if remaining
    ]
    assert set(mixed) < set(trimmed) and max(Counter(mixed).values()) > 1
    assert docs_df.filter("n_chars != length(text)").count() == 0

    packed_df = corpus_pipeline.pack(spark, docs_df, sample_dir)
    assert sorted(row.doc_id for row in packed_df.filter("piece = 0").collect()) == [
        doc_id for doc_id, _ in mixed
    ]


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    docs_df = documents(
        spark, make_edge_case_rows(), "score", "key", "copy"
    ).selectExpr(
        "*",
        "string(null) AS lang",
        "if(doc_id > 9005, 'web', null) AS source",
        "bigint(null) AS n_chars",
    )
    for name, input_df in {"odd": docs_df, "empty": docs_df.limit(0)}.items():
        input_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        input_df.selectExpr("doc_id", "1 AS quality").write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
        assert corpus_pipeline.run(spark, str(tmp_path / name)).isEmpty() == (
            name == "empty"
        )


def test_readme_example_runs(spark, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n, 30)) for n in range(20)])
    docs_df.selectExpr("*", "'web' AS source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    exec(
        extract_readme_example("Preparing training text").replace(
            "/data/corpus", str(tmp_path)
        ),
        {"spark": spark},
    )
    assert not spark.read.parquet(str(tmp_path / "sequences")).isEmpty()
