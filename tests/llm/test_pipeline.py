"""End-to-end pipeline tests, and empty-input tests for every job. The toxic terms are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    with_conflicting_columns,
    write_corpus,
)
from trastienda.llm.__main__ import CORPUS_JOBS
from trastienda.llm.corpus import read_corpus
from trastienda.sources.scratch import stage


def test_each_stage_produces_expected_output_on_synthetic_corpus(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [f"{generate_random_text(rng, 100)}." for _ in range(210)]
    texts_by_category = {
        "clean": clean_texts,
        "copy": [
            clean_texts[0],
            clean_texts[1].replace(" ", "  "),
            f"Preface {clean_texts[2]}",
        ],
        "junk": [*EDGE_CASE_TEXTS, " | ".join(generate_random_text(rng, 50).split())],
        "toxic": [
            f"{generate_random_text(rng, 97)} grobnik snarfle vexwort."
            for _ in range(30)
        ],
    }
    examples = [
        (category, text)
        for category, texts in texts_by_category.items()
        for text in texts
    ]
    rows = [
        (doc_id, text, None, ["a", None][doc_id % 2], None)
        for doc_id, (_, text) in enumerate(examples)
    ]
    labels = [
        (doc_id, int(category != "junk"), int(category == "toxic"))
        for doc_id, (category, _) in enumerate(examples)
    ]
    data_dir = write_corpus(spark, tmp_path, documents=rows, labels=labels[::2])

    docs_df = with_conflicting_columns(
        read_corpus(spark, data_dir, "documents"),
        "score",
        "kept",
        "component_id",
        "a.b",
    )
    input_columns, results = docs_df.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(transform(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    ids_by_stage = [sorted(row.doc_id for row in result) for result in results]
    assert ids_by_stage[:3] == [list(range(222)), list(range(213)), list(range(210))]
    assert Counter(row.source for row in results[3]) == {"a": 150, None: 60}
    assert ids_by_stage[4] == ids_by_stage[3] and all(
        row.round_trip and row.n_tokens > 100 for row in results[4]
    )


@pytest.mark.parametrize(
    "job", [*CORPUS_JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(spark, tmp_path)).collect() == []
