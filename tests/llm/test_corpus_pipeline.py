"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    assert_contiguous_packing,
    documents,
    prose,
)
from tests.support import make_df, collect_tuples

CLEAN_DOCUMENTS = [
    (i, prose(i, 300, lang), lang, "web", 0) for i, lang in enumerate([*SYLLABLES] * 15)
]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases(spark, name, stage, rows):
    result_df = stage(spark, documents(spark, rows), "unused")
    actual = collect_tuples(result_df)
    assert bool(actual) == bool(rows)
    if name == STAGES[-1][0]:
        assert Counter(row[0] for row in actual if row[1] == 0) == Counter(
            row[0] for row in rows
        )
    else:
        assert result_df.columns == DOCUMENT_COLUMNS and set(actual) <= set(rows)


def test_pipeline_applies_all_stages(spark, tmp_path):
    dirty_rows = [
        (100, "Это совсем другой язык. " * 20, None, "web", 0),
        (101, "404 !!!", "en", "web", 0),
        (102, CLEAN_DOCUMENTS[0][1], "en", "web", 0),
        (103, CLEAN_DOCUMENTS[3][1].upper().replace(" ", "\n"), "en", "web", 0),
    ]
    make_df(spark, DOCUMENT_SCHEMA, *CLEAN_DOCUMENTS, *dirty_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    copies = Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
    assert set(copies) == {*range(1, len(CLEAN_DOCUMENTS)), 102}
    assert (
        set(copies.values()) == {1, 2}
        and abs(copies.total() - 1.5 * len(CLEAN_DOCUMENTS)) <= 0.5
    )
    assert assert_contiguous_packing(packed_df, 2048) < copies.total()
