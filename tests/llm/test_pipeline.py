"""Test the corpus pipeline on a small corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows, table

ITEM = prose(5000, 40)
ORIGINAL = prose(6000, 300)
# Every tenth labelled document contains synthetic toxic words.
LABELLED = [
    (n, f"{prose(n, 80)} {'zorga zorgu zorgi' * (n % 10 == 0)}")
    for n in range(100, 300)
]
SYNTHETIC_DOCUMENTS = [
    (1, f"{ORIGINAL}\nshared footer line"),
    (2, f"{prose(2, 50)}\nShared footer line"),
    (3, f"{ORIGINAL}\nshared footer line"),
    # Near-duplicate with different line breaks, so only the document-level join can detect it.
    (
        4,
        "\n".join(
            " ".join(apply_random_edits(ORIGINAL, 1, 2).split()[start : start + 60])
            for start in range(0, 360, 60)
        ),
    ),
    (5, f"{prose(5, 90)} {apply_random_edits(ITEM, 1, 5)} {prose(55, 90)}"),
    (6, f"zorgos {prose(6, 70)} zorgum zorgest"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark, LABELLED + SYNTHETIC_DOCUMENTS + edge_case_rows()
    ).selectExpr("*", "cast(length(text) AS long) AS n_chars")
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [(n, 1, int(n % 10 == 0)) for n, _ in LABELLED]
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    docs, removed_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        stage_output = spark.read.parquet(str(tmp_path / name))
        assert stage_output.dtypes == docs.dtypes
        removed_ids[name] = {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in stage_output.collect()
        }
        docs = stage_output
    toxic_ids = {6, *range(100, 300, 10)}
    assert removed_ids == {
        "toxicity": toxic_ids,
        "line_dedup": {3, None},
        "near_duplicates": {4},
        "decontamination": {5},
    }
    assert collect_sorted_rows(docs.filter("doc_id = 2"), "text", "n_chars") == [
        (prose(2, 50), len(prose(2, 50)))
    ]
    assert collect_sorted_rows(docs.select(*CONFLICTING_COLUMNS).distinct()) == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ]

    packed = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(
        packed.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")
    assert packed.filter(
        "offset + length > 4096 OR octet_length(ids) != 4 * length"
    ).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_table(spark, folder, name, stage):
    assert (
        stage(
            spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder
        ).collect()
        == []
    )
