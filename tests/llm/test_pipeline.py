import random

import pytest

import corpus_pipeline
from tallyworks.llm.frames import store
from tallyworks.llm.sentence_pieces import PieceTokenizer
from tallyworks.llm.tables import BENCHMARK, DOCUMENTS
from tallyworks.sources.tables import table_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

RNG = random.Random(11)
ITEM, FOOTER, ARTICLE, OTHER, LONG = (
    generate_text(RNG, num_words) for num_words in (20, 15, 200, 120, 30_000)
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_df(spark, "item_id BIGINT, text STRING", [(1, ITEM)]).write.parquet(
        table_path(str(tmp_path), BENCHMARK)
    )
    return str(tmp_path)


def table(spark, rows):
    return make_df(
        spark,
        DOCUMENTS.ddl,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
    )


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, folder):
    rewrapped = "\n".join(
        " ".join(ARTICLE.split()[i : i + 20]) for i in range(0, 200, 20)
    )
    rows = [
        (1, f"{ARTICLE}\n{FOOTER}"),
        (2, f"{FOOTER}\n{OTHER}"),
        (2, f"{FOOTER}\n{OTHER}"),
        (None, LONG),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, "buy now " * 60),
        (6, ARTICLE),
        (7, rewrapped),
        (8, f"{generate_text(RNG, 80)} {ITEM}"),
    ]
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "'mine' AS kept", "'mine' AS n_words"
    )
    expected_dtypes, remaining_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        remaining_ids[name] = [row.doc_id for row in collect_sorted_by_id(docs)]
    assert remaining_ids == {
        "quality_rules": [1, 2, 2, 6, 7, 8, None],
        "line_dedup": [1, 2, 2, 7, 8, None],
        "near_dedup": [1, 2, 8, None],
        "decontamination": [1, 2, None],
    }
    texts = [f"{ARTICLE}\n{FOOTER}", OTHER, LONG]
    assert [
        (row.text, row.n_chars, row.kept) for row in collect_sorted_by_id(docs)
    ] == [(text, len(text), "mine") for text in texts]
    assert_conflicting_columns_preserved(docs.collect())
    decoded_rows = collect_sorted_by_id(
        PieceTokenizer.load(spark).decode(
            corpus_pipeline.tokenization(spark, docs, folder)
        )
    )
    assert [(row.decoded, row.lossless) for row in decoded_rows] == [
        (text, True) for text in texts
    ]


def test_each_stage_handles_null_and_empty_texts(spark, folder):
    docs = table(spark, [(1, None), (2, ""), (None, None)])
    assert [
        stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0, 3, 3, 3, 3]


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, []).write.parquet(DOCUMENTS.path(folder))
    assert corpus_pipeline.run(spark, folder).collect() == []
