import random

import pytest

from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.near_duplicates import find_near_duplicates
from tallyworks.llm.quality import apply_rules
from tallyworks.llm.repeated_spans import remove_repeated_spans
from tallyworks.llm.sentence_pieces import PieceTokenizer
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.operators.test_recovery import simulate_shuffle_output_loss
from tests.support import assert_rows, collect_rows

OPERATORS = {
    "quality": lambda docs: apply_rules(docs).select("doc_id", "kept"),
    "lines": lambda docs: remove_repeated_lines(docs).select(
        "doc_id", "n_removed_lines"
    ),
    "documents": lambda docs: find_near_duplicates(docs).select(
        "doc_id", "component_id"
    ),
    "passages": lambda docs: remove_repeated_spans(docs).select("doc_id", "kept_bytes"),
    "benchmark": lambda docs: find_contamination(
        docs, docs.toDF("item_id", "text")
    ).select("doc_id", "item_ids"),
    "tokens": lambda docs: PieceTokenizer.load(docs.sparkSession)
    .encode(docs)
    .select("doc_id", "token_ids"),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_operators_tolerate_invalid_utf8_and_shuffle_output_loss(
    spark, as_if_large, operator
):
    rng = random.Random(0)
    original = generate_text(rng, 200)
    docs = documents(spark, [apply_random_edits(rng, original, 1) for _ in range(4)])
    # Deliberately wrap each text in invalid UTF-8 bytes.
    result = OPERATORS[operator](
        docs.selectExpr(
            "doc_id", "string(concat(X'FFC3', binary(text), X'E282')) AS text"
        )
    )
    baseline_rows = collect_rows(result)
    assert len(baseline_rows) == 4 and simulate_shuffle_output_loss(spark) > 0
    assert_rows(result, baseline_rows)
