"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.secret_scan import SecretScanner
from tallyworks.llm.starters.findings import labelled_findings
from tallyworks.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_executed_plan

HEX_TOKEN = random.Random(1).randbytes(20).hex()
ALPHANUMERIC_TOKEN = "".join(
    random.Random(2).choices(string.ascii_letters + string.digits, k=36)
)


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    return SecretScanner.train(labelled_findings(spark))


def test_precision_and_recall_on_holdout_set(spark, scanner):
    holdout_df = labelled_findings(spark, 1000, seed=1).withColumn(
        "text", F.concat("before", "candidate", "after")
    )
    rows = scanner.scan(holdout_df, path="path").collect()
    flagged_labels = [
        row.is_secret
        for row in rows
        if any(finding.is_secret for finding in row.findings)
    ]
    assert sum(flagged_labels) / len(flagged_labels) > 0.95
    assert sum(flagged_labels) / sum(row.is_secret for row in rows) > 0.95


def test_redacts_unquoted_values_regardless_of_whitespace(spark, scanner):
    # Synthetic config snippets, filled in with a fake password and key.
    config_templates = [
        "password: {}",
        "password = {}\n",
        "password:{}",
        "password =\t{}",
        "password:" + " " * 30 + "{}",
    ]
    config_templates += [
        "db: password: {}",
        "env: DB_PASSWORD={}",
        "user: administrator\npassword: {}\nmode: production",
    ]
    delimited_templates = ["url: https://bob:{} x", "keys: [{}]", "token: `{}`"]
    secrets = [(template, "Xk93mPq2aB7z") for template in config_templates] + [
        (template, f"ghp_{ALPHANUMERIC_TOKEN}") for template in delimited_templates
    ]
    secrets.append(
        (
            "key: {}",
            f"-----BEGIN PRIVATE KEY-----\n{ALPHANUMERIC_TOKEN}\n-----END PRIVATE KEY-----",
        )
    )
    non_secrets = [
        "password: your_password_here",
        "password = ${DB_PASSWORD}",
        "Note: everything",
        "at https://host.org",
    ]
    rows = collect_sorted_by_id(
        scanner.scan(
            documents(
                spark,
                [template.format(value) for template, value in secrets] + non_secrets,
            )
        )
    )
    assert [row.redacted_text for row in rows] == [
        template.format("[SECRET]") for template, _ in secrets
    ] + non_secrets
    spans = [
        finding[:2] for row in rows for finding in row.findings if finding.is_secret
    ]
    assert spans == [(template.index("{}"), len(value)) for template, value in secrets]


def test_redacts_secrets_without_false_positives(spark, scanner):
    pem_block = "\n".join(
        [
            "-----BEGIN RSA PRIVATE KEY-----",
            ALPHANUMERIC_TOKEN,
            ALPHANUMERIC_TOKEN[::-1],
            "-----END RSA PRIVATE KEY-----",
        ]
    )
    secrets = [
        ('é token = "{}" é', HEX_TOKEN),
        ("use {} here", f"ghp_{ALPHANUMERIC_TOKEN}"),
        ("DB_PASSWORD={}\n", ALPHANUMERIC_TOKEN[:14]),
    ]
    secrets.append(("{}", pem_block))
    non_secrets = [
        f"commit {HEX_TOKEN}",
        'api_key = "your_api_key_here"',
        "an AbstractConnectionFactoryProvider",
    ]
    non_secrets += [
        "Donaudampfschifffahrtsgesellschaft",
        f'token = "{"x" * 32}"',
        "see /usr/local/lib/python3/packages",
    ]
    rows = collect_sorted_by_id(
        scanner.scan(
            documents(
                spark,
                [template.format(value) for template, value in secrets] + non_secrets,
            )
        )
    )
    assert [row.redacted_text for row in rows] == [
        template.format("[SECRET]") for template, _ in secrets
    ] + non_secrets
    assert all(len(row.findings) == 1 for row in rows)
    assert [row.findings[0][:2] for row in rows[:4]] == [
        (template.index("{}"), len(value)) for template, value in secrets
    ]


def test_file_path_affects_classification(spark, scanner):
    paths = ["config/prod.yaml", "tests/test_api.py", None]
    docs = make_df(spark, "doc_id INT, path STRING", enumerate(paths)).withColumn(
        "text", F.lit(f'secret: "{HEX_TOKEN}"')
    )
    assert [
        row.findings[0].is_secret
        for row in collect_sorted_by_id(scanner.scan(docs, path="path"))
    ] == [True, False, True]


def test_scan_handles_edge_cases(spark, scanner):
    multi_secret_text = "".join(
        f"{generate_text(random.Random(n), 5)} token={HEX_TOKEN} " for n in range(3000)
    )
    texts = [*EDGE_CASE_TEXTS, "a" * 200_000, multi_secret_text, multi_secret_text]
    docs = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "1 AS scanned", "2 AS features"
    )
    rows = collect_sorted_by_id(scanner.scan(docs))
    assert [row.redacted_text for row in rows] == [
        text and text.replace(HEX_TOKEN, "[SECRET]") for text in texts
    ]
    assert [finding.start for finding in rows[-1].findings] == [
        match.start() for match in re.finditer(HEX_TOKEN, multi_secret_text)
    ]
    assert (rows[0].findings, rows[0].scanned, rows[0].features) == ([], 1, 2)
    assert_conflicting_columns_preserved(rows)
    assert scanner.scan(documents(spark, [])).isEmpty()


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both"):
        SecretScanner.train(labelled_findings(spark, 50).filter("is_secret"))


def test_query_redacts_only_sample_tokens(spark, sample_tables):
    result = queries.redacted_secrets(spark, sample_tables)
    assert not re.search("Python|Arrow", get_executed_plan(result))
    texts = [
        doc.text for doc in collect_sorted_by_id(DOCUMENTS.read(spark, sample_tables))
    ]
    expected = [
        re.sub('(?i)(?<=token = ")[0-9a-f]{40}', "[SECRET]", text) for text in texts
    ]
    assert [row.text for row in collect_sorted_by_id(result)] == expected != texts
