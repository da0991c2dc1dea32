"""Tests for secret masking and false positives. All credentials here are synthetic."""

import random
import string

import pytest

from barolake.llm.secret_examples import generate_synthetic_findings
from barolake.llm.secret_scan import (
    MASK,
    build_corpus_dictionary,
    fit_secret_forest,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, text, add_conflicting_columns
from tests.support import sort_nulls_first, rows

DICTIONARY = (
    "abstract factory request handler connection manager window report value".split()
)
HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits
RNG = random.Random(0)


def random_string(alphabet: str, length: int) -> str:
    return "".join(RNG.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_forest(generate_synthetic_findings(spark, DICTIONARY), DICTIONARY)


def test_masks_unseen_credentials_without_false_positives(spark, model):
    pem = "-----{0} RSA PRIVATE KEY-----"
    secrets = [
        ('é token = "{}"### more', random_string(HEX, 40)),
        ("use password={} now", random_string(HEX, 18)),
        ('{{"password": "{}"}}', "Sunshine2019!"),
        (
            "it was {}, I think",
            "AKIA" + random_string(string.ascii_uppercase + "234567", 16),
        ),
        ("clone with {}", "ghp_" + random_string(MIXED, 36)),
        ("AWS_SECRET_ACCESS_KEY={}\n", random_string(MIXED + "+/", 40)),
        ("Authorization: Bearer {}", random_string(MIXED, 32)),
        ("mysql://root:{}@db.example/x", random_string(MIXED, 14)),
        (
            "see\n{}\n",
            f"{pem.format('BEGIN')}\n{random_string(MIXED, 64)}\n{pem.format('END')}",
        ),
    ]
    non_secrets = [
        f"fixed in commit {random_string(HEX, 40)}",
        f'sha256 = "{random_string(HEX, 64)}"',
        "new AbstractConnectionManagerFactory()",
        "order 4785380592391139 of 152.143.123.131",
        "password = your_password_here",
        "api_key: xxxxxxxxxxxxxxxxxxxx",
        "token = request.handler.value(1)",
        "Note: Donaudampfschifffahrtsgesellschaft",
        "https://site.example/report/2024/window-manager",
    ]
    contents = [template.format(value) for template, value in secrets] + non_secrets
    scanned = scan_secrets(documents(spark, list(enumerate(contents))), model, "source")
    expected = [
        (template.format(MASK), [template.format("\0").index("\0")], [len(value)])
        for template, value in secrets
    ] + [(content, [], []) for content in non_secrets]
    actual = rows(scanned, "doc_id", "text", "secrets.start", "secrets.length")
    assert [row[1:] for row in actual] == expected


def test_offsets_are_correct_with_many_candidates(spark, model):
    values = [random_string(HEX, 32) for _ in range(1_500)]
    content = "".join(
        f"{'commit ' if n % 3 else 'secret='}{v}\n" for n, v in enumerate(values)
    )
    (result,) = scan_secrets(documents(spark, [(1, content)]), model).collect()
    assert [
        content[start : start + length] for start, length, _ in result.secrets
    ] == values[::3]
    assert (result.n_candidates, result.text.count(MASK)) == (1_500, 500)


def test_learns_path_features_from_custom_findings(spark):
    findings = [
        (random_string(HEX, 32), "token=", None, path, label)
        for path, label in [("app/config.py", 1), ("tests/data.py", 0), (None, None)]
        * 20
    ]
    schema = "value string, before string, after string, path string, label int"
    model = fit_secret_forest(spark.createDataFrame(findings, schema), [], trees=5)
    content = f"token={random_string(HEX, 32)}"
    docs = documents(
        spark, [(1, content, "prod/settings.py"), (2, content, "test_x.py")]
    )
    assert rows(scan_secrets(docs, model, "source"), "doc_id", "text") == [
        (1, f"token={MASK}"),
        (2, content),
    ]


def test_dictionary_contains_most_frequent_words(spark):
    docs = documents(
        spark, [(1, "rain rain wind sun Hail"), (2, "snow wind rain"), (3, None)]
    )
    assert build_corpus_dictionary(docs, 2) == ["rain", "wind"]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model):
    docs = spark.range(3).selectExpr("id AS doc_id", f"'{text(1, 5)}' || id AS text")
    plan = scan_secrets(docs, model)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_edge_case_rows_are_unchanged(spark, model):
    scanned = scan_secrets(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model, "source"
    )
    expected = sort_nulls_first((*row, [], "extra") for row in EDGE_CASE_ROWS)
    assert rows(scanned, "doc_id", "text", "secrets", "scan") == expected
