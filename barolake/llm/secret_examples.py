"""Labelled findings for training the secret scanner until a team has its own triaged findings.

Every value is synthetic: it is derived from a row number and follows its type's published format.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    pmod,
    size,
    split,
    when,
)

from barolake.functions.columns import evaluate_once

# Templates for the context around a value; # is the placeholder for the value.
_PASSWORD_TEMPLATES = (
    "password=#",
    'password = "#"',
    "DB_PASSWORD=#",
    "passwd: #",
    '"password": "#",',
)
_TOKEN_TEMPLATES = (
    'token = "#"',
    "api_key: #",
    "SECRET_KEY='#'",
    "client_secret=#",
    '"apiKey": "#",',
    "https://api.example/v1?access_token=#",
)
_HEADER_TEMPLATES = (
    "Authorization: Bearer #",
    "Authorization: Basic #",
    "with the token #",
)
_LOGIN_URL_TEMPLATES = (
    "postgres://app:#@db.example/main",
    "https://deploy:#@git.example",
)
_IDENTIFIER_TEMPLATES = (
    "commit #",
    "sha256: #",
    'checksum = "#"',
    "md5=#",
    '"id": "#",',
    "request_id=#",
    'ETag: "#"',
    "integrity #",
)
_CONFIG_TEMPLATES = (
    "name: #",
    'title = "#"',
    "Note: #",
    "https://shop.example/list?page=#",
)
_CALL_TEMPLATES = "token = #()", "password = #['db']", "key: #(user)"
_PROSE_TEMPLATES = "#", "#,", "#.", "(#)", "\n#"
_CREDENTIAL_TEMPLATES = _PASSWORD_TEMPLATES + _TOKEN_TEMPLATES
_MIXED_TEMPLATES = (
    _PROSE_TEMPLATES * 3 + _CONFIG_TEMPLATES + _TOKEN_TEMPLATES + _HEADER_TEMPLATES
)

_CONFIG_PATHS = ".env", "config/settings.yml", "deploy/credentials.json"
_SAMPLE_PATHS = "tests/test_login.py", "docs/readme.md", "package-lock.json"
_OTHER_PATHS = "", "", "", "src/main.py", "forum.example/thread/12", "crawl"
_FALLBACK_WORDS = (
    "weather",
    "station",
    "morning",
    "river",
    "service",
    "house",
    "number",
    "light",
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], n_per_type: int = 300
) -> DataFrame:
    """Generate ``n_per_type`` findings for each type of credential and false positive.

    Words in the values and their context are drawn from ``dictionary``. The output has the columns
    that :func:`~barolake.llm.secret_scan.fit_secret_forest` expects.
    """
    lexicon = split(lit(" ".join([*dictionary, *_FALLBACK_WORDS])), " ")
    specs = _build_finding_specs()
    row_ids = spark.range(n_per_type * len(specs), numPartitions=1)
    seed_data = row_ids.withColumn("lexicon", evaluate_once(lexicon)).withColumns(
        {
            "kind": (col("id") % len(specs)).cast("int"),
            "n": pmod(F.hash("id"), lit(1_000)),
            "hex": expr("sha2(string(id), 512)"),
            "b64": expr(
                r"translate(base64(unhex(sha2(string(-id), 512))), '\r\n=', '')"
            ),
            **{
                f"w{slot}": _choose_by_hash(col("lexicon"), f"word {slot}")
                for slot in range(6)
            },
        }
    )
    seed_data = seed_data.selectExpr(
        "*",
        "translate(b64, '+/', '') AS mixed",
        "translate(hex, 'abcdef', '') AS digits",
    )

    def choose_by_kind(choices) -> Column:
        return array(*choices)[col("kind")]

    label = choose_by_kind(lit(label) for label, _, _ in specs)
    templates = choose_by_kind(
        split(lit("|".join(templates)), r"\|") for _, _, templates in specs
    )
    context = split(_choose_by_hash(templates, "frame"), "#")
    likely_paths = when(label == 1, lit([*_CONFIG_PATHS])).otherwise(
        lit([*_SAMPLE_PATHS])
    )
    paths = concat(
        likely_paths, lit([*_CONFIG_PATHS, *_SAMPLE_PATHS, *_OTHER_PATHS * 2])
    )
    return seed_data.select(
        choose_by_kind(expr(value_sql) for _, value_sql, _ in specs).alias("value"),
        concat_ws(" ", "w4", context[0]).alias("before"),
        concat_ws(" ", context[1], "w5").alias("after"),
        _choose_by_hash(paths, "path").alias("path"),
        label.alias("label"),
    )


def _build_finding_specs() -> list[tuple[int, str, tuple[str, ...]]]:
    """Return the label, SQL value expression and context templates for each finding type."""
    hexadecimal = "left(hex, 12 + n % 53)"
    alphanumeric = "left(mixed, 12 + n % 45)"
    base64 = "left(b64, 22 + n % 60) || left('==', n % 3)"
    uuid = "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})(.*)', '$1-$2-$3-$4-$5')"
    prefix = "elt(1 + n % 6, 'ghp_', 'sk_live_', 'AIza', 'glpat-', 'sk-', 'hf_')"
    jwt = "concat('eyJ', left(mixed, 30), '.eyJ', right(mixed, 40), '.', left(hex, 43))"
    pem_marker = "concat('-----', '{}', ' PRIVATE KEY-----')"
    weak_password = (
        "elt(1 + n % 2, w0, initcap(w0)) || left(digits, 1 + n % 5) || left('!', n % 3)"
    )
    placeholder = (
        "elt(1 + n % 6, 'your_' || w0 || '_here', repeat('x', 8 + n % 30), 'changeme',"
        "'${' || upper(w0) || '}', repeat('*', 6 + n % 9), upper(left(mixed, 13)) || 'EXAMPLE')"
    )
    auth_templates = _CREDENTIAL_TEMPLATES + _HEADER_TEMPLATES
    benign_templates = _IDENTIFIER_TEMPLATES + _PROSE_TEMPLATES
    return [
        (1, "'AKIA' || upper(left(mixed, 16))", _MIXED_TEMPLATES),
        (1, f"{prefix} || left(mixed, 30 + n % 11)", _MIXED_TEMPLATES),
        (
            1,
            "concat_ws('-', 'xoxb', left(digits, 12), left(mixed, 24))",
            _MIXED_TEMPLATES,
        ),
        (1, jwt, _MIXED_TEMPLATES),
        (
            1,
            rf"concat_ws('\n', {pem_marker.format('BEGIN')}, b64, {pem_marker.format('END')})",
            _MIXED_TEMPLATES,
        ),
        (1, hexadecimal, auth_templates),
        (1, f"upper({hexadecimal})", auth_templates),
        (1, alphanumeric, auth_templates + _LOGIN_URL_TEMPLATES),
        (1, base64, auth_templates),
        (1, uuid, _TOKEN_TEMPLATES),
        (1, weak_password, _PASSWORD_TEMPLATES + _LOGIN_URL_TEMPLATES),
        (0, hexadecimal, benign_templates + _CONFIG_TEMPLATES),
        (0, f"upper({hexadecimal})", benign_templates),
        (0, alphanumeric, benign_templates),
        (0, base64, benign_templates),
        (0, uuid, benign_templates + _CONFIG_TEMPLATES),
        (0, weak_password, _CONFIG_TEMPLATES + _IDENTIFIER_TEMPLATES),
        (0, "left(digits, 10 + n % 12)", benign_templates + _CONFIG_TEMPLATES),
        (
            0,
            "concat_ws('-', left(digits, 4), n % 12, n % 28, right(digits, 6))",
            benign_templates,
        ),
        (0, "concat(w0, w1, w2)", _MIXED_TEMPLATES),
        (
            0,
            "elt(1 + n % 2, upper(concat(w0, w1, w2)), initcap(concat(w0, w1, w2)))",
            _MIXED_TEMPLATES,
        ),
        (0, "reverse(concat(w0, w1, w2))", _PROSE_TEMPLATES + _CONFIG_TEMPLATES),
        (
            0,
            "concat(w0, initcap(w1), initcap(w2), left(digits, n % 3))",
            _PROSE_TEMPLATES + _CALL_TEMPLATES,
        ),
        (
            0,
            "concat_ws(elt(1 + n % 3, '_', '-', '.'), w0, w1, w2)",
            _MIXED_TEMPLATES + _CALL_TEMPLATES,
        ),
        (0, "upper(concat_ws('_', w0, w1, w2))", _MIXED_TEMPLATES),
        (
            0,
            "concat_ws('/', w0, w1, left(digits, n % 6), w2, w3)",
            _PROSE_TEMPLATES + _CONFIG_TEMPLATES,
        ),
        (
            0,
            "w0",
            _CONFIG_TEMPLATES
            + _CALL_TEMPLATES
            + ("the key: #", "mailto:#@mail.example"),
        ),
        (
            0,
            placeholder,
            _CREDENTIAL_TEMPLATES + _LOGIN_URL_TEMPLATES + _HEADER_TEMPLATES,
        ),
    ]


def _choose_by_hash(choices: Column, salt: str) -> Column:
    return get(choices, pmod(F.hash("id", lit(salt)), size(choices)))
