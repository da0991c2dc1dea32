"""Detect and mask credentials, using a random forest to filter out false positives.

A broad regex extracts every long token and assigned value as a candidate. The forest scores each
candidate on its length, character class transitions, dictionary coverage, document path and
surrounding words. The model is trained with Spark ML and compiled to a single SQL expression, so
a scan is a projection: no Python UDF, no shuffle, and no join from findings back to their text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
    split,
    struct,
    when,
)

from barolake.llm.frames import materialize, unique_column_name
from barolake.llm.training import bounded_sample

MASK = "[SECRET]"

# Matches Base64 padding but not an assignment operator.
_BASE64_PADDING = r"""(?:==?(?![\w=$*]|["']\w))?"""
# In order: a PEM private key; a password in a URL; a value after = or :; and a JSON Web Token or
# any other long run of hex or Base64 characters.
_CANDIDATE_FORMATS = (
    r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[^-]*+-----END [A-Z ]{0,16}PRIVATE KEY-----",
    r"(?<=:)[^\s:/@]{4,}+(?=@)",
    r"""(?<=[=:] ?["']?)(?![/:])[^\s"'`,;&<>()\[\]=]{6,}+""" + _BASE64_PADDING,
    r"(?<![+/-])(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|[\w+/-]{16,}+)" + _BASE64_PADDING,
)
CANDIDATE_PATTERN = rf"(?<!\w)(?=\S{{5}})(?:{'|'.join(_CANDIDATE_FORMATS)})"

# Key prefixes used by well-known issuers.
ISSUER_PREFIXES = (
    r"(AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-[\w-]{20}|xox[abprs]-"
    r"|AIza|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{30}|eyJ|-----BEGIN"
)
# Keywords that precede credentials, keywords that precede harmless values, and placeholder markers.
CREDENTIAL_WORDS = (
    "secret|token|password|passwd|pwd|passphrase|key|credentials?|auth|bearer|basic"
)
HARMLESS_WORDS = (
    r"commit|sha\d*|md5|hash|checksum|digest|etag|id|version|revision|integrity"
)
PLACEHOLDER_PATTERN = (
    r"example|your|changeme|dummy|placeholder|redacted|xxxx|\*\*\*\*|^\$\{"
)
# Paths likely to contain real credentials, and paths prone to false positives.
CONFIG_PATH_PATTERN = r"\.env|config|settings|credential|secret|\.pem$|\.key$"
SAMPLE_PATH_PATTERN = r"test|example|sample|fixture|docs?/|readme|lock"

_STEM_LENGTH = 4
_CONTEXT_CHARS = 48
# Offsets are summed in blocks of this many candidates to keep candidate-heavy texts fast.
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SecretModel:
    """A word dictionary and the forest's vote fraction as SQL over the feature struct ``f``."""

    dictionary: Sequence[str]
    votes: str


def build_corpus_dictionary(docs: DataFrame, size: int = 2_000) -> list[str]:
    """Return the ``size`` most frequent lowercase words of 4 to 24 ASCII letters in ``docs``."""
    words = regexp_extract_all(
        "text", lit(rf"(?<!\w)[a-z]{{{_STEM_LENGTH},24}}+(?!\w)"), 0
    )
    word_counts = docs.select(explode(words).alias("word")).groupBy("word").count()
    return [row.word for row in word_counts.orderBy(desc("count"), "word").take(size)]


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    trees: int = 25,
    max_depth: int = 9,
    max_findings: int = 100_000,
) -> SecretModel:
    """Train a random forest on up to ``max_findings`` labelled findings.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a ``path``, and a ``label``
    (1 for a credential, 0 for a false positive). Rows missing a value or label are ignored.
    """
    text_exprs = [
        f"coalesce({name}, '') AS {name}"
        for name in ("value", "before", "after", "path")
    ]
    valid_df = materialize(findings.selectExpr(*text_exprs, "label")).filter(
        "value != '' AND label IN (0, 1)"
    )
    features_df = (
        bounded_sample(valid_df, max_findings)
        .selectExpr(
            f"{_context_struct_sql('value', 'before', 'after', 'path')} AS c", "label"
        )
        .selectExpr(f"inline(array({_feature_struct_sql(dictionary)}))", "label")
    )
    training_df = materialize(features_df)
    feature_names = list(_feature_expressions(dictionary))
    if training_df.isEmpty():
        raise ValueError("A forest needs at least one labelled finding")
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    forest = classifier.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            training_df
        )
    )
    vote_exprs = (
        _tree_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
        for tree in forest.trees
    )
    return SecretModel(dictionary, f"({' + '.join(vote_exprs)}) / {trees}")


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Mask the credentials in ``text``, and add ``n_candidates`` and ``secrets``.

    ``secrets`` lists the ``start`` (zero-based character offset in the input text), ``length`` and
    ``score`` of each masked value, but not the value itself. ``path`` names a nullable column
    holding the document's source path. Rows are scanned independently. Null texts and texts
    without credentials are returned unchanged.
    """
    state_col = unique_column_name(docs, "scan")
    candidates = regexp_extract_all(
        coalesce("text", lit("")), lit(CANDIDATE_PATTERN), 0
    )
    source_path = coalesce(col(path).cast("string"), lit("")) if path else lit("")

    def replace_state(df: DataFrame, *fields: str) -> DataFrame:
        """Replace the state struct, using a generator so Spark evaluates each field only once."""
        fields = ", ".join(field.replace("@", f"{state_col}.") for field in fields)
        return df.withColumn(state_col, expr(f"explode(array(struct({fields})))"))

    initial_state = struct(candidates.alias("values"), source_path.alias("path"))
    candidates_df = docs.withColumn(state_col, explode(array(initial_state)))
    gaps = when(F.size(f"{state_col}.values") > 0, split("text", CANDIDATE_PATTERN))
    split_df = candidates_df.withColumn(
        state_col, explode(array(col(state_col).withField("gaps", gaps)))
    )

    # A config key is often a candidate itself, so include the previous candidate in the context.
    before_sql = "concat_ws('', get(@gaps, i - 1), get(@values, i - 1), @gaps[i])"
    contexts_sql = f"transform(@values, (v, i) -> {_context_struct_sql('v', before_sql, '@gaps[i + 1]', '@path')})"
    features_sql = (
        f"transform({contexts_sql}, c -> {_feature_struct_sql(model.dictionary)})"
    )
    scored_df = replace_state(
        split_df,
        "@values",
        "@gaps",
        f"transform({features_sql}, f -> {model.votes}) AS scores",
        "transform(@values, (v, i) -> bigint(length(@gaps[i]) + length(v))) AS strides",
    )
    block_sum_sql = _array_sum_sql(
        f"slice(@strides, b * {_BLOCK_SIZE} + 1, {_BLOCK_SIZE})"
    )
    classified_df = replace_state(
        scored_df,
        "@*",
        f"array_compact(transform(@scores, (s, i) -> if(s >= {threshold}, i, NULL))) AS hits",
        f"transform(sequence(0, int(size(@strides) / {_BLOCK_SIZE})), b -> {block_sum_sql}) AS blocks",
    )

    block_start_sql = _array_sum_sql(f"slice(@blocks, 1, int(i / {_BLOCK_SIZE}))")
    offset_in_block_sql = _array_sum_sql(
        f"slice(@strides, i - i % {_BLOCK_SIZE} + 1, i % {_BLOCK_SIZE})"
    )
    secret_sql = (
        f"struct({block_start_sql} + {offset_in_block_sql} + length(@gaps[i]) AS start, "
        "bigint(length(@values[i])) AS length, @scores[i] AS score)"
    )
    masked_value_sql = f"if(get(@scores, i) >= {threshold}, '{MASK}', get(@values, i))"
    masked_text_sql = f"array_join(transform(@gaps, (gap, i) -> concat_ws('', gap, {masked_value_sql})), '')"
    masked_df = replace_state(
        classified_df,
        f"if(size(@hits) > 0, {masked_text_sql}, text) AS text",
        "bigint(size(@values)) AS n_candidates",
        f"transform(@hits, i -> {secret_sql}) AS secrets",
    )
    output_columns = {
        name: col(state_col)[name] for name in ("text", "n_candidates", "secrets")
    }
    return masked_df.withColumns(output_columns).drop(state_col)


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0L, (total, n) -> total + n)"


def _context_struct_sql(value: str, before: str, after: str, path: str) -> str:
    return (
        f"struct({value} AS value, lower(right({before}, {_CONTEXT_CHARS})) AS before, "
        f"lower(left({after}, {_CONTEXT_CHARS})) AS after, lower({path}) AS path)"
    )


def _feature_expressions(dictionary: Sequence[str]) -> dict[str, str]:
    """Map each feature name to SQL over the struct ``c`` built by :func:`_context_struct_sql`."""

    def match_rate_sql(pattern: str) -> str:
        return f"regexp_count(c.value, r'{pattern}') / length(c.value)"

    def rlike_sql(field: str, pattern: str) -> str:
        return f"c.{field} RLIKE r'{pattern}'"

    stems = {
        stem
        for word in dictionary
        for stem in re.findall(f"(?=([a-z]{{{_STEM_LENGTH}}}))", word)
    }
    known_stems_sql = ", ".join(f"'{stem}'" for stem in ["", *sorted(stems)])
    value_stems_sql = (
        f"regexp_extract_all(lower(c.value), '(?=([a-z]{{{_STEM_LENGTH}}}))', 1)"
    )
    return {
        "length": "length(c.value)",
        "class_changes": match_rate_sql("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_changes": match_rate_sql("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_rate_sql("[a-z](?=[A-Z])"),
        "repeated_characters": match_rate_sql(r"(.)(?=\1)"),
        "digits": match_rate_sql("[0-9]"),
        "separators": match_rate_sql("[-_./]"),
        "has_issuer": rlike_sql("value", f"^({ISSUER_PREFIXES})"),
        "is_dummy": rlike_sql("value", f"(?i){PLACEHOLDER_PATTERN}"),
        "dictionary_coverage": f"size(filter({value_stems_sql}, s -> s IN ({known_stems_sql}))) / length(c.value)",
        "in_settings": rlike_sql("path", CONFIG_PATH_PATTERN),
        "in_samples": rlike_sql("path", SAMPLE_PATH_PATTERN),
        "in_url_login": rlike_sql("before", r"://[^\s/:]+:$")
        + " AND "
        + rlike_sql("after", r"^\x40"),
        "after_credential_word": rlike_sql(
            "before", rf"({CREDENTIAL_WORDS})\W{{1,6}}$"
        ),
        "after_harmless_word": rlike_sql("before", rf"({HARMLESS_WORDS})\W{{1,6}}$"),
        "is_assigned": rlike_sql("before", r"[=:] ?[\x22\x27]?$"),
        "is_called": rlike_sql("after", r"^[(\[]"),
    }


def _feature_struct_sql(dictionary: Sequence[str]) -> str:
    fields = (
        f"double({sql}) AS {name}"
        for name, sql in _feature_expressions(dictionary).items()
    )
    return f"struct({', '.join(fields)})"


def _tree_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Compile a Spark ML tree's debug string (condition, subtree, else line, subtree) to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.split()[1])))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_sql(lines, feature_names)
    _ = next(lines)
    right_sql = _tree_sql(lines, feature_names)
    return f"if(f.{feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"
