"""Queries that run each operator with production settings, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from barolake.llm import packing, quality_ranking
from barolake.llm.chat_format import format_chats
from barolake.llm.decontamination import mark_leaks
from barolake.llm.frames import text_bytes
from barolake.llm.host_rules import apply_host_rules
from barolake.llm.jaccard_join import JaccardJoin
from barolake.llm.secret_examples import generate_synthetic_findings
from barolake.llm.secret_scan import (
    build_corpus_dictionary,
    fit_secret_forest,
    scan_secrets,
)
from barolake.llm.substring_dedup import deduplicate_substrings
from barolake.llm.token_counts import count_prefix_tokens
from barolake.llm.toxicity import fit_toxicity, score_toxicity
from barolake.llm.vocabulary import read_tokenizer
from barolake.session import set_aside

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1_024
MIN_TOXICITY = 0.5
MIN_QUALITY = 0.7
# For each label, the number of folds and the fold held out from training.
HELD_OUT_FOLDS = {"toxic": (5, 0), "quality": (4, 2)}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset's ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(label: str) -> Column:
    """Flag documents that are held out to evaluate the model for ``label``."""
    n_folds, held_out_fold = HELD_OUT_FOLDS[label]
    return (crc32(col("doc_id").cast("string")) % n_folds == held_out_fold).alias(
        "held_out"
    )


def load_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Load one label column, aliased to ``label``, excluding held-out documents."""
    labels = load(spark, data_dir, "labels").filter(~held_out(label))
    return labels.select("doc_id", col(label).alias("label"))


def with_strength(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``strength`` to ``docs`` using a ranking model fitted on the dataset's quality labels."""
    spark = docs.sparkSession
    pairs = quality_ranking.preferences_from_labels(
        load_training_labels(spark, data_dir, "quality")
    )
    weights = quality_ranking.fit_ranking(load(spark, data_dir, "documents"), pairs)
    return quality_ranking.rank(docs, weights)


def fit_quality_threshold(ranked: DataFrame, data_dir: str) -> float:
    """Return the strength at the quantile of ``ranked`` that best separates the quality labels."""
    labels = load_training_labels(ranked.sparkSession, data_dir, "quality")
    distribution = quality_ranking.StrengthDistribution(ranked, labels)
    return distribution.quantile(distribution.best_share())


def with_secrets_masked(docs: DataFrame) -> DataFrame:
    """Mask secrets using the corpus dictionary and a forest trained on synthetic findings."""
    dictionary = build_corpus_dictionary(docs)
    model = fit_secret_forest(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )
    return scan_secrets(docs, model, path="source")


def build_token_chunks(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into chunks that fit a training sequence, with token ids and a checksum."""
    tokenizer = read_tokenizer(PACKING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans; return word counts and a hash of the remaining text."""
    deduplicated = deduplicate_substrings(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled examples."""
    docs = load(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    )
    predicted = (col("score") >= MIN_TOXICITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out("toxic"), "score", predicted, "evidence")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether both it and its host pass the rules."""
    return apply_host_rules(load(spark, data_dir, "documents"), host="source").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_failure_rate", "host_rejected"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    chunks = build_token_chunks(load(spark, data_dir, "documents"))
    return packing.pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit the token limit."""
    docs = load(spark, data_dir, "documents")
    return count_prefix_tokens(
        docs, read_tokenizer(COUNTING_TOKENIZER), TOKEN_LIMIT
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "chars_in_budget",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing the items and their positions."""
    flagged = mark_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "leaks")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, calibrated to 0.7 at the acceptance threshold."""
    docs = load(spark, data_dir, "documents")
    ranked = set_aside(with_strength(docs, data_dir).select("doc_id", "strength"))
    threshold = fit_quality_threshold(ranked, data_dir)
    score = quality_ranking.quality_score(col("strength"), threshold, MIN_QUALITY)
    predicted = (score >= MIN_QUALITY).cast("int").alias("predicted")
    return ranked.select(
        "doc_id", held_out("quality"), score.alias("score"), predicted, "strength"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the credentials in each document and report their positions."""
    scanned = with_secrets_masked(load(spark, data_dir, "documents"))
    n_secrets = size("secrets").cast("long").alias("n_secrets")
    return scanned.select("doc_id", "n_candidates", n_secrets, "secrets", "text")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML with valid roles, and report the repairs applied."""
    return format_chats(load(spark, data_dir, "conversations"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count at Jaccard similarity >= 0.8."""
    return JaccardJoin(load(spark, data_dir, "documents")).classes()
