"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the dataset directory containing
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns, regardless of their names.

All stages treat null text as empty, process text without truncation, pass through nulls in other
columns, and return no rows for empty input. Duplicate rows are treated identically, except in the
second stage, which deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from barolake.llm import packing, queries
from barolake.llm.decontamination import mark_leaks
from barolake.llm.frames import materialize
from barolake.llm.jaccard_join import JaccardJoin


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents ranked below the quantile threshold that separates bad labels from good ones.

    Tied documents are kept or dropped together. If none is labelled bad, all are kept.
    """
    ranked = queries.with_strength(_wrap_rows(docs), sf_dir)
    return ranked.filter(
        col("strength") >= queries.fit_quality_threshold(ranked, sf_dir)
    ).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and all empty texts form a single cluster.
    """
    return JaccardJoin(docs).one_per_class()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = mark_leaks(_wrap_rows(docs), queries.load(spark, sf_dir, "benchmark"))
    return flagged.filter("NOT contaminated").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    scanned = queries.with_secrets_masked(
        _wrap_rows(docs).withColumn("source", col("row.source"))
    )
    masked = col("row").withField("text", col("text"))
    masked = masked.withField(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
    row = when(size("secrets") > 0, masked).otherwise(col("row"))
    return scanned.select(inline(array(row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a training sequence."""
    packed = packing.pack_chunks(
        queries.build_token_chunks(docs), queries.SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet for the next."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
