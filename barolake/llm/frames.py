"""Helpers for running batched text kernels on DataFrames and materializing the results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barolake.llm.arrays import run_offsets
from barolake.session import set_aside, setting, ship_package

# A kernel takes a list of UTF-8 texts plus one Arrow array per additional input column, and returns
# its output columns. Each call receives about CHUNK_BYTES of text, or a single longer text.
Kernel = Callable[..., Sequence]
CHUNK_BYTES = 1 << 20

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_python_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and reduce the Arrow batch size unless it is already set.

    Both the JVM and the Python worker hold several off-heap copies of each batch. At Spark's default
    of 64 MB, which long texts always reach, that adds up to hundreds of megabytes per core.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 3 * CHUNK_BYTES)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def annotate(
    docs_df: DataFrame, kernel: Kernel, schema: str, *input_cols: str
) -> DataFrame:
    """Add the columns in ``schema`` using ``kernel``, which must return one row per text."""
    configure_python_tasks(docs_df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def apply_kernel(rows: pa.Array) -> pa.Array:
        batches = _run_kernel(
            kernel, arrow_schema, [pa.RecordBatch.from_struct_array(rows)]
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Wrap the UDF in explode so a downstream filter on the new columns does not re-run the kernel.
    result_expr = explode(
        array(apply_kernel(struct(text_bytes().alias("text"), *input_cols)))
    )
    result_col = unique_column_name(docs_df, "result")
    output_cols = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        docs_df.withColumn(result_col, result_expr)
        .withColumns(output_cols)
        .drop(result_col)
    )


def flat_map(
    docs_df: DataFrame, kernel: Kernel, schema: str, *input_cols: str
) -> DataFrame:
    """Apply ``kernel`` to produce zero or more output rows per text."""
    configure_python_tasks(docs_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    input_df = docs_df.select(text_bytes().alias("text"), *input_cols)
    return input_df.mapInArrow(
        lambda batches: _run_kernel(kernel, arrow_schema, batches), schema
    )


def _run_kernel(
    kernel: Kernel, arrow_schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[0]).to_numpy(), dtype=np.int64)
        for start, stop in pairwise(run_offsets(end_offsets // CHUNK_BYTES)):
            texts, *extra_cols = batch.slice(start, stop - start).columns
            columns = zip(
                kernel(texts.to_pylist(), *extra_cols), arrow_schema.types, strict=True
            )
            yield pa.record_batch(
                [pa.array(values, data_type) for values, data_type in columns],
                arrow_schema,
            )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until no lowercased column name in ``df`` contains it."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, then free the shuffle files and memory used to compute it."""
    with setting(df.sparkSession, _RELEASE_SHUFFLES, True):
        materialized_df = set_aside(df)
    _trim_native_memory(df.sparkSession)
    return materialized_df


def _trim_native_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to release freed native memory to the OS, if supported (JDK 17.0.9+).

    Planning hundreds of stages causes heavy JIT compilation, and the C allocator retains the
    compiler's scratch space: about 400 MB off-heap, which counts against the container's limit.
    """
    jvm = spark._jvm
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        invoke_method.invoke(server, arguments)
