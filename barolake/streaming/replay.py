"""Replay historical data through a streaming job to backfill it or compare it with batch models."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame

from barolake.session import map_concurrently
from barolake.sources.storage import Storage
from barolake.streaming.job import StreamJob, read_stream


def replay(
    job: StreamJob,
    tables: Sequence[DataFrame],
    load_filters: Sequence[Column],
    landing_dir: str,
) -> DataFrame:
    """Feed ``tables`` to the job as incremental loads in ``landing_dir`` and return its result.

    Each row must match exactly one of ``load_filters``. The job runs once per load and stops after
    processing the available data, so every load after the first resumes from the checkpoint.
    """
    inputs = dict(zip(job.inputs, tables, strict=True))

    def stage_load(load: tuple[str, int]) -> None:
        name, index = load
        df = inputs[name].filter(load_filters[index]).select(*job.inputs[name])
        df.write.parquet(f"{landing_dir}/waiting/{name}/{index}")

    map_concurrently(job.spark, stage_load, product(inputs, range(len(load_filters))))

    storage = Storage(job.spark)
    for index in range(len(load_filters)):
        for name in inputs:
            storage.publish(
                f"{landing_dir}/waiting/{name}/{index}", f"{landing_dir}/{name}/{index}"
            )
        streams = [
            read_stream(job.spark, f"{landing_dir}/{name}", name) for name in inputs
        ]
        job.start(*streams).awaitTermination()
    return job.result()
