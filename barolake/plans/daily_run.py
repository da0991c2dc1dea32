"""Daily pipeline: ingest new days, stage the raw layer and rebuild the models."""

import logging
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from barolake.plans.ingest import Ingestion, IngestReport
from barolake.plans.stage import Staging
from barolake.plans.transform import transform
from barolake.runs import Run
from barolake.session import release_shuffles
from barolake.sources.storage import Storage

log = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    ingestion: Ingestion,
    lake_path: str,
    today: date,
    run_id: str | None = None,
    listing: DataFrame | None = None,
) -> Run:
    """Bring the raw store and the ``bronze``, ``silver``, ``gold`` and ``ml`` layers up to date.

    The layers are directories under ``lake_path``, built from the first ingestion destination.
    Stages share data only through these layers, and a failed stage stops the run. Each completed
    stage writes a success marker under ``runs``, so rerunning with the same ``run_id`` resumes from
    the failed stage. An ingestion with failed calls is not marked complete, even if the later
    stages still run.
    """
    run = Run.start(run_id, ingestion.source)
    bronze, silver, gold, ml = (
        f"{lake_path}/{name}" for name in ("bronze", "silver", "gold", "ml")
    )
    staging = Staging(
        bronze, run=run, quarantine=f"{lake_path}/quarantine", strict=ingestion.strict
    )
    stages = {
        "ingest": lambda: ingestion.incremental(today, run.id, listing),
        "stage": lambda: staging.from_folder(spark, ingestion.destinations[0].path),
        "transform": lambda: transform(
            spark, bronze, silver, gold, ml, strict=ingestion.strict
        ),
    }

    storage, is_complete = Storage(spark), True
    for name, stage in stages.items():
        marker_path = f"{lake_path}/runs/{quote(run.id, safe='')}/{name}.done"
        if storage.exists(marker_path):
            log.info("Run %s has already finished the %s stage", run.id, name)
            continue
        result = stage()
        release_shuffles(spark)
        if isinstance(result, IngestReport):
            is_complete = result.failed_calls.isEmpty()
        if is_complete:
            storage.publish_text(marker_path, run.started_at.isoformat())
    return run
