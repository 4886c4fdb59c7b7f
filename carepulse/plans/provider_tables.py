"""Jobs that publish tables about providers: repaired listings and master records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators.providers import master_records, repair_ids
from carepulse.plans.publish import publish_by_overwrite
from carepulse.tables import read_table
from carepulse.workspace import job_dir


def repair_provider_ids(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish the listing table with repaired provider ids at ``target``."""
    target = target or os.path.join(job_dir(spark, "repaired-listings"), "treatment_rows")
    return publish_by_overwrite(repair_ids(read_table(spark, base_dir, "treatment_rows")), target)


def provider_master(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish one master record per provider at ``target``."""
    target = target or os.path.join(job_dir(spark, "provider-master"), "providers")
    tables = (read_table(spark, base_dir, t) for t in ("treatment_rows", "evaluation_rows", "top5_rows"))
    return publish_by_overwrite(master_records(*tables), target)
