"""Profiles from the two CSV files in which the feeds are exchanged.

Both files start with an unnamed index column that gives the rows' order.
The evaluation file holds decoded grades.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.plans.exports import INDEXED_TREATMENT
from carepulse.plans.publish import publish_by_overwrite
from carepulse.plans.refresh import refresh_profiles
from carepulse.sources.csv import read_csv
from carepulse.tables import GRADE_COLUMNS
from carepulse.workspace import checkpoint_root

INDEXED_EVALUATION = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("ykiho", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in GRADE_COLUMNS]
)


def publish_profiles_from_csv(
    spark: SparkSession,
    treatment_csv: str,
    evaluation_csv: str,
    out_root: str,
    allow_empty: bool = False,
) -> DataFrame:
    """Build the profiles of the two files and publish them as ``profiles/``.

    Lines that do not fit the columns go to ``rejected_lines/`` with the name
    of their file.  Returns the published table.
    """
    checkpoint_root(spark)
    # Stored, so that each file is parsed once and judged by all its columns.
    read = {
        name: read_csv(spark, path, schema, bad_record="line").checkpoint(eager=True)
        for name, path, schema in (
            ("treatment", treatment_csv, INDEXED_TREATMENT),
            ("evaluation", evaluation_csv, INDEXED_EVALUATION),
        )
    }
    rejected = [
        df.where(F.col("line").isNotNull()).select(F.lit(name).alias("file"), "row_index", "line")
        for name, df in read.items()
    ]
    rejected[0].union(rejected[1]).write.mode("overwrite").parquet(os.path.join(out_root, "rejected_lines"))
    treatment, evaluation = (df.where(F.col("line").isNull()) for df in read.values())
    profiles = refresh_profiles(treatment, evaluation, order=("row_index",))
    return publish_by_overwrite(profiles, os.path.join(out_root, "profiles"), allow_empty=allow_empty)
