"""Reading feed responses saved as XML files, with Spark's XML source.

Each ``<item>`` element becomes a row (``rowTag``); every field is declared
as text so codes like ``03`` and tokens like ``양호`` arrive unchanged, and
surrounding spaces are kept.  An absent element reads as NULL and an empty
one as ''.  Treatment files are laid out by request code
(``<root>/srch=03/*.xml``), so the code is a partition column.

Strict mode fails the read on a malformed item or one lacking a required
child; otherwise such items are left out, and the ``*_rejects`` readers
return them with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions import grades as G
from carepulse.tables import GRADE_COLUMNS

TREATMENT_ITEM = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("ykiho", "yadmNm", "addr")]
    + [T.StructField("srch", T.StringType())]
)

EVALUATION_ITEM = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["yadmNm", "ykiho"] + GRADE_COLUMNS]
)


def read_items(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Rows of the ``<item>`` elements of the XML files under ``path``.

    Unless ``strict``, ``malformed`` is added: the text of an item that
    cannot be read, else null.
    """
    if not strict:
        schema = T.StructType([*schema.fields, T.StructField("malformed", T.StringType())])
    return (
        spark.read.schema(schema)
        .option("rowTag", "item")
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "malformed")
        .xml(path)
    )


def _require(df: DataFrame, columns, strict: bool) -> DataFrame:
    """Strict: fail on an item lacking one of ``columns``; else drop it.

    The check is folded into the key column, so any read of the key runs
    it (a separate check column would be pruned when unused).
    """
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    if strict:
        checked = F.when(
            missing.isNotNull(), F.raise_error(F.concat(F.lit("item lacks "), missing))
        ).otherwise(F.col("ykiho"))
        return df.withColumn("ykiho", checked)
    return df.where(missing.isNull())


def read_treatment_xml(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Treatment listings ``(ykiho, name, addr, srch)`` from XML files by code."""
    items = read_items(spark, root, TREATMENT_ITEM, strict)
    rows = items.select("ykiho", F.col("yadmNm").alias("name"), "addr", "srch")
    return _require(rows, ["ykiho", "name", "addr"], strict)


def read_evaluation_xml(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Evaluation rows ``(name, ykiho, asmGrd01..23 INT)`` from XML files.

    In strict mode an invalid grade token fails the read, naming the token;
    otherwise rows with one are left out.
    """
    items = read_items(spark, root, EVALUATION_ITEM, strict)
    decoded = items.select(
        F.col("yadmNm").alias("name"), "ykiho",
        G.token_array().alias("_tokens"),
    ).withColumn("_grades", G.decode_tokens(F.col("_tokens")))
    decoded = _require(decoded, ["ykiho", "name"], strict)
    bad = F.exists("_grades", lambda g: g.isNull())
    if strict:
        decoded = decoded.withColumn(
            "_grades",
            F.when(bad, F.raise_error(F.concat(F.lit("invalid grade token in "), F.col("ykiho"))))
            .otherwise(F.col("_grades")),
        )
    else:
        decoded = decoded.where(~bad)
    return decoded.select(
        "name", "ykiho", *[F.col("_grades")[i].alias(c) for i, c in enumerate(GRADE_COLUMNS)]
    )


def _rejects(items: DataFrame, required, invalid: Column | None = None) -> DataFrame:
    """Items left out by a reader that is not strict, with the first ``reason``."""
    reason = F.coalesce(
        F.when(F.col("malformed").isNotNull(), "malformed"),
        *(F.when(F.col(c).isNull(), f"missing_{c}") for c in required),
        *([F.when(invalid, "invalid_grade")] if invalid is not None else []),
    )
    return items.withColumn("reason", reason).where(F.col("reason").isNotNull())


def read_treatment_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Treatment items that ``read_treatment_xml`` leaves out, with the reason."""
    items = read_items(spark, root, TREATMENT_ITEM, strict=False).withColumnRenamed("yadmNm", "name")
    return _rejects(items, ["ykiho", "name", "addr"])


def read_evaluation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation items that ``read_evaluation_xml`` leaves out, raw tokens kept."""
    items = read_items(spark, root, EVALUATION_ITEM, strict=False).withColumnRenamed("yadmNm", "name")
    invalid = F.exists(G.decode_tokens(G.token_array()), lambda g: g.isNull())
    return _rejects(items, ["ykiho", "name"], invalid)
