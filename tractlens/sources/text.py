"""Reader for comma-separated text exports of the deed feed.

Exports have a header, quote fields where needed and write missing values as
``NA``. Every field is read as text first and then cast with ``try_cast``, so
a value that does not fit its declared type is counted as a rejected row
rather than silently becoming null or failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens import schemas
from tractlens.functions.text import trimmed

MISSING = "NA"


def read_deed_text(spark: SparkSession, path: str, schema: T.StructType = schemas.DEEDS) -> DataFrame:
    """Typed deed rows with a ``_rejected`` flag for rows holding a value that fails its cast.

    Header names are matched without regard to case. Strings are trimmed; an
    empty field or ``NA`` is missing.
    """
    text = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    by_lower = {c.lower(): c for c in text.columns}
    cols = []
    bad = F.lit(False)
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            raise ValueError(f"export lacks column {field.name!r}")
        raw = trimmed(F.col(f"`{src}`"))
        raw = F.when(raw == MISSING, F.lit(None).cast("string")).otherwise(raw)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
            continue
        typed = raw.try_cast(field.dataType)
        bad = bad | (raw.isNotNull() & typed.isNull())
        cols.append(typed.alias(field.name))
    return text.select(*cols, bad.alias("_rejected"))


def accepted(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("_rejected")).drop("_rejected")


def rejected_count(rows: DataFrame) -> int:
    return int(rows.where(F.col("_rejected")).count())
