"""Sums of large arrays that many tasks computed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Arrays that one task adds up at most in the first of two steps.
FAN_IN = 64


def sum_arrays(parts: DataFrame) -> dict[int, np.ndarray]:
    """The sum of ``sums`` for every ``key``, in two steps, so that no task holds the arrays of all others."""
    schema = "key bigint, sums array<double>"

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": rows["key"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"].to_numpy()), axis=0)]})

    some = parts.withColumn("part", F.floor(F.spark_partition_id() / FAN_IN)).groupBy("key", "part").applyInPandas(added, schema)
    found = some.groupBy("key").applyInPandas(added, schema).toPandas()
    return {int(k): np.asarray(v) for k, v in zip(found["key"], found["sums"])}
