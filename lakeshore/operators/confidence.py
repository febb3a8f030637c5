"""Whether one evaluation run is better than another beyond chance."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators.evaluation import compare_runs

DRAWS = 20_000


def difference_interval(feedback: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Per scorer: `records` judged in both runs, the `difference` of their pass rates (B minus A), and the
    bounds `low` and `high` of the middle 95 % of that difference over resampled records.

    A record counts as improved, regressed or unchanged, and records that count alike are alike to a resample. So the
    three counts are all that resampling needs, however many records there are."""
    judged = compare_runs(feedback, run_a, run_b).where("passed_a IS NOT NULL AND passed_b IS NOT NULL")
    counts = judged.groupBy("scorer").agg(*(F.count_if(F.col("outcome") == o).alias(o) for o in ("improved", "regressed", "unchanged")))
    session.ship_library(feedback.sparkSession)

    def resample(group: pa.Table) -> pa.Table:
        scorer = group["scorer"][0].as_py()
        seen = np.array([group[c][0].as_py() for c in ("improved", "regressed", "unchanged")])
        drawn = np.random.default_rng(crc32(scorer.encode())).multinomial(seen.sum(), seen / seen.sum(), DRAWS)
        low, high = np.quantile((drawn[:, 0] - drawn[:, 1]) / seen.sum(), [0.025, 0.975])
        return pa.table({"scorer": [scorer], "records": [int(seen.sum())], "difference": [float(seen[0] - seen[1]) / float(seen.sum())], "low": [float(low)], "high": [float(high)]})

    return counts.groupBy("scorer").applyInArrow(resample, "scorer string, records bigint, difference double, low double, high double")
