"""Which weighting of the health dimensions would have foretold departures best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accountpulse.operators.health import DIMENSIONS, with_dimensions

SHARES = ("product_pct", "support_pct", "billing_pct", "trend_pct")
SCORES = 1001  # health scores have one decimal and lie in 0 to 100
_CHUNK = 2_000


def weightings(step: int = 5) -> list[tuple[int, int, int, int]]:
    """All percentages of the four dimensions that are multiples of ``step``, at least ``step``, and sum to 100."""
    steps = range(step, 100, step)
    return [(a, b, c, 100 - a - b - c) for a in steps for b in steps for c in steps if a + b + c < 100]


def _counted(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many leavers and stayers of this task have each score under each weighting."""
    cells = len(weights) * SCORES * 2
    counts = np.zeros(cells, np.int64)
    base = np.arange(len(weights)) * SCORES
    for batch in batches:
        left = batch["churns_soon"].to_numpy(zero_copy_only=False)
        dims = [batch[d].to_numpy(zero_copy_only=False) for d in DIMENSIONS]
        for at in range(0, len(left), _CHUNK):
            part = slice(at, at + _CHUNK)
            # The operand order is that of the health score, so that rounding ties fall alike.
            score = weights[:, 0] * dims[0][part, None]
            for k in (1, 2, 3):
                score = score + weights[:, k] * dims[k][part, None]
            place = (np.rint(score * 10.0).astype(np.int64) + base) * 2 + left[part, None]
            counts += np.bincount(place.ravel(), minlength=cells)
    counts = counts.reshape(-1, 2)
    used = np.flatnonzero(counts.any(axis=1))
    columns = [used // SCORES, used % SCORES, counts[used, 0], counts[used, 1]]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["weighting", "score", "stayed", "left"])


def health_weight_search(history: DataFrame, step: int = 5) -> DataFrame:
    """One row per weighting with its ROC AUC: how often a leaver scored below a stayer, ties counting half.

    ``history`` has features as known at past dates and ``churns_soon``. Every task
    reduces its rows to counts per weighting and score, so the shuffle is
    bounded by the number of tasks, whatever their rows.
    """
    tried = weightings(step)
    weights = np.array(tried) / 100
    dims = with_dimensions(history).select(*DIMENSIONS, "churns_soon")
    counts = dims.mapInArrow(lambda b: _counted(b, weights), "weighting long, score long, stayed long, left long")
    counts = counts.groupBy("weighting", "score").agg(F.sum("stayed").alias("stayed"), F.sum("left").alias("left"))
    above = Window.partitionBy("weighting").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("left").cast("double") * (F.coalesce(F.sum("stayed").over(above), F.lit(0)) + F.col("stayed") / 2)
    pairs = F.sum("left").cast("double") * F.sum("stayed")
    auc = counts.withColumn("wins", wins).groupBy("weighting").agg(F.try_divide(F.sum("wins"), pairs).alias("roc_auc"))
    schema = "weighting long, " + ", ".join(f"{s} int" for s in SHARES)
    names = history.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(tried)], schema)
    return names.join(auc, "weighting", "left").select(*SHARES, "roc_auc")
