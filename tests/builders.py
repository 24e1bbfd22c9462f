"""Small made-up catalogs and logs for unit tests (every row here is invented for a test)."""

from __future__ import annotations

import datetime as dt

from binwatch import schemas
from binwatch.functions.times import to_epoch_ms
from binwatch.sources.tables import Catalog

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def catalog(spark, models, versions, monitors, uses, bins) -> Catalog:
    return Catalog(
        spark.createDataFrame(models, schemas.MODELS),
        spark.createDataFrame(versions, schemas.MODEL_VERSIONS),
        spark.createDataFrame(monitors, schemas.MONITORS),
        spark.createDataFrame([(m, ts(t) if t else None) for m, t in uses], schemas.MONITOR_USES),
        spark.createDataFrame(bins, schemas.BINS),
    )


def log(spark, rows):
    """rows: (row_key, model_id, time text or None, inputs dict, outputs dict)."""
    data = [
        (key, model, to_epoch_ms(t) if t else None, t, inputs, outputs)
        for key, model, t, inputs, outputs in rows
    ]
    return spark.createDataFrame(data, schemas.SCORE_LOG)


def one_monitor(spark, sample_size: str, labels: list[str], use_time: str,
                direction: str = "2", variable: str = "score") -> Catalog:
    """One monitored parent P with child A, monitor m1 and one live bin per label."""
    bins = [
        (f"b{i:02d}", "m1", i, label, direction, variable, "0")
        for i, label in enumerate(labels, start=1)
    ]
    return catalog(
        spark,
        [("P", "2", sample_size)],
        [("A", "P")],
        [("m1", "A", variable, direction, "1", "1", "3")],
        [("m1", use_time)],
        bins,
    )
