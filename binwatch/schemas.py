"""Declared schemas of the monitoring catalog, the scoring log and the results table.

Every table is read with its declared schema instead of an inferred one, so a file whose
columns drift fails loudly and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

MODELS = T.StructType(
    [
        T.StructField("model_key", _S),
        T.StructField("monitor_flag", _S),
        T.StructField("sample_size", _S),
    ]
)

MODEL_VERSIONS = T.StructType([T.StructField("model_id", _S), T.StructField("model_key", _S)])

MONITORS = T.StructType(
    [
        T.StructField("monitor_id", _S),
        T.StructField("model_id", _S),
        T.StructField("variable", _S),
        T.StructField("direction", _S),
        T.StructField("bins_flag", _S),
        T.StructField("psi_flag", _S),
        T.StructField("status", _S),
    ]
)

MONITOR_USES = T.StructType(
    [T.StructField("monitor_id", _S), T.StructField("use_time", T.TimestampType())]
)

BINS = T.StructType(
    [
        T.StructField("bin_id", _S),
        T.StructField("monitor_id", _S),
        T.StructField("order_num", T.IntegerType()),
        T.StructField("label", _S),
        T.StructField("direction", _S),
        T.StructField("variable", _S),
        T.StructField("status", _S),
    ]
)

VALUE_MAP = T.MapType(_S, _S)

SCORE_LOG = T.StructType(
    [
        T.StructField("row_key", _S),
        T.StructField("model_id", _S),
        T.StructField("create_time_ms", T.LongType()),
        T.StructField("create_time_text", _S),
        T.StructField("inputs", VALUE_MAP),
        T.StructField("outputs", VALUE_MAP),
    ]
)

SCORE_CELLS = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", _S),
        T.StructField("qualifier", _S),
        T.StructField("cell_ts", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

RESULTS = T.StructType(
    [
        T.StructField("bin_id", _S),
        T.StructField("bin_count", T.LongType()),
        T.StructField("baseline", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

CATALOG_TABLES = {
    "models": MODELS,
    "model_versions": MODEL_VERSIONS,
    "monitors": MONITORS,
    "monitor_uses": MONITOR_USES,
    "bins": BINS,
}

TABLES = {**CATALOG_TABLES, "score_log": SCORE_LOG, "score_cells": SCORE_CELLS}

LOG_COLUMNS = [f.name for f in SCORE_LOG.fields]
RESULT_COLUMNS = [f.name for f in RESULTS.fields]
