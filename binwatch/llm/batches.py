"""Small helpers shared by the text jobs: reading the tables and walking Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from binwatch.sources.tables import table_path

SLICE_BYTES = 4 << 20


def read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id and text of the `documents` table; the scan reads no other column."""
    return spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about `limit` bytes of `column`.

    A batch holds a fixed number of rows whatever their length; cutting by bytes keeps the
    memory of one step the same for short and long texts. A longer text forms its own slice.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
