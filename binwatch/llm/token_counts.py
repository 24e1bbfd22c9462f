"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.llm.batches import read_texts, slices, tokenizer_file
from binwatch.llm.piece_encoder import library_encoder

CONTEXT_TOKENS = 2048


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    Texts are cut at white space, where no token can cross, and the distinct pieces are
    encoded in batches; only the number of ids leaves the encoder. Work is handed out in
    slices of equal bytes, so a very long text costs no more memory than many short ones.

    A null text counts as an empty one: no bytes, no tokens. Repeated rows and ids keep a row
    each; columns other than doc_id and text are ignored; an empty table gives no rows.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary, "counts")
        for part in slices(batches):
            texts = part.column("text")
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = pa.array(encoder.counts(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), sizes, counts], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_counts(read_texts(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
