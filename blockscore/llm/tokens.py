"""Digests of each document's token ids and of the text they decode to."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from blockscore.llm.bpe import Bpe, Decoder, loaded


def digest(bpe: Bpe, text: str | None) -> tuple[int, str, str]:
    """Number of ids, SHA-256 of the ids in decimal joined by commas, and SHA-256 of the
    decoded text. Ids go into the digests and the decoder as the encoder gives them out."""
    written, decoded, decoder = hashlib.sha256(), hashlib.sha256(), Decoder(bpe)
    count = 0
    for packed in bpe.emit(text):
        ids = memoryview(packed).cast("I").tolist()
        if ids:
            written.update(("," * (count > 0) + ",".join(map(str, ids))).encode())
            decoded.update(decoder.add(ids).encode())
            count += len(ids)
    decoded.update(decoder.add([], last=True).encode())
    return count, written.hexdigest(), decoded.hexdigest()


def _digests(vocabulary: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bpe = loaded(vocabulary)
    for batch in batches:
        rows = [digest(bpe, text.as_py()) for text in batch.column(1)]
        n, ids, decoded = [*zip(*rows)] or [()] * 3
        yield pa.record_batch({"doc_id": batch.column(0), "n_tokens": pa.array(n, pa.int64()),
                               "ids_sha256": pa.array(ids, pa.string()),
                               "decoded_sha256": pa.array(decoded, pa.string())})


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` per row; a null text is empty."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_digests, vocabulary),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
