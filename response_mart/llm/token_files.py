"""Token ids as flat binary files with 64-bit document offsets.

A corpus is a series of parts in ascending doc_id order. Each part has three
flat files: ``.ids`` (unsigned 16-bit ids, 32-bit for larger vocabularies),
``.offsets`` (64-bit first position of each document in the part, then the part's
length) and ``.docs`` (64-bit doc_id; the smallest integer stands for NULL). The
manifest names the parts and each part's base: the ids in all parts before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from response_mart.llm.common import stored, table, tokenizer_path
from response_mart.llm.files import map_array, open_output
from response_mart.llm.pieces import byte_symbols, split_pieces
from response_mart.session import new_run_dir

NO_ID = -(1 << 63)


class LibraryPieces(dict):
    """Ids of pieces as the tokenizer library gives them, remembered for up to ``most`` pieces.

    The library splits text by the same pattern before its model merges each
    piece, so a text's ids are its pieces' ids in a row.
    """

    def __init__(self, definition: str, dtype: str, most: int = 500_000):
        super().__init__()
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition).model
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.dtype = dtype
        self.most = most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.symbols))
        packed = self[piece] = np.array([token.id for token in tokens], self.dtype).tobytes()
        return packed


@lru_cache(maxsize=1)
def library_pieces(definition: str, dtype: str) -> LibraryPieces:
    """The pieces that this Python process has met so far; it runs one task after another."""
    return LibraryPieces(definition, dtype)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Encode every document, append ``end_id`` and write the parts; returns the manifest.

    The manifest has part, path (without suffix), n_docs, n_tokens and base. A
    NULL text is empty, so it holds only ``end_id``; a NULL doc_id comes first;
    repeated doc_ids are written each. A retried task writes new files and only
    the finished attempt's are in the manifest.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer

    dtype = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    definition = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = library_pieces(definition.value, dtype), np.array([end_id], dtype).tobytes()
        path, ids, offsets, doc_ids = f"{folder}/{uuid.uuid4().hex}", None, [0], []
        for batch in batches:
            ids = ids or open_output(path + ".ids")
            for doc_id, text in zip(*batch.columns):
                coded = b"".join(map(pieces.__getitem__, split_pieces(text.as_py() or ""))) + end
                ids.write(coded)
                offsets.append(offsets[-1] + len(coded) // len(end))
                doc_ids.append(NO_ID if doc_id.as_py() is None else doc_id.as_py())
        if ids:
            ids.close()
            for suffix, values in ((".offsets", offsets), (".docs", doc_ids)):
                with open_output(path + suffix) as file:
                    file.write(np.array(values, "<i8").tobytes())
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "path": [path], "dtype": [dtype],
                "n_docs": [len(doc_ids)], "n_tokens": [offsets[-1]]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = stored(ordered.mapInArrow(
        write, "part bigint, path string, dtype string, n_docs bigint, n_tokens bigint"), "token_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document from the files: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids = map_array(part["path"] + ".ids", part["dtype"])
                offsets = map_array(part["path"] + ".offsets", "<i8")
                doc_ids = map_array(part["path"] + ".docs", "<i8")
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, mask=np.equal(doc_ids, NO_ID)), pa.array(offsets[:-1] + part["base"]),
                    pa.array(np.diff(offsets)), pa.array(sums, "int64")], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = max(1, manifest.count())
    return manifest.repartition(parts, "path").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' ids to token files and describe each document as read back from them."""
    manifest = write_token_files(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), 2,
                                 new_run_dir(spark, "token_files"))
    return read_token_files(manifest)
