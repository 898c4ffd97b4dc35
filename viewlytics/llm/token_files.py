"""Token ids as flat binary files with 64-bit document offsets, for trainers that memory-map their data.

A shard is three files: ``tokens`` (the ids of its documents, one after the other, as unsigned integers; two bytes
each if the vocabulary fits), ``offsets`` (n + 1 unsigned 64-bit positions in that file) and ``ids`` (signed 64-bit
document ids). The manifest has a row for each shard. Its ``base``, the number of ids in all shards before it, is a
prefix sum, so ``base + offset`` is a document's place in the whole corpus.

Documents are ordered by id, then by a hash of their text. A null text is empty and has only the end id. A row whose
id is null comes first; the ``ids`` file marks it with the smallest 64-bit integer, which reads back as null.
Repeated rows stay, side by side. Other columns are ignored. An empty table gives an empty manifest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.llm.files import mapped, new_file
from viewlytics.llm.tokens import encoder, with_end

NO_ID = np.iinfo(np.int64).min
_SHARDS = "shard int, tokens string, offsets string, ids string, width int, n_documents long, n_tokens long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into shards under ``folder``; the manifest, which is stored there too.

    ``tokenizer``: path of a byte-level BPE file for the tokenizers library, readable on every executor. ``end_id``
    closes each document.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        width = 2 if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        sizes, ids = [np.zeros(1, dtype=np.uint64)], []
        stream = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if stream is None:
                path, stream = new_file(folder, "tokens")
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                flat, counts = with_end(*words.encode(part.column("text").to_pylist()), end_id)
                stream.write(flat.astype(f"<u{width}").tobytes())
                sizes.append(counts.astype(np.uint64))
                ids.append(part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
        if stream is None:
            return
        stream.close()
        offsets = np.cumsum(np.concatenate(sizes), dtype=np.uint64)
        written = []
        for name, values in (("offsets", offsets.astype("<u8")), ("ids", np.concatenate(ids).astype("<i8"))):
            where, stream = new_file(folder, name)
            with stream:
                stream.write(values.tobytes())
            written.append(where)
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "tokens": [path],
            "offsets": [written[0]], "ids": [written[1]], "width": pa.array([width], pa.int32()),
            "n_documents": [len(offsets) - 1], "n_tokens": [int(offsets[-1])]})

    # The hash spreads an id that many rows share.
    keys = ["doc_id", F.xxhash64("text")]
    ordered = (documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys))
    ordered.mapInArrow(write, _SHARDS).write.parquet(f"{folder}/shards")
    # One row for each shard, so the running sum over all of them is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = documents.sparkSession.read.schema(_SHARDS).parquet(f"{folder}/shards")
    shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")
    return documents.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Each stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers, whatever their width on disk.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                tokens = mapped(shard["tokens"], f"<u{shard['width']}")
                offsets, ids = mapped(shard["offsets"], "<u8").astype(np.int64), mapped(shard["ids"], "<i8")
                for at in range(0, len(ids), 10_000):
                    own, cuts = ids[at:at + 10_000], offsets[at:at + 10_001]
                    sums = [zlib.crc32(tokens[s:e].astype("<u4")) for s, e in zip(cuts[:-1], cuts[1:])]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(own, pa.int64(), mask=own == NO_ID), "start": cuts[:-1] + shard["base"],
                        "n_tokens": np.diff(cuts), "ids_crc32": pa.array(sums, pa.int64())})

    # A task for each shard; their rows alone would fit one.
    return manifest.repartition(max(1, manifest.count()), "shard").mapInArrow(read, _DOCUMENTS)
