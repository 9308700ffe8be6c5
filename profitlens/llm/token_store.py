"""Documents as range-coded token files in the order of their ids, and back."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.llm.files import file_folder, new_file, read_range
from profitlens.llm.pieces import byte_level_codes
from profitlens.llm.range_coder import decode_segment, encode_segment
from profitlens.llm.tables import read_table, spread, stored
from profitlens.llm.words import slices, utf8

#: A segment is closed once it holds this many tokens.
SEGMENT_TOKENS = 1 << 22
#: Text for each file, in bytes; there are at least as many files as shuffle partitions.
PART_BYTES = 256 << 20
SEGMENTS = "part long, segment long, path string, begin long, size long, n_tokens long"


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the token ids of every document ``(doc_id, text)``, each closed by ``end_id``; return the list of segments.

    Files follow each other in ascending order of ``doc_id``, as do the documents in
    each. A null text is empty and holds ``end_id`` alone. Documents that share a
    ``doc_id`` are all written, in the order of their texts.
    """
    folder = file_folder(documents.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part = byte_level_codes(tokenizer, special=True), TaskContext.get().partitionId()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rows: list[tuple[int, int, int]] = []
        path = stream = None

        def close() -> None:
            ids, lengths, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
            content = encode_segment(ids, lengths, tokens)
            rows.append((stream.tell(), len(content), len(tokens)))
            stream.write(content)
            held.clear()

        for batch in slices(batches):
            if stream is None:
                path, stream = new_file(folder, f"part-{part:05d}")
            data, offsets = utf8(batch.column("text"))
            ids, first = codes.encode(data, offsets)
            held.append(
                (
                    batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False),
                    np.diff(first) + 1,
                    np.insert(ids, first[1:], end_id).astype(np.uint32),
                )
            )
            if sum(len(tokens) for _, _, tokens in held) >= SEGMENT_TOKENS:
                close()
        if held:
            close()
        if stream is not None:
            stream.close()
            begin, size, tokens = zip(*rows, strict=True)
            numbers = [[part] * len(rows), range(len(rows)), [path] * len(rows), begin, size, tokens]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(column)) for column in numbers], ["part", "segment", "path", "begin", "size", "n_tokens"]
            )

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    ordered = documents.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, SEGMENTS), "segments")


def read_token_files(segments: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, decoded from its segment.

    ``start`` counts the tokens of all documents before it.
    """
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before_part"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.join(parts, "part").select(
        "path",
        "begin",
        "size",
        (F.col("before_part") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths, tokens = decode_segment(read_range(row["path"], row["begin"], row["size"]))
                ends = np.cumsum(lengths)
                raw = memoryview(tokens.astype("<u4")).cast("B")
                checks = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                columns = [doc_ids, row["start"] + ends - lengths, lengths, np.array(checks, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(np.int64)) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return spread(placed, "path", "begin").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, size and checksum in range-coded token files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), tokenizer))
