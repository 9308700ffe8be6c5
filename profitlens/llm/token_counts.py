"""Token counts of documents in flat token files, which hold nothing but ids.

A document ends at its end-of-document id. The files are searched in blocks, all
at once. A document that crosses blocks is put together by a running maximum of
the ends found before each block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.llm.files import file_folder, new_file, read_range
from profitlens.llm.pieces import byte_level_codes
from profitlens.llm.tables import read_table, spread, stored
from profitlens.llm.words import slices, utf8

#: Ids in a block.
BLOCK = 1 << 22


def write_flat_files(documents: DataFrame, tokenizer: str, end_id: int, width: int = 2) -> DataFrame:
    """Write the ids of every document ``(doc_id, text)``, each followed by ``end_id``, as unsigned integers of ``width`` bytes.

    Returns ``path, n_ids, doc_ids`` for each file; ``doc_ids`` are in the order of
    the documents. Names of special tokens in a text are plain text, so
    ``end_id`` stands at ends only. A null text is empty. Repeated rows are written each; without
    rows there are no files.
    """
    folder = file_folder(documents.sparkSession, "flat-tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, path, stream, doc_ids = byte_level_codes(tokenizer, special=False), None, None, []
        for batch in slices(batches):
            if stream is None:
                path, stream = new_file(folder, "part")
            ids, first = codes.encode(*utf8(batch.column("text")))
            stream.write(np.insert(ids, first[1:], end_id).astype(f"<u{width}").tobytes())
            doc_ids.append(batch.column("doc_id").cast(pa.int64()))
        if stream is not None:
            size = stream.tell() // width
            stream.close()
            held = pa.array([pa.concat_arrays(doc_ids).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size]), held], ["path", "n_ids", "doc_ids"])

    written = documents.select("doc_id", "text").mapInArrow(write, "path string, n_ids long, doc_ids array<long>")
    return stored(written, "flat-files")


def document_lengths(files: DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """``path, position, start, n_tokens`` of each document in the flat files ``(path, n_ids)``.

    ``position`` counts the documents of a file from 0, ``start`` the ids before the
    document; its end id is not one of its tokens. Ids after the last end id are
    one more document. An empty file has none. A file listed twice is searched once.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                begin = row["block"] * BLOCK
                ids = np.frombuffer(read_range(row["path"], begin * width, BLOCK * width), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + begin
                if begin + len(ids) == row["n_ids"] and ids[-1] != end_id:
                    ends = np.append(ends, row["n_ids"])
                held = pa.array([ends.tolist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["block"]], pa.int64()), held], ["path", "block", "ends"]
                )

    last_block = F.expr(f"(n_ids - 1) div {BLOCK}")
    files = files.select("path", "n_ids").where("n_ids > 0").distinct()
    blocks = files.select("path", "n_ids", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    found = stored(spread(blocks, "path", "block").mapInArrow(search, "path string, block long, ends array<long>"), "ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "path",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("end_before"),
    )
    each = carried.select("path", "documents", "end_before", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("end_before")).otherwise(F.expr("ends[i - 1]")) + 1
    return each.select(
        "path", (F.col("documents") + F.col("i")).alias("position"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, the number of its tokens, and where they lie, by a search of flat token files."""
    tokenizer, end_id = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
    files = write_flat_files(read_table(spark, folder, "documents"), tokenizer, end_id)
    names = files.select("path", F.posexplode("doc_ids").alias("position", "doc_id"))
    found = document_lengths(files.select("path", "n_ids"), end_id)
    return names.join(found, ["path", "position"]).select("doc_id", "n_tokens", "path", "start")
