"""Write token ids as Huffman-coded files and read them back.

A token file is a folder with two Parquet tables:

* ``codebook``: the code length of each id, from which the canonical codes
  follow.  Lengths minimise the size for the id counts of the whole corpus.
* ``blocks``: runs of whole documents in ascending id order.  A block can be
  decoded by itself; a bit offset for every ``CHECKPOINT`` ids lets a reader
  start in the middle of a document, or many places at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrow_text import NOT_SPACE, slices, span_hashes, utf8, word_spans
from strata.llm.huffman import CHECKPOINT, Codebook, code_lengths
from strata.llm.sharing import Shared, share
from strata.llm.word_tokens import LowerCaseBpe, WordTokens, ragged
from strata.session import new_work_folder

BLOCK_IDS = 65_536
BLOCK = (
    "part int, start long, doc_ids array<long>, n_tokens array<long>, n_bytes array<long>, checkpoints binary, payload binary"
)


@lru_cache(maxsize=2)
def _words(shared: Shared) -> WordTokens:
    return WordTokens(LowerCaseBpe(shared.value.decode()))


@lru_cache(maxsize=2)
def _codebook(shared: Shared) -> Codebook:
    return Codebook(np.frombuffer(shared.value, np.uint8))


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def token_ids(spark: SparkSession, documents: DataFrame, definition: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, ids): each text's ids as little-endian 32-bit numbers, then ``end_id``."""
    shared = share(spark, definition.encode())

    def encoded(texts: pa.Array) -> pa.Array:
        data, bounds = utf8(texts)
        starts, ends, first = word_spans(data, bounds, NOT_SPACE)
        table = _words(shared)
        rows = table.rows(data, starts, ends, span_hashes(data, starts, ends)) if len(starts) else np.zeros(0, np.int64)
        lengths = table.length[rows]
        cuts = np.concatenate([[0], np.cumsum(lengths)])[first]
        ids = np.insert(table.tokens[ragged(table.first[rows], lengths)], cuts[1:], end_id)
        return _binary(ids.astype("<u4").view(np.uint8), 4 * (cuts + np.arange(len(cuts))))

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [encoded(part) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), ids(text_column).alias("ids"))


def count_ids(ids: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole table; the vocabulary bounds the result."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found = np.bincount(utf8(part)[0].view("<u4"))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(max(rows["id"].to_pylist(), default=-1)) + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _encoded(ids: DataFrame, shared: Shared) -> DataFrame:
    def encoded(rows: pa.Array) -> pa.Array:
        data, bounds = utf8(rows)
        payload, first, within = _codebook(shared).encode(data.view("<u4"), bounds // 4)
        counts = np.diff(bounds) // 4
        marks = -(-counts // CHECKPOINT)
        places = ragged(np.zeros(len(marks), np.int64), marks) * CHECKPOINT + np.repeat(bounds[:-1] // 4, marks)
        checkpoints = within[places].astype("<u4").view(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array(counts), _binary(checkpoints, 4 * np.concatenate([[0], np.cumsum(marks)])), _binary(payload, first)],
            ["n_tokens", "checkpoints", "payload"],
        )

    @F.arrow_udf("n_tokens long, checkpoints binary, payload binary")
    def packed(rows: pa.Array) -> pa.Array:
        parts = [encoded(part) for part in slices(rows)]
        return pa.concat_arrays(parts) if parts else encoded(rows)

    others = [c for c in ids.columns if c != "ids"]
    return ids.select(*others, packed("ids").alias("packed")).select(*others, "packed.*")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted documents into blocks of at least ``BLOCK_IDS`` ids, but for the last."""
    part, start = TaskContext.get().partitionId(), 0
    rows: list[dict] = []

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()),
                pa.array([start], pa.int64()),
                *(pa.array([[x[name] for x in rows]], pa.list_(pa.int64())) for name in ("doc_id", "n_tokens")),
                pa.array([[len(x["payload"]) for x in rows]], pa.list_(pa.int64())),
                *(pa.array([b"".join(x[name] for x in rows)], pa.binary()) for name in ("checkpoints", "payload")),
            ],
            ["part", "start", "doc_ids", "n_tokens", "n_bytes", "checkpoints", "payload"],
        )

    held = 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            held += row["n_tokens"]
            if held >= BLOCK_IDS:
                yield block()
                start, held, rows = start + held, 0, []
    if rows:
        yield block()


def write_token_files(
    spark: SparkSession, documents: DataFrame, definition: str, folder: str, end_id: int = 2,
    id_column: str = "doc_id", text_column: str = "text", keep_order: bool = False,
) -> None:
    """Encode every text and write the files to ``folder``, which must not exist.

    ``definition`` is the content of a tokenizer file that drops white space.
    NULL texts are empty and hold only ``end_id``.  Documents with equal ids
    stand side by side; those without an id come first.  With ``keep_order`` documents
    are written in the order of ``documents`` instead, such as one shuffled for training.
    """
    scratch = new_work_folder(spark, "token-ids")
    encoded = token_ids(spark, documents, definition, end_id, id_column, text_column)
    if keep_order:
        encoded = encoded.withColumn("place", F.monotonically_increasing_id())
    order = ["place"] if keep_order else ["doc_id", "payload"]
    encoded.write.option("compression", "zstd").parquet(scratch)
    ids = spark.read.parquet(scratch)
    lengths = code_lengths(count_ids(ids)).astype(np.uint8)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id int, length int").coalesce(1).write.parquet(
        f"{folder}/codebook"
    )
    (
        _encoded(ids, share(spark, lengths.tobytes()))
        .repartitionByRange(order[0])
        .sortWithinPartitions(*order)
        .mapInArrow(_blocks, BLOCK)
        .write.option("compression", "none")
        .parquet(f"{folder}/blocks")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from the files.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit numbers.
    """
    book = spark.read.parquet(f"{folder}/codebook").collect()
    lengths = np.zeros(max((row["id"] for row in book), default=-1) + 1, np.uint8)
    lengths[[row["id"] for row in book]] = [row["length"] for row in book]
    shared = share(spark, lengths.tobytes())
    blocks = spark.read.parquet(f"{folder}/blocks")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                counts, sizes = (np.array(row[name].as_py()) for name in ("n_tokens", "n_bytes"))
                marks = -(-counts // CHECKPOINT)
                offsets = np.frombuffer(row["checkpoints"].as_buffer(), "<u4").astype(np.int64)
                offsets += 8 * np.repeat(np.cumsum(sizes) - sizes, marks)
                runs = np.full(len(offsets), CHECKPOINT)
                runs[np.cumsum(marks) - 1] = counts - (marks - 1) * CHECKPOINT
                ids = _codebook(shared).decode(np.frombuffer(row["payload"].as_buffer(), np.uint8), offsets, runs)
                ends = np.cumsum(counts)
                content = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(content[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"].as_py()] * len(counts), pa.int32()),
                        row["doc_ids"].values,
                        pa.array(row["start"].as_py() + ends - counts),
                        pa.array(counts),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # One row for each written partition, so that the running sum stays small.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = blocks.mapInArrow(decoded, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
