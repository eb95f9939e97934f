"""Group near-duplicate documents by ProbMinHash signatures.

A text is the weighted set of its runs of five words.  ProbMinHash lets each
run arrive at random times, at a rate equal to its weight; every signature
register keeps the run that reached it first.  Two texts agree in a register
with the probability Jaccard similarity of their weighted sets,

    J_P(x, y) = sum_i 1 / sum_j max(x_j / x_i, y_j / y_i),

which is the plain Jaccard similarity when all weights are equal.  Arrivals
later than the slowest register cannot change anything and end the process
early.

Texts whose signatures agree in a whole band become candidates.  Their exact
J_P decides, and links make classes.  No bucket is expanded into all its
pairs: each member is first compared with the bucket's most central text; what is
then still in different classes is compared across them, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.llm.arrow_text import ALPHANUMERIC, LOWER, fold_lists, mix, slices, span_hashes, utf8, window_hashes, word_spans
from strata.llm.components import connected_components
from strata.session import new_work_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 32 bands of 8 registers find a pair of similarity 0.8 in 99.7 % of cases, 0.9 in all but 1 of 10^7.
BANDS, BAND_REGISTERS = 32, 8
#: Texts to compare are picked out by a broadcast of their ids up to this number (16 MB).
MAX_BROADCAST_IDS = 2_000_000
#: Texts of a bucket that are compared with each other or another block in one step: at most about so many,
BLOCK_TEXTS = 128
#: and of about so many bytes of profiles, as a row holds two blocks.
BLOCK_BYTES = 1_000_000
#: Bytes of text that are signed or profiled in one step, which take some fifty times as much memory.
TEXT_BYTES = 500_000
#: Shingles for which the comparison holds a matrix at a time.
MATRIX_COLUMNS = 16_384

_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, their weights, each text's first, and a text key.

    Words are runs of letters and digits in lower case.  A shingle that occurs
    n times weighs 1 + ln(n), so that a repeated line doesn't hide the rest.
    Texts with fewer than five words have one shingle.  The key is equal for
    texts with the same words in the same order.
    """
    data, bounds = utf8(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
    hashes = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    place = np.arange(len(hashes), dtype=np.uint64) - first[owner].astype(np.uint64)
    keyed = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + mix(place + _STEP)), dtype=np.uint64)])
    key = keyed[first[1:]] - keyed[first[:-1]]
    shingles, at = window_hashes(hashes, first, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort([shingles, owner])
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    starts_at = np.flatnonzero(new)
    weights = 1 + np.log(np.diff(np.append(starts_at, len(shingles))))
    return shingles[new], weights, np.searchsorted(owner[new], np.arange(len(texts) + 1)), key


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((mix(values) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


def signatures(shingles: np.ndarray, weights: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """The winning shingle of each register, a row for each text; 0 for empty texts."""
    n = len(first) - 1
    best = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    slowest = np.where(np.diff(first) > 0, np.inf, -1.0)
    owner = np.repeat(np.arange(n), np.diff(first))
    alive, time, draw = np.arange(len(shingles)), np.zeros(len(shingles)), 0
    while len(alive):
        block = int(np.clip(200_000 // len(alive), 1, 64))  # few are left at the end: draw several arrivals at once
        seeds = shingles[alive][:, None] + _STEP * np.arange(2 * draw + 1, 2 * (draw + block) + 1, 2, dtype=np.uint64)
        times = time[:, None] + np.cumsum(-np.log(_uniform(seeds)) / weights[alive][:, None], axis=1)
        slots = (mix(seeds + _STEP) % np.uint64(registers)).astype(np.int64) + registers * owner[alive][:, None]
        useful = times < slowest[owner[alive]][:, None]
        arrived, slot = times[useful], slots[useful]
        np.minimum.at(best, slot, arrived)
        won = arrived == best[slot]
        winner[slot[won]] = np.broadcast_to(shingles[alive][:, None], times.shape)[useful][won]
        touched = np.unique(slot[won] // registers)
        slowest[touched] = best.reshape(n, registers)[touched].max(axis=1)
        time, draw = times[:, -1], draw + block
        stay = time < slowest[owner[alive]]
        alive, time = alive[stay], time[stay]
    return winner.reshape(n, registers)


def signed(texts: pa.Array) -> pa.Array:
    """Per text its key and one number for each band; NULL for texts without words."""
    shingles, weights, first, key = weighted_shingles(texts)
    winners = signatures(shingles, weights, first, BANDS * BAND_REGISTERS).reshape(-1, BANDS, BAND_REGISTERS)
    bands = np.tile(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(texts), 1))
    for k in range(BAND_REGISTERS):
        bands = mix(bands * _STEP + winners[:, :, k])
    empty = pa.array(np.diff(first) == 0)
    both = [pa.array(key.view(np.int64)), fold_lists(bands.view(np.int64).ravel(), np.arange(len(texts) + 1) * BANDS)]
    return pa.StructArray.from_arrays(
        [pc.if_else(empty, pa.scalar(None, x.type), x) for x in both], ["text_key", "bands"]
    )


def profiled(texts: pa.Array) -> pa.Array:
    """The weighted shingles of each text as bytes: all hashes, then all weights."""
    shingles, weights, first, _ = weighted_shingles(texts)
    rows = [shingles[a:b].tobytes() + weights[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
    return pa.array(rows, pa.binary())


def probability_jaccard(left: bytes, right: bytes) -> float:
    """The exact J_P of two profiles."""
    (a, x), (b, y) = (
        (np.frombuffer(p, np.uint64, len(p) // 12), np.frombuffer(p, np.float32, len(p) // 12, len(p) // 12 * 8).astype(float))
        for p in (left, right)
    )
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    common_x, common_y = x[in_a], y[in_b]
    order = np.argsort(-common_x / common_y, kind="stable")
    common_x, common_y = common_x[order], common_y[order]
    # For shingle i, x_j / x_i exceeds y_j / y_i just where x_j / y_j exceeds x_i / y_i.
    above = x.sum() - common_x.sum() + np.cumsum(common_x)
    below = y.sum() - np.cumsum(common_y)
    return round(float((1 / (above / common_x + below / common_y)).sum()), 9)  # so that 4 / 5 is 0.8


def _by_slices(function, kind: str) -> Column:
    @F.arrow_udf(kind)
    def applied(texts: pa.Array) -> pa.Array:
        parts = [function(part) for part in slices(texts, TEXT_BYTES)]
        return pa.concat_arrays(parts) if parts else function(texts)

    return applied


@F.arrow_udf(DoubleType())
def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([probability_jaccard(a.as_buffer(), b.as_buffer()) for a, b in zip(left, right)], pa.float64())


def near_duplicate_classes(
    spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """(doc_id, class_id) of every document; a class is named by its least id.

    Classes are the connected parts of all links of at least ``similarity``.
    Texts without words, NULL included, and rows without an id are in no
    class with others.  Ids are whole numbers; different texts may share one.
    """
    return _classed(spark, documents, id_column, text_column, similarity).select(F.col("doc_id").alias(id_column), "class_id")


def _row_key(id_column: str, text_column: str) -> Column:
    """A number for each pair of id and text."""
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text_column))


def saved_table(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    """The table written to the shared folder and read from there."""
    folder = new_work_folder(spark, purpose)
    table.write.parquet(folder)
    return spark.read.parquet(folder)


def _classed(spark: SparkSession, documents: DataFrame, id_column: str, text_column: str, similarity: float) -> DataFrame:
    """(row_key, doc_id, class_id, chosen) of every document; ``chosen`` is the row key of the class's first document."""

    saved = partial(saved_table, spark)
    texts = documents.select(
        _row_key(id_column, text_column).alias("row_key"), F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("content")
    )
    signed_texts = saved(
        texts.select("row_key", "doc_id", _by_slices(signed, "text_key long, bands array<long>")("content").alias("s")).select("row_key", "doc_id", "s.*"),
        "signatures",
    )
    # Copies share a key; the row with their least id stands for all of them from here on.
    nodes = signed_texts.where("text_key is not null and doc_id is not null").groupBy("text_key").agg(
        F.min(F.struct("doc_id", "row_key")).alias("first"), F.first("bands").alias("bands")
    ).select("text_key", "first", F.col("first.row_key").alias("node"), "bands")
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(buckets.join(shared, "bucket"), "buckets")
    # The text that shares buckets with most others is the likely origin of its copies.
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    leaders = members.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node"))["node"].alias("leader"))
    stars = (
        members.join(leaders, "bucket").where("leader != node")
        .select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()
    )
    stars = saved(stars, "candidates")
    links = saved(_linked(spark, texts, stars, similarity), "links")

    classes = connected_components(spark, links)
    placed = members.join(classes, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    unsettled = saved(placed.join(open_buckets.select("bucket"), "bucket"), "open-buckets")
    more = saved(_linked_across(spark, texts, unsettled, similarity), "links")
    if not more.isEmpty():
        classes = connected_components(spark, links.union(more))

    named = saved(nodes.join(classes, "node", "left").select("text_key", "first", F.coalesce("component", "node").alias("component")), "text-classes")
    firsts = named.groupBy("component").agg(F.min("first").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    named = named.join(firsts.select("component", F.col("first").alias("of_class")), "component", "left").select(
        "text_key", F.coalesce("of_class", "first").alias("first")
    )
    return signed_texts.join(named, "text_key", "left").select(
        "row_key",
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first.row_key", "row_key")).alias("chosen"),
    )


def _profiles(spark: SparkSession, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(row_key, profile) of the texts named by ``wanted``, written to the shared folder."""
    if wanted.count() <= MAX_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    folder = new_work_folder(spark, "profiles")
    texts.join(wanted, "row_key", "left_semi").select("row_key", _by_slices(profiled, "binary")("content").alias("profile")).write.parquet(folder)
    return spark.read.parquet(folder)


def _linked(spark: SparkSession, texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose exact similarity is high enough."""
    profiles = _profiles(spark, texts, pairs.select(F.explode(F.array("a", "b")).alias("row_key")).distinct())
    a, b = (profiles.select(F.col("row_key").alias(x), F.col("profile").alias(f"profile_{x}")) for x in ("a", "b"))
    return (
        pairs.join(a, "a").join(b, "b").where(_similarity("profile_a", "profile_b") >= similarity).select("a", "b").distinct()
    )


def joining_links(left: list[dict], right: list[dict], similarity: float) -> list[tuple[int, int]]:
    """Links between two blocks of texts that join different classes, at most one for each text.

    All pairs are compared at once: the product of the blocks' incidence
    matrices counts common shingles, which gives the similarity of texts
    without repeats and an upper bound for the others.
    """
    split = lambda p: (np.frombuffer(p, np.uint64, len(p) // 12), np.frombuffer(p, np.float32, len(p) // 12, len(p) // 12 * 8))
    sides = [[split(x["profile"]) for x in side] for side in (left, right)]
    vocabulary = np.unique(np.concatenate([shingles for side in sides for shingles, _ in side]))
    common, bound = np.zeros((len(left), len(right))), np.zeros((len(left), len(right)))
    for start in range(0, len(vocabulary), MATRIX_COLUMNS):
        chunk = vocabulary[start : start + MATRIX_COLUMNS]
        counts, shares = [], []
        for side in sides:
            count, share = np.zeros((len(side), len(chunk)), np.float32), np.zeros((len(side), len(chunk)), np.float32)
            for i, (shingles, weights) in enumerate(side):
                a, b = np.searchsorted(shingles, chunk[0]), np.searchsorted(shingles, chunk[-1], "right")
                at = np.searchsorted(chunk, shingles[a:b])
                count[i, at], share[i, at] = 1, np.sqrt(weights[a:b] / weights.sum())
            counts.append(count)
            shares.append(share)
        common += counts[0] @ counts[1].T
        bound += shares[0] @ shares[1].T
    sizes = [np.array([len(shingles) for shingles, _ in side]) for side in sides]
    plain = [np.array([weights.max() == 1 for _, weights in side]) for side in sides]
    exact = plain[0][:, None] & plain[1][None, :]
    score = np.where(exact, common / (sizes[0][:, None] + sizes[1][None, :] - common), bound)
    classes = {x["component"]: x["component"] for x in left + right}

    def root(x: int) -> int:
        while classes[x] != x:
            x = classes[x]
        return x

    links = []
    for i, j in zip(*np.nonzero(score >= similarity - 1e-6 * ~exact)):
        a, b = root(left[i]["component"]), root(right[j]["component"])
        if a != b and (exact[i, j] or probability_jaccard(left[i]["profile"], right[j]["profile"]) >= similarity):
            classes[a] = b
            links.append((left[i]["node"], right[j]["node"]))
    return links


def _linked_across(spark: SparkSession, texts: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join different components within a bucket.

    ``members`` has (bucket, node, component).  A bucket is dealt into blocks
    that are small however long its texts are, and every two blocks are compared in
    one step, so that the pairs of texts never become rows.  The pairs of blocks are dealt
    out over all tasks, so no task has a whole bucket.
    """
    profiles = _profiles(spark, texts, members.select(F.col("node").alias("row_key")).distinct()).withColumnRenamed("row_key", "node")
    weighed = members.join(profiles.select("node", F.length("profile").alias("bytes")), "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES))
    sizes = saved_table(spark, weighed.groupBy("bucket").agg(blocks.alias("blocks")), "bucket-sizes")
    dealt = members.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    texts_of = dealt.join(profiles, "node").groupBy("bucket", "block").agg(F.collect_list(F.struct("node", "component", "profile")).alias("texts"))
    texts_of = saved_table(spark, texts_of, "blocks")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = sizes.select("bucket", "blocks", F.explode(every).alias("block")).select(
        "bucket", "block", F.explode(F.sequence("block", F.col("blocks") - 1)).alias("other")
    )
    pairs = pairs.join(texts_of.withColumnRenamed("texts", "left_texts"), ["bucket", "block"]).join(
        texts_of.select("bucket", F.col("block").alias("other"), F.col("texts").alias("right_texts")), ["bucket", "other"]
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = joining_links(batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), similarity)
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return pairs.select("left_texts", "right_texts").mapInArrow(compared, "a long, b long").distinct()


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class, with all its columns: the one with the least id.

    Of rows that repeat both id and text, one is kept.  Rows without an id are kept.
    """
    folder = new_work_folder(spark, "classes")
    _classed(spark, documents, id_column, text_column, SIMILARITY).where("doc_id is not null").groupBy("row_key").agg(
        F.count("*").alias("rows"), F.min("chosen").alias("chosen")
    ).write.parquet(folder)
    keys = spark.read.parquet(folder)

    def picked(condition: str) -> DataFrame:
        found = keys.where(condition).select(F.col("row_key").alias("picked_key"))
        return F.broadcast(found) if found.count() <= MAX_BROADCAST_IDS else found

    is_picked = _row_key(id_column, text_column) == F.col("picked_key")
    kept = documents.join(picked("chosen != row_key"), is_picked, "left_anti")
    repeated = picked("rows > 1")
    once = kept.join(repeated, is_picked, "left_semi").dropDuplicates([id_column, text_column])
    return kept.join(repeated, is_picked, "left_anti").union(once)
