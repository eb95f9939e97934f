"""Rank all documents for a set of query items by their words.

Much of a crawl is the same to a search: copies, near copies that differ only in
words no item asks for, and short texts that share one or two words.  So each
document is first reduced to its bag, the counts of those of its words that
occur in some item, and its length class ``m``.  Documents with equal bags and
equal ``m`` form a class and have equal scores for every item.  Classes are found
by a hash and the comparison of the whole bags, scored once, and then expanded to their
documents by ascending id.  No item can need more documents of one class
than it returns, so a class keeps only that many of its least ids, however many
copies it has.

All arithmetic is in whole numbers of 64 bits but for the word weights

    w = floor(1000 ln((2N + 2) / (2 df + 1))),

and a document scores the sum of ``w * (10^9 tf div (1000 tf + 12 m))`` over an item's words.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrow_text import ALPHANUMERIC, LOWER, fold_lists, slices, utf8, word_spans, span_hashes
from strata.llm.sharing import Shared, share
from strata.session import new_work_folder

RESULTS = 20
#: Cells of the table of words and items that every task gets (32 MB); more items take more passes over the classes.
WEIGHT_CELLS = 4_000_000
#: Cells of the table of partial scores that a task holds at a time (32 MB).
SCORE_CELLS = 4_000_000


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z in lower case, and each text's first word."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
    return span_hashes(data, starts, ends), first


@dataclass(frozen=True)
class ItemWords:
    """The words of all items in ascending order of their hash, and how often each item holds them."""

    vocabulary: np.ndarray
    item: np.ndarray
    word: np.ndarray
    times: np.ndarray


def item_words(texts: list[str | None]) -> ItemWords:
    hashes, first = text_words(pa.array(texts, pa.string()))
    vocabulary, word = np.unique(hashes, return_inverse=True)
    item = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs, times = np.unique(np.stack([item, word]), axis=1, return_counts=True)
    return ItemWords(vocabulary, pairs[0], pairs[1], times)


def item_blocks(held: ItemWords, items: int, cells: int = WEIGHT_CELLS) -> Iterator[tuple[int, int]]:
    """Cut the items into runs whose table of words and items has at most ``cells`` cells, or that are one item."""
    pairs = np.searchsorted(held.item, np.arange(items + 1))
    start = 0
    while start < items:
        end = start + 1
        while end < items and (pairs[end + 1] - pairs[start]) * (end + 1 - start) <= cells:
            end += 1
        yield start, end
        start = end


def bags(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Per text its number of words, and the places and counts of the words that ``vocabulary`` holds."""
    hashes, first = text_words(texts)
    place = np.searchsorted(vocabulary, hashes)
    known = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
    owner = np.searchsorted(first, known, "right") - 1
    held, times = np.unique(owner * max(len(vocabulary), 1) + place[known], return_counts=True)
    bounds = np.searchsorted(held, np.arange(len(texts) + 1) * max(len(vocabulary), 1))
    words = held % max(len(vocabulary), 1)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first).astype(np.int64)), fold_lists(words.astype(np.int32), bounds), fold_lists(times.astype(np.int64), bounds)],
        ["n", "words", "times"],
    )


@dataclass(frozen=True)
class Scorer:
    """Weighted counts of words in one block of items."""

    weights: np.ndarray  # vocabulary x items

    def scores(self, m: np.ndarray, words: np.ndarray, times: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Scores of all items for each class; ``bounds`` cuts words and counts into classes, none of them empty."""
        strength = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(m, np.diff(bounds)))
        return np.add.reduceat(self.weights[words] * strength[:, None], bounds[:-1], axis=0)


def best_places(item: np.ndarray, score: np.ndarray, first: np.ndarray, results: int) -> np.ndarray:
    """The rows of the best classes of each item; of equal scores the one with the least document comes first."""
    order = np.lexsort([first, -score, item])
    rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    return order[rank < results]


@lru_cache(maxsize=4)
def _loaded(shared: Shared):
    return pickle.loads(shared.value)


def _classes(bagged: DataFrame, words: int, total: int, results: int) -> DataFrame:
    """(m, words, times, ids) of each class; ``ids`` are its least ones in ascending order."""
    # In decimals, as the product may exceed 64 bits.
    length = F.expr(f"cast(25 * cast(n as decimal(20,0)) * {total} div {max(words, 1)} as bigint)")
    keyed = bagged.where(F.size("words") > 0).select("doc_id", (75 + length).alias("m"), "words", "times")
    same = ["hash", "m", "words", "times"]
    ranked = keyed.withColumn("hash", F.xxhash64("m", "words", "times")).withColumn(
        "place", F.row_number().over(Window.partitionBy(*same).orderBy(F.col("doc_id").asc_nulls_last()))
    )
    # Spark applies this limit before it shuffles, so a class of any size sends few rows.
    ids = F.transform(F.array_sort(F.collect_list(F.struct("place", "doc_id"))), lambda x: x["doc_id"])
    return ranked.where(F.col("place") <= results).groupBy(*same).agg(ids.alias("ids")).drop("hash")


def ranked_documents(
    spark: SparkSession,
    documents: DataFrame,
    items: DataFrame,
    results: int = RESULTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score) of the best documents with a score above 0 for each item.

    Equal scores are ranked by ascending document id, a missing id last.
    Texts without words, NULL included, are found by no item and find nothing.
    Repeated documents and repeated items each count as rows of their own.
    """
    # The stated queries; their words, not the documents', are what every task gets.
    asked = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("content")).collect()
    held = item_words([row["content"] for row in asked])
    vocabulary = share(spark, pickle.dumps(held.vocabulary))

    @F.arrow_udf("n long, words array<int>, times array<long>")
    def bag(texts: pa.Array) -> pa.Array:
        parts = [bags(part, _loaded(vocabulary)) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else bags(texts, _loaded(vocabulary))

    folder = new_work_folder(spark, "bags")
    documents.select(F.col(id_column).cast("long").alias("doc_id"), bag(text_column).alias("bag")).select("doc_id", "bag.*").write.parquet(folder)
    bagged = spark.read.parquet(folder)
    totals = bagged.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    frequency = np.zeros(len(held.vocabulary), np.int64)
    for row in bagged.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        frequency[row["word"]] = row["count"]
    weight = np.array(
        [math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64
    )
    folder = new_work_folder(spark, "bag-classes")
    _classes(bagged, totals["words"], totals["documents"], results).write.parquet(folder)
    classes = spark.read.parquet(folder)

    found = spark.createDataFrame([], "item int, score long, ids array<long>")
    for start, end in item_blocks(held, len(asked)):
        found = found.union(_best_classes(spark, classes, held, weight, start, end - start, results))
    members = found.select("item", "score", F.explode("ids").alias("doc_id"))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(asked)], f"item int, item_id {items.schema[item_column].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select(F.col("item_id").alias(item_column), "rank", F.col("doc_id").alias(id_column), "score")


def _best_classes(
    spark: SparkSession, classes: DataFrame, held: ItemWords, weight: np.ndarray, start: int, count: int, results: int
) -> DataFrame:
    """(item, score, ids): the classes that may hold results of each item of one block, from every task."""
    mine = (held.item >= start) & (held.item < start + count)
    words, word = np.unique(held.word[mine], return_inverse=True)
    weights = np.zeros((len(words) + 1, count), np.int64)  # the last line is for words of other blocks
    weights[word, held.item[mine] - start] = held.times[mine] * weight[held.word[mine]]
    line = np.full(len(held.vocabulary), len(words), np.int32)
    line[words] = np.arange(len(words))
    shared = share(spark, pickle.dumps((line, Scorer(weights))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, scorer = _loaded(shared)
        kind = pa.list_(pa.int64())
        item, score, first, ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], kind)
        least = np.zeros(count, np.int64)  # what a class must exceed or equal to be among the results
        for batch in batches:
            m, held_words, times, members = (batch.column(i) for i in range(4))
            bounds = held_words.offsets.to_numpy().astype(np.int64)
            of_class = members.offsets.to_numpy()
            least_ids = members.values.fill_null(np.iinfo(np.int64).max).to_numpy()[of_class[:-1]]
            values, counts, lengths = held_words.values.to_numpy(), times.values.to_numpy(), m.to_numpy()
            shift = times.offsets[0].as_py() - bounds[0]
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SCORE_CELLS // count, "right")) - 1)
                cut = slice(bounds[at], bounds[end])
                table = scorer.scores(
                    lengths[at:end], line[values[cut]], counts[bounds[at] + shift : bounds[end] + shift], bounds[at : end + 1] - bounds[at]
                )
                row, column = np.nonzero((table >= least) & (table > 0))
                item, score = np.concatenate([item, column]), np.concatenate([score, table[row, column]])
                first = np.concatenate([first, least_ids[at:end][row]])
                ids = pa.concat_arrays([ids, members.take(pa.array(row + at)).cast(kind)])
                best = best_places(item, score, first, results)
                item, score, first, ids = item[best], score[best], first[best], ids.take(pa.array(best))
                full = np.bincount(item, minlength=count) >= results
                last = np.full(count, np.iinfo(np.int64).max)
                np.minimum.at(last, item, score)
                least = np.where(full, last, 0)
                at = end
        yield pa.RecordBatch.from_arrays([pa.array((item + start).astype(np.int32)), pa.array(score), ids], ["item", "score", "ids"])

    return classes.select("m", "words", "times", "ids").mapInArrow(scored, "item int, score long, ids array<long>")
