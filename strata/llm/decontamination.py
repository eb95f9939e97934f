"""Find benchmark passages in documents with one Aho-Corasick automaton.

Questions and answers are normalised to lower-case words and cut into
windows of consecutive words.  Every word of the benchmark's vocabulary gets
one symbol, so a window is a short string and the automaton needs one node
per word.  A document becomes a string of symbols too, with one shared
symbol for all other words, and is scanned once; the words of an occurrence
map back to their place in the original text.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_text import ALPHANUMERIC, LOWER, slices, span_hashes, utf8, word_spans
from strata.llm.sharing import Shared, share

WINDOW = 10
#: Shorter items are no reason to drop a document.
MIN_ITEM_WORDS = 5
#: The automaton is held by every Python worker; larger benchmarks are refused.
MAX_BENCHMARK_BYTES = 64_000_000
#: Stands for every word that the benchmark lacks.
UNKNOWN = 1

RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def _symbols(count: int) -> np.ndarray:
    """``count`` characters for words, leaving out the surrogates."""
    codes = np.arange(UNKNOWN + 1, UNKNOWN + 1 + count, dtype=np.uint32)
    return codes + np.where(codes >= 0xD800, 0x800, 0).astype(np.uint32)


@dataclass
class PassageFinder:
    """The automaton, the hashes of its words in ascending order, the item ids."""

    automaton: ahocorasick.Automaton
    vocabulary: np.ndarray
    items: list[str]
    longest: int

    @classmethod
    def build(cls, rows: list[tuple[str | None, str | None]], window: int = WINDOW) -> PassageFinder:
        """``rows`` are (item id, text); passages without an id still mark words."""
        items = sorted({x for x, _ in rows if x is not None})
        number = {x: i for i, x in enumerate(items)}
        data, bounds = utf8(pa.array([text for _, text in rows], pa.string()))
        data = LOWER[data]
        starts, ends, first = word_spans(data, bounds, ALPHANUMERIC)
        hashes = span_hashes(data, starts, ends)
        vocabulary = np.unique(hashes)
        if len(vocabulary) > 1_000_000:
            raise ValueError("the benchmark has over a million different words")
        codes = _symbols(len(vocabulary))[np.searchsorted(vocabulary, hashes)] if len(hashes) else np.zeros(0, np.uint32)
        text = codes.astype("<u4").tobytes().decode("utf-32-le")
        found: dict[str, set[int]] = {}
        for (item, _), a, b in zip(rows, first[:-1].tolist(), first[1:].tolist()):
            for k in range(a, max(a + 1, b - window + 1) if b > a else a):
                found.setdefault(text[k : min(k + window, b)], set()).update([number[item]] if item is not None else [])
        automaton = ahocorasick.Automaton()
        for words, holders in found.items():
            automaton.add_word(words, (len(words), tuple(holders)))
        automaton.make_automaton()
        return cls(automaton, vocabulary, items, max(map(len, found), default=0))

    def find(self, texts: pa.Array) -> pa.Array:
        """Per text: words, words in an occurrence, items that occur, spans.

        Spans are code points of the original text, end exclusive; touching
        and overlapping occurrences are one span.
        """
        data, bounds = utf8(texts)
        lower = LOWER[data]
        starts, ends, first = word_spans(lower, bounds, ALPHANUMERIC)
        hit = np.zeros(len(starts) + 1, np.int64)
        items: list[list[str]] = [[] for _ in range(len(texts))]
        if self.longest and len(starts):
            hashes = span_hashes(lower, starts, ends)
            at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            codes = np.where(self.vocabulary[at] == hashes, _symbols(len(self.vocabulary))[at], UNKNOWN)
            words = codes.astype("<u4").tobytes().decode("utf-32-le")
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                holders: set[int] = set()
                for last, (length, names) in self.automaton.iter(words[a:b]):
                    hit[a + last - length + 1] += 1
                    hit[a + last + 1] -= 1
                    holders.update(names)
                items[i] = sorted(self.items[k] for k in holders)
        inside = np.cumsum(hit[:-1]) > 0
        counts = np.concatenate([[0], np.cumsum(inside)])
        spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(np.diff(counts[first])):
            a, b = first[i], first[i + 1]
            turns = np.flatnonzero(np.diff(inside[a:b].astype(np.int8), prepend=0, append=0))
            text = data[bounds[i] : bounds[i + 1]]
            points = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
            begin = points[starts[a + turns[::2]] - bounds[i]]
            end = points[ends[a + turns[1::2] - 1] - bounds[i]]
            spans[i] = [{"start": x, "end": y} for x, y in zip(begin.tolist(), end.tolist())]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(first), pa.int64()),
                pa.array(np.diff(counts[first]), pa.int64()),
                pa.array(items, pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ],
            ["n_words", "n_hit", "items", "spans"],
        )


def collect_passages(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> list[tuple[str | None, str | None]]:
    """The benchmark's (id, text) rows, refused beyond ``MAX_BENCHMARK_BYTES``."""
    rows = benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("passage")).distinct()
    size = rows.agg(F.sum(F.octet_length("passage")).alias("size")).first()["size"] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; the automaton takes {MAX_BENCHMARK_BYTES}")
    return [(row["item"], row["passage"]) for row in rows.collect()]


@lru_cache(maxsize=2)
def _finder(shared: Shared) -> PassageFinder:
    return pickle.loads(shared.value)


def find_passages(spark: SparkSession, text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """A struct of ``RESULT`` for each text; NULL and empty texts have no words.

    An item with fewer than ``window`` words is one window; an item without
    words never occurs.
    """
    shared = share(spark, pickle.dumps(PassageFinder.build(collect_passages(benchmark), window)))

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        finder = _finder(shared)
        parts = [finder.find(part) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else finder.find(texts)

    return found(text)


def contamination(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document the words, hit words, occurring items and their spans."""
    return documents.select(
        F.col(id_column), find_passages(spark, F.col(text_column), benchmark).alias("found")
    ).select(id_column, "found.*")


def decontaminate(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_text_column: str = "text"
) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns.

    Items of fewer than ``MIN_ITEM_WORDS`` words, such as one-word answers, occur in many
    texts that never saw the benchmark, and exclude none.
    """
    words = F.regexp_count(item_text_column, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    telling = benchmark.where(words >= MIN_ITEM_WORDS)
    return documents.where(find_passages(spark, F.col(text_column), telling)["n_hit"] == 0)
