"""Count the tokens of texts with finite-state transducers.

A byte-level BPE vocabulary is compiled into two deterministic transducers:

* ``PretokenScanner`` cuts a text into pretokens (words with their leading
  space, numbers, punctuation, white space).  Its states and transitions are
  a small table over character classes.  Texts are cut into chunks of equal
  length; each chunk yields a *state map* (the end state for every start
  state), the maps compose associatively, and a parallel prefix scan gives
  every chunk its true start state.
* ``BpeTransducer`` reads a pretoken byte by byte.  Each transition carries
  the number of tokens it adds to the encoding of the text read so far, so
  a pretoken's count is the sum along its path.  States are built when first
  reached and dropped together when the table is full.

Counts equal those of the vocabulary's own library without truncation or
added begin and end tokens; special tokens written in a text count as one.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow_text import slices

# Character classes.  The letters of the contractions 's 't 'm 'd 're 've 'll
# need classes of their own.
LETTER, SHORT, R_OR_V, E, ELL, NUMBER, SPACE, BLANK, APOSTROPHE, OTHER, END = range(11)

# States: what the pretoken under the last character is, and what is pending.
(FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_SPACE, ONE_BLANK, RUN_SPACE, RUN_BLANK,
 QUOTE, QUOTE_R_OR_V, QUOTE_ELL) = range(11)

#: Bits a transition emits: a pretoken starts at this character, at the one before.
HERE, BEFORE = 1, 2

CHUNK = 512
MAX_CACHED = 400_000


def _fresh(kind: int) -> int:
    """The state after a pretoken's first character."""
    if kind in (LETTER, SHORT, R_OR_V, E, ELL):
        return IN_LETTERS
    return {NUMBER: IN_NUMBERS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, APOSTROPHE: QUOTE, OTHER: IN_OTHERS, END: FRESH}[kind]


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and emitted bits, by the split rules of byte-level BPE.

    Letters, numbers and other characters form runs that take one leading
    space; of a run of white space the last character is left for what
    follows; contractions count only at the start of a pretoken.
    """
    letter = kind in (LETTER, SHORT, R_OR_V, E, ELL)
    white = kind in (SPACE, BLANK)
    run = IN_LETTERS if letter else IN_NUMBERS if kind == NUMBER else IN_OTHERS
    if kind == END:
        return FRESH, BEFORE if state in (QUOTE_R_OR_V, QUOTE_ELL) else 0
    if state in (ONE_SPACE, ONE_BLANK, RUN_SPACE, RUN_BLANK):
        if white:
            return (RUN_SPACE if kind == SPACE else RUN_BLANK), 0
        split = BEFORE if state in (RUN_SPACE, RUN_BLANK) else 0
        if state in (ONE_SPACE, RUN_SPACE):
            return run, split
        return _fresh(kind), split | HERE
    if state == QUOTE:
        if kind == SHORT:
            return FRESH, 0
        if kind == R_OR_V:
            return QUOTE_R_OR_V, 0
        if kind == ELL:
            return QUOTE_ELL, 0
        state = IN_OTHERS
    if state in (QUOTE_R_OR_V, QUOTE_ELL):
        if kind == (E if state == QUOTE_R_OR_V else ELL):
            return FRESH, 0
        state, bits = _step(IN_LETTERS, kind)
        return state, bits | BEFORE
    if state == run and not white:
        return state, 0
    return _fresh(kind), HERE


class PretokenScanner:
    """Finds where pretokens start, for many texts at once."""

    def __init__(self) -> None:
        table = [[_step(state, kind) for kind in range(11)] for state in range(11)]
        self.next = np.array([[to for to, _ in row] for row in table], np.uint8).ravel()
        self.emit = np.array([[bits for _, bits in row] for row in table], np.uint8).ravel()
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.kind = np.full(0x110000, OTHER, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
            for found in regex.finditer(pattern, every):
                self.kind[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
        self.kind[0xD800:0xE000] = OTHER
        for kind, letters in ((SHORT, "stmd"), (R_OR_V, "rv"), (E, "e"), (ELL, "l"), (SPACE, " "), (APOSTROPHE, "'")):
            self.kind[[ord(x) for x in letters]] = kind

    def starts(self, kinds: np.ndarray) -> np.ndarray:
        """Positions at which a pretoken starts; texts end with END."""
        n_chunks = -(-len(kinds) // CHUNK)
        padded = np.full(n_chunks * CHUNK, END, np.uint8)
        padded[: len(kinds)] = kinds
        steps = np.ascontiguousarray(padded.reshape(n_chunks, CHUNK).T)
        maps = np.tile(np.arange(11, dtype=np.uint8), (n_chunks, 1))
        for kind in steps:
            maps = self.next[maps * np.uint8(11) + kind[:, None]]
        entry = np.concatenate([[FRESH], scan_maps(maps)[:-1, FRESH]]).astype(np.uint8)
        bits = np.empty_like(steps)
        for i, kind in enumerate(steps):
            at = entry * np.uint8(11) + kind
            bits[i], entry = self.emit[at], self.next[at]
        bits = bits.T.ravel()
        begins = (bits & HERE).astype(bool)
        begins[:-1] |= (bits[1:] & BEFORE).astype(bool)
        return np.flatnonzero(begins[: len(kinds)])


def scan_maps(maps: np.ndarray) -> np.ndarray:
    """Inclusive prefix composition of state maps, in log2(n) parallel steps."""
    maps, shift = maps.copy(), 1
    while shift < len(maps):
        maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift].astype(np.intp), axis=1)
        shift *= 2
    return maps


class BpeTransducer:
    """Counts the BPE tokens of a pretoken along a path of weighted transitions.

    The BPE encoding of a prefix ends in the one token that may follow the
    token before it, where a pair may stand together if BPE encodes its
    joined bytes as that pair.  A state keeps, for every position from which
    a token may still be under way, that token's place in the vocabulary
    trie, the token that ends there and how many tokens the encoding had.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: dict[tuple[bytes, bytes], int]) -> None:
        self.merges = merges
        self.parts = {left + right: (left, right, rank) for (left, right), rank in merges.items()}
        if len(self.parts) < len(merges):
            raise ValueError("two merges make the same token")
        self.trie: list[dict[int, int]] = [{}]
        self.token: list[bytes | None] = [None]
        for token in vocabulary:
            node = 0
            for byte in token:
                if byte not in self.trie[node]:
                    self.trie[node][byte] = len(self.trie)
                    self.trie.append({})
                    self.token.append(None)
                node = self.trie[node][byte]
            self.token[node] = token
        self._forget()

    def _forget(self) -> None:
        start = ((0, b"", 0),)
        self.states = {start: 0}
        self.keys = [start]
        self.moves: list[dict[int, tuple[int, int]]] = [{}]
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}

    def encode(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the pair of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.merges.get(pair, len(self.merges)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.merges):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts at the left (0) or right (1) end of a token while it is built.

        Each comes with the rank of the merge that uses it up.
        """
        if (token, side) not in self.edges:
            edge, part, used = [], token, len(self.merges)
            while True:
                edge.append((part, used))
                if part not in self.parts:
                    break
                used = self.parts[part][2]
                part = self.parts[part][side]
            self.edges[token, side] = edge
        return self.edges[token, side]

    def _together(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves ``left`` and ``right`` apart when they touch.

        They join if parts at their touching ends merge before both are used
        up; of equal merges the one further left comes first.
        """
        if not left:
            return self.encode(right) == [right]
        for a, a_used in self._edge(left, 1):
            for b, b_used in self._edge(right, 0):
                rank = self.merges.get((a, b))
                if rank is not None and rank < a_used and rank <= b_used:
                    return False
        return True

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition of ``state`` on ``byte``: next state, tokens added."""
        open_, last, count = [], None, 0
        for node, before, tokens in self.keys[state]:
            child = self.trie[node].get(byte)
            if child is None:
                continue
            token = self.token[child]
            if last is None and token is not None and self._together(before, token):
                last, count = token, tokens + 1
            if self.trie[child]:
                open_.append((child, before, tokens))
        if last is None:
            raise ValueError("the vocabulary lacks single bytes")
        key = (*((node, before, tokens - count) for node, before, tokens in open_), (0, last, 0))
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
            self.moves.append({})
        move = self.moves[state][byte] = self.states[key], count
        return move

    def count(self, pretoken: bytes) -> int:
        if len(self.keys) > MAX_CACHED:
            self._forget()
        state = total = 0
        for byte in pretoken:
            state, added = self.moves[state].get(byte) or self._move(state, byte)
            total += added
        return total


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Counts(dict):
    """Token count of each pretoken seen so far."""

    def __init__(self, transducer: BpeTransducer) -> None:
        self.transducer = transducer

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= MAX_CACHED:
            self.clear()
        count = self[pretoken] = self.transducer.count(pretoken.encode())
        return count


class TokenCounter:
    """Counts tokens by a byte-level BPE vocabulary given as JSON text."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        model, symbols = parsed["model"], byte_symbols()
        raw = lambda token: bytes(symbols[c] for c in token)
        special = [x["content"] for x in parsed["added_tokens"]]
        pairs = (x.split(" ") if isinstance(x, str) else x for x in model["merges"])
        merges = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        vocabulary = {raw(token): i for token, i in model["vocab"].items() if token not in special}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.scanner = PretokenScanner()
        self.counts = _Counts(BpeTransducer(vocabulary, merges))

    def __call__(self, texts: list[str | None]) -> list[int]:
        totals, pieces, owner = np.zeros(len(texts), np.int64), [], []
        for i, text in enumerate(texts):
            parts = self.special.split(text or "")
            totals[i] = len(parts) - 1
            pieces += parts
            owner += [i] * len(parts)
        if not pieces:
            return []
        joined = "\0".join(pieces) + "\0"
        kinds = self.scanner.kind[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(x) + 1 for x in pieces]) - 1
        kinds[ends] = END
        starts = self.scanner.starts(kinds)
        starts = starts[kinds[starts] != END]
        cuts = np.sort(np.concatenate([starts, ends]))
        stops = cuts[1:][kinds[cuts[:-1]] != END]
        words = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        sums = np.concatenate([[0], np.cumsum(np.fromiter(map(self.counts.__getitem__, words), np.int64, len(words)))])
        per_piece = np.diff(sums[np.searchsorted(starts, ends)], prepend=0)
        np.add.at(totals, owner, per_piece)
        return totals.tolist()


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(text: Column, definition: str) -> Column:
    """Tokens of each text by the byte-level BPE vocabulary ``definition``.

    ``definition`` is the content of a tokenizer's JSON file.  NULL and empty
    texts have no tokens.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = _counter(definition)
        return pa.array([n for part in slices(texts) for n in counter(part.to_pylist())], pa.int64())

    return counted(text)


def token_counts(
    documents: DataFrame, definition: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document its id, UTF-8 bytes, tokens and whether they exceed ``limit``.

    Repeated rows are counted each; other columns are left out.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return documents.select(
        F.col(id_column),
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_tokens(text, definition).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
