"""Token ids of words, encoded once per distinct word and process.

Vocabularies that never join tokens across white space encode a text as the
encodings of its words.  ``WordTokens`` keeps the ids of words already seen
and hands out whole batches as arrays.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import regex
import sentencepiece
import tokenizers

from strata.llm.token_counts import byte_symbols

#: Words kept before rare ones are dropped, which bounds a worker's memory.
MAX_WORDS = 200_000
#: A private-use character, which normalisation leaves alone.
SEPARATOR = "\uf8ff"


def ragged(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``first[i] ... first[i] + lengths[i] - 1`` of all runs, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)


class WordTokens:
    """A growing table of words and their token ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.row: dict[bytes, int] = {}
        self.tokens = np.zeros(0, np.int32)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.batches = np.zeros(0, np.int64)

    def _drop_rare(self) -> None:
        """Keep the words that came in more than one batch, unless they fill half the table."""
        kept = self.batches > 1
        if kept.sum() > MAX_WORDS // 2:
            return self._clear()
        place = np.cumsum(kept) - 1
        self.row = {word: int(place[i]) for word, i in self.row.items() if kept[i]}
        self.tokens = self.tokens[ragged(self.first[kept], self.length[kept])]
        self.length = self.length[kept]
        self.first = np.cumsum(self.length) - self.length
        self.batches = np.zeros(len(self.length), np.int64)

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The table row of each word; valid until the next call."""
        if len(self.row) > MAX_WORDS:
            self._drop_rare()
        _, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        content = data.tobytes()
        words = [content[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist())]
        new = [word for word in words if word not in self.row]
        if new:
            ids = self.encode([word.decode() for word in new])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self.row.update(zip(new, range(len(self.first), len(self.first) + len(new))))
            self.first = np.concatenate([self.first, len(self.tokens) + np.cumsum(lengths) - lengths])
            self.length = np.concatenate([self.length, lengths])
            self.batches = np.concatenate([self.batches, np.zeros(len(new), np.int64)])
            self.tokens = np.concatenate([self.tokens, np.fromiter((x for y in ids for x in y), np.int32, int(lengths.sum()))])
        rows = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        self.batches[rows] += 1
        return rows[inverse]


def piece_encoder(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], np.ndarray]:
    """An encoder of words by a SentencePiece model, and which ids are single bytes."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    is_byte = np.array([processor.is_byte(i) for i in range(processor.vocab_size())])
    return lambda words: processor.encode(words, num_threads=1), is_byte


class LowerCaseBpe:
    """Encodes words by a tokenizer file that drops white space, with its own library.

    The file's normaliser, split pattern and BPE model run apart, so that the
    model sees each distinct piece once; words that hold a special token's
    string take the library's whole path.
    """

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        self.whole = tokenizers.Tokenizer.from_str(definition)
        self.model = self.whole.model
        self.pieces = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}  # for str.translate
        self.special = regex.compile("|".join(regex.escape(x["content"]) for x in parsed["added_tokens"]) or r"(?!)")
        self.known: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        shown = piece.encode().decode("latin-1").translate(self.symbols)
        ids = self.known[piece] = [token.id for token in self.model.tokenize(shown)]
        return ids

    def __call__(self, words: list[str]) -> list[list[int]]:
        joined = SEPARATOR.join(words)
        normal = self.whole.normalizer.normalize_str(joined).split(SEPARATOR)
        if len(normal) != len(words):  # a word holds the separator
            normal = [self.whole.normalizer.normalize_str(word) for word in words]
        known, split, special = self.known, self.pieces.findall, self.special.search
        rows = [[i for piece in split(word) for i in known.get(piece) or self._piece(piece)] for word in normal]
        if special(joined):
            for i, word in enumerate(words):
                if special(word):
                    rows[i] = self.whole.encode(word, add_special_tokens=False).ids
        return rows
