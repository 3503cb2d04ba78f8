"""Byte-pair encoding and decoding of whole corpora, exact and mostly without merging.

Each distinct word of a batch is encoded once. A greedy longest match proposes its tokens.
A token sequence is the byte-pair encoding of a word exactly when every two adjacent tokens
stay apart when merged on their own, so adjacent pairs are tested, all at once and each only
once per task. Only words with a failing pair go through the merge rules.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD_END = "</w>"
END = 256
NO_RANK = np.int64(1 << 40)
KEPT_WORDS = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """A tokenizer file's tokens, merge rules and word pattern, prepared for whole batches of words.

    Reads files whose tokens mark word ends and whose texts are lower-cased; white space only
    separates words.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("a BPE tokenizer with word ends is needed")
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        self.text = {i: t for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text.update({i: t for t, i in self.special.items()})
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))

        self.bytes_of: dict[int, tuple[int, ...]] = {}
        for token, i in model["vocab"].items():
            whole = token.endswith(WORD_END)
            self.bytes_of[i] = (*(byte_of[c] for c in token.removesuffix(WORD_END)), *([END] if whole else []))
        self.single = np.zeros((2, 256), np.int64)
        for b, letter in enumerate(byte_letters()):
            self.single[:, b] = model["vocab"][letter], model["vocab"][letter + WORD_END]

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([model["vocab"][a] << 20 | model["vocab"][b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([model["vocab"][a + b] for a, b in pairs], np.int64)
        self._build_trie()
        self.apart: dict[int, bool] = {}

    def _build_trie(self) -> None:
        steps: dict[int, int] = {}
        token_at = [-1]
        for i, letters in self.bytes_of.items():
            node = 0
            for b in letters:
                key = node << 9 | b
                if key not in steps:
                    steps[key] = len(token_at)
                    token_at.append(-1)
                node = steps[key]
            token_at[node] = i
        self.step_keys = np.array(sorted(steps), np.int64)
        self.step_nodes = np.array([steps[k] for k in self.step_keys.tolist()], np.int64)
        self.token_at = np.array(token_at, np.int64)

    def propose(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches of all words side by side: their tokens, and the word of each (-1 token: no match)."""
        word = np.arange(len(starts))
        pos, node = starts.copy(), np.zeros(len(starts), np.int64)
        best, best_end = np.full(len(starts), -1, np.int64), starts.copy()
        tokens, words = [], []
        while len(word):
            inside = pos < ends[word]
            key = node << 9 | letters[np.minimum(pos, len(letters) - 1)]
            at = np.minimum(np.searchsorted(self.step_keys, key), len(self.step_keys) - 1)
            goes = inside & (self.step_keys[at] == key)
            node = np.where(goes, self.step_nodes[at], 0)
            pos = pos + goes
            token = np.where(goes, self.token_at[node], -1)
            best, best_end = np.where(token >= 0, token, best), np.where(token >= 0, pos, best_end)
            stop = ~goes
            if stop.any():
                tokens.append(best[stop])
                words.append(word[stop])
                pos = np.where(stop, best_end, pos)
                done = stop & ((best < 0) | (best_end >= ends[word]))
                best = np.where(stop, -1, best)
                word, pos, node, best, best_end = (x[~done] for x in (word, pos, node, best, best_end))
        tokens, words = np.concatenate(tokens), np.concatenate(words)
        order = np.argsort(words, kind="stable")
        return tokens[order], words[order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_RANK)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules in order to many words at once; ``word`` numbers each symbol's word, ascending."""
        done_symbols, done_words = [], []
        rank = np.full(len(symbols), NO_RANK)
        rank[:-1] = np.where(word[:-1] == word[1:], self.ranks(symbols[:-1], symbols[1:]), NO_RANK)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            open_ = lowest < NO_RANK
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_words.append(word[~open_])
                symbols, word, rank, lowest = symbols[open_], word[open_], rank[open_], lowest[open_]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == lowest)
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hit) != 1], np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]  # of overlapping pairs the left one merges
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            now = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            near = np.unique(np.r_[now[hit], np.maximum(now[hit] - 1, 0)])
            after = np.minimum(near + 1, len(symbols) - 1)
            joined = (near + 1 < len(symbols)) & (word[near] == word[after])
            rank[near] = np.where(joined, self.ranks(symbols[near], symbols[after]), NO_RANK)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_letters(self, words: list[tuple[int, ...] | list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as bytes, each with or without ``END``, by the merge rules."""
        lengths = np.array([len(w) for w in words])
        letters = np.array([b for w in words for b in w], np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        last = np.r_[letters[1:] == END, False] & np.r_[word[1:] == word[:-1], False]
        inner = letters != END
        return self.merge(self.single[last[inner].astype(int), letters[inner]], word[inner])

    def pairs_apart(self, pairs: np.ndarray) -> np.ndarray:
        """For distinct adjacent pairs (left << 20 | right): whether merging on their own gives both tokens back."""
        new = [p for p in pairs.tolist() if p not in self.apart]
        if new:
            tokens, word = self.merge_letters([self.bytes_of[p >> 20] + self.bytes_of[p & 0xFFFFF] for p in new])
            first = np.searchsorted(word, np.arange(len(new)))
            two = np.bincount(word, minlength=len(new)) == 2
            second = np.minimum(first + 1, len(tokens) - 1)
            ok = two & ((tokens[first] << 20 | tokens[second]) == np.array(new))
            if len(self.apart) > 4 * KEPT_WORDS:
                self.apart = {p: self.apart[p] for p in pairs.tolist() if p in self.apart}
            self.apart.update(zip(new, ok.tolist()))
        return np.array([self.apart[p] for p in pairs.tolist()], bool)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The token ids of each word."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(b) + 1 for b in raw])
        ends = np.cumsum(lengths)
        letters = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8).astype(np.int64)
        letters[ends - 1] = END
        tokens, word = self.propose(letters, ends - lengths, ends)
        failed = np.zeros(len(words), bool)
        failed[word[tokens < 0]] = True
        side_by_side = (word[:-1] == word[1:]) & (tokens[:-1] >= 0) & (tokens[1:] >= 0)
        pairs, back = np.unique((tokens[:-1] << 20 | tokens[1:])[side_by_side], return_inverse=True)
        if len(pairs):
            failed[word[:-1][side_by_side][~self.pairs_apart(pairs)[back]]] = True
        if failed.any():
            again = np.flatnonzero(failed)
            merged, where = self.merge_letters([[*raw[i], END] for i in again.tolist()])
            good = ~failed[word]
            tokens, word = np.r_[tokens[good], merged], np.r_[word[good], again[where]]
            order = np.argsort(word, kind="stable")
            tokens, word = tokens[order], word[order]
        return np.split(tokens.astype("<u4"), np.searchsorted(word, np.arange(1, len(words))))

    def split(self, text: str) -> list[str]:
        """Words of a text in order; special tokens stay whole."""
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self.split(p))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words.findall(text.lower())


class Coder:
    """Encodes and decodes texts, remembering recent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.vocabulary.split(t) for t in texts]
        special = {t: np.array([i], "<u4").tobytes() for t, i in self.vocabulary.special.items()}
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        self.known.update(special)
        new = list({w for words in split for w in words} - self.known.keys())
        if new:
            self.known.update(zip(new, (ids.tobytes() for ids in self.vocabulary.encode_words(new))))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' text, separated by blanks."""
        return " ".join(map(self.vocabulary.text.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def small_batches(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, list[str]]]:
    """Parts of a column of about ``most`` bytes, null as empty, each with its first row."""
    start, size, part = 0, 0, []
    for i, text in enumerate(texts):
        value = text.as_py() or ""
        part.append(value)
        size += len(value)
        if size >= most:
            yield start, part
            start, size, part = i + 1, 0, []
    if part:
        yield start, part


_coders: dict[int, Coder] = {}


def tokenize(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True) -> DataFrame:
    """``id_col``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` for every row.

    The ids are those of the tokenizer file's own library without added tokens. Null texts count
    as empty and give no ids; repeated rows are encoded each; other columns are dropped. With
    ``decode`` off, ``decoded`` is null. The tokenizer file is read here and sent to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _coders:
            _coders.clear()
            _coders[key] = Coder(Vocabulary(shared.value))
        coder = _coders[key]
        for batch in batches:
            for start, texts in small_batches(batch.column(1)):
                ids = coder.encode(texts)
                text = [coder.decode(x) for x in ids] if decode else [None] * len(ids)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(ids)), pa.array(ids, pa.binary()), pa.array(text, pa.string())], ["id", "ids", "decoded"])

    return rows.mapInArrow(run, f"id {id_type}, ids binary, decoded string").withColumnRenamed("id", id_col)
