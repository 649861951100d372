"""BPE encoding by a tokenization automaton, and decoding from its arc labels.

A token sequence is the BPE encoding of its word exactly if a certain finite
automaton accepts it. The automaton is built merge by merge. It starts as one
state that every single symbol leads back to. Merging ``u`` and ``v`` means
that ``v`` may no longer follow a plain ``u``: the state behind ``u`` is copied
without its ``v`` arc, ``u`` now leads to the copy, and wherever ``u`` can be
read, a new arc ``uv`` leads to where ``v`` led.

All arcs of one token lead to the same state, so the automaton is a state per
token and a bit per (token, state): whether the token may be read there. A word
is encoded left to right. Every prefix has exactly one accepted path, so its
last token decides which tokens can follow.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tokens import slices, tokenizer_json
from ledgerwatch.llm.workers import kept
from ledgerwatch.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_WORDS = 600_000


def byte_symbols() -> list[str]:
    """The printable symbol that stands for each byte in byte-level vocabularies:
    itself where Latin-1 prints it, else the next character from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    symbols = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [symbols[b] for b in range(256)]


class Automaton:
    """The automaton of a BPE model given by its vocabulary, merges and word-end suffix."""

    START = 0

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.vocab, self.suffix = vocab, suffix
        made = [a + b for a, b in merges]
        created = set(made)
        order = [t for t in vocab if t not in created] + made
        self.row = {t: i for i, t in enumerate(order)}
        self.state = {t: self.START for t in order if not t.endswith(suffix)}
        self.longest = max(map(len, order))

        # Which states get copied depends only on who shares them, so their number is known first.
        users, steps = [len(self.state) - sum(not t.endswith(suffix) for t in made) + 1], []
        state = {t: self.START for t in order[:len(order) - len(made)] if not t.endswith(suffix)}
        for (u, v), uv in zip(merges, made):
            if not v.endswith(suffix):
                state[uv] = state[v]
                users[state[v]] += 1
            old = state[u]
            if users[old] > 1:
                users[old] -= 1
                users.append(1)
                state[u] = len(users) - 1
            steps.append((old, state[u]))
        self.state = state

        # 64 states to a block, a word per token in each: copying a state and copying a token both stay fast.
        self.tokens = len(order)
        closed = np.zeros((-(-len(users) // 64), self.tokens), "<u8")
        one = np.uint64(1)
        for k, ((u, v), (old, new)) in enumerate(zip(merges, steps), len(order) - len(made)):
            row_u, row_v = self.row[u], self.row[v]
            to = np.uint64(new & 63)
            if old != new:
                arcs = (closed[old >> 6, :k] >> np.uint64(old & 63)) & one
                closed[new >> 6, :k] |= arcs << to
            if closed[new >> 6, row_v] >> to & one:
                closed[:, k] = ~np.uint64(0)  # v never follows u, so the merge never happens
                continue
            closed[new >> 6, row_v] |= one << to
            closed[:, k] = closed[:, row_u]
        self.closed = closed.tobytes()

    def encode(self, symbols: str) -> list[str]:
        """The tokens of one word, given as symbols without the word-end suffix."""
        row, closed, tokens, states = self.row, self.closed, self.tokens, self.state
        size = len(symbols)
        state, came = [self.START] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            tail = self.suffix if end == size else ""
            for start in range(max(0, end - self.longest), end):
                token = symbols[start:end] + tail
                at = row.get(token)
                if at is not None:
                    before = state[start]
                    if not closed[((before >> 6) * tokens + at) * 8 + ((before & 63) >> 3)] >> (before & 7) & 1:
                        came[end] = start
                        state[end] = states.get(token, self.START)
                        break
            else:
                raise ValueError("the vocabulary lacks a symbol of the word")
        path, end = [], size
        while end:
            start = came[end]
            path.append(symbols[start:end] + (self.suffix if end == size else ""))
            end = start
        return path[::-1]


class WordBpe:
    """Encodes and decodes texts as the tokenizer definition says: lower case,
    words by its split pattern, BPE with a word-end suffix, labels joined by spaces."""

    #: Below U+0300 a text is in composed form already and every library agrees on letters and digits.
    _PLAIN = regex.compile("[\u0000-˿]*")
    _WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\xa0\p{L}\p{N}]+")

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = json.loads(definition)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._automaton = Automaton(model["vocab"], merges, model["end_of_word_suffix"])
        library = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        added = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self._added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        labels = {i: t for t, i in [*model["vocab"].items(), *added.items()]}
        self._labels = [labels.get(i, "") for i in range(max(labels) + 1)]
        self._symbols = byte_symbols()
        self._plain: dict[str, bytes] = {}
        self._split: dict[str, bytes] = {}

    def _word(self, symbols: str) -> bytes:
        vocab = self._automaton.vocab
        return np.array([vocab[t] for t in self._automaton.encode(symbols)], "<u4").tobytes()

    def _part(self, text: str) -> bytes:
        if self._PLAIN.fullmatch(text):
            cache, words = self._plain, self._WORDS.findall(text.lower())
            for word in set(words).difference(cache):
                cache[word] = self._word("".join([self._symbols[b] for b in word.encode()]))
        else:
            cache = self._split
            words = [w for w, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(text))]
            for word in set(words).difference(cache):
                cache[word] = self._word(word)
        return b"".join(map(cache.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; a missing text has none."""
        if len(self._plain) + len(self._split) > MAX_CACHED_WORDS:
            self._plain.clear()
            self._split.clear()
        text = text or ""
        if self._cut is None or not self._cut.search(text):
            return self._part(text)
        return b"".join([self._added.get(p) or self._part(p) for p in self._cut.split(text)])

    def decode(self, ids: bytes) -> str:
        """The arc labels of ``ids``, with spaces between."""
        return " ".join(map(self._labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def word_bpe(definition: str) -> WordBpe:
    """The worker's compiled automaton, kept from task to task."""
    return kept(WordBpe, definition)


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Encode ``text`` of each row and decode the ids again.

    ``definition`` is the JSON text of a BPE tokenizer with a word-end suffix
    and no decoder. Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit)
    and ``decoded``, one row per input row; a missing or empty text has no ids.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(definition)
        for batch in (part for whole in batches for part in slices(whole, 200)):
            ids = [bpe.encode(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary, decoded string")


def word_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table; return token counts and digests."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_json(TOKENIZER))
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
