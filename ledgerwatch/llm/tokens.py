"""Token ids of whole texts, fast enough for a whole corpus.

A byte-level BPE tokenizer never merges across a space that follows a
non-space character, so a text can be cut there and each piece encoded alone.
Natural text repeats its pieces, so Arrow lists the distinct ones of a batch,
each worker keeps the ids of the pieces it has seen, and only new ones go to
the tokenizers library, many in one call. The ids equal those of encoding the
whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwatch.llm.workers import kept

MAX_CACHED_PIECES = 1_000_000
#: White space before a space, where a text must not be cut.
_SPACE_AFTER_SPACE = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}] "
_CUT = re.compile(r"(?<=\S) ")
#: How a byte-level vocabulary writes a space.
_SPACE = "\u0120"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of tokenizer file ``name`` in ``folder`` (by default the
    folder in the environment variable TOKENIZER_DIR).

    It is read where the job is started and travels with the tasks, so
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``bytes``."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._starts_with_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._starts_with_space[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self._after_space: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of each piece, a space in front of it, to the cache."""
        joined = [p for p in pieces if p and " " not in p and p == p.strip()]
        if joined:
            # Every piece brings one space, so the tokens that start with one show where the pieces start.
            ids = self._ids([" " + " ".join(joined)])[0]
            starts = (4 * np.flatnonzero(self._starts_with_space[ids])).tolist()
            if len(starts) == len(joined):
                raw = ids.tobytes()
                self._after_space.update(zip(joined, [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)])]))
        rest = [p for p in pieces if p not in self._after_space]
        self._after_space.update(zip(rest, [ids.tobytes() for ids in self._ids([" " + p for p in rest])]))

    def _encode_pieces(self, texts: pa.Array) -> list[bytes]:
        """The ids of texts that are given as lists of one or more pieces."""
        starts = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        pieces = texts.flatten()
        firsts = self._ids(pieces.take(pa.array(starts[:-1])).to_pylist())
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self._after_space.get, distinct))
        if None in known:
            self._learn([p for p, ids in zip(distinct, known) if ids is None])
            known = [self._after_space[p] if ids is None else ids for p, ids in zip(distinct, known)]
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        # The ids of all pieces now stand in one buffer, in the order of the texts.
        ends, raw = np.frombuffer(ids.buffers()[1], "<i8"), memoryview(ids.buffers()[2] or b"")
        return [first.tobytes() + raw[a:b] for first, a, b in zip(firsts, ends[starts[:-1] + 1].tolist(), ends[starts[1:]].tolist())]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text; a missing text counts as empty."""
        if len(self._after_space) > MAX_CACHED_PIECES:
            self._after_space.clear()
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        spaced = pc.match_substring_regex(texts, _SPACE_AFTER_SPACE)
        cut = pa.array([_CUT.split(t) for t in texts.filter(spaced).to_pylist()], pa.list_(pa.string()))
        plain = iter(self._encode_pieces(pc.split_pattern(texts.filter(pc.invert(spaced)), " ")))
        rare = iter(self._encode_pieces(cut))
        return [next(rare if s else plain) for s in spaced.to_pylist()]


def piece_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer, kept from task to task."""
    return kept(PieceEncoder, definition)


def slices(batch, rows: int = 500):
    """Cut an Arrow batch into smaller ones, to hold few texts as Python objects at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
