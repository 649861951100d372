"""Packing of documents into training sequences of a fixed length.

Every document becomes token ids and an end id. One longer than a sequence is
cut into whole sequences, with the shorter rest first. The rests and the
short documents are packed: dealt at random into blocks of a few thousand
pieces, each block packed on its own, so no task sees more than one block.

A block starts from a best-fit placement. While it uses more sequences than
its tokens need, a local search moves documents between underfull sequences,
exchanges one for one, or two for one, always towards a larger sum of squared
fills. That drains the emptiest sequences until they can be dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tokens import piece_encoder, slices, tokenizer_json
from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_PIECES = 4000
TOKENIZER = "byte_bpe_50k.json"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: only the first may be shorter than ``capacity``."""
    count = max(1, -(-total // capacity))
    return [total - (count - 1) * capacity] + [capacity] * (count - 1)


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` and cut each document into pieces of at most ``capacity`` ids."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition)
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids, start = ids + end, 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc))
                    start += length
            columns = zip(*rows)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def _best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Place sizes, largest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[place].append(item)
        else:
            room, place = capacity, len(bins)
            bins.append([item])
        room -= size
        if room:
            with_room[room].append(place)
            rooms |= 1 << room
    return bins


class _Search:
    """Local search over the underfull bins of one block."""

    def __init__(self, sizes: np.ndarray, bins: list[list[int]], capacity: int):
        self.sizes, self.bins, self.capacity = sizes, bins, capacity
        self.fill = np.array([sizes[b].sum() for b in bins], np.int64)
        self.place = np.empty(len(sizes), np.int64)
        for k, items in enumerate(bins):
            self.place[items] = k

    def _transfer(self, source: int, target: int, out: list[int], back: list[int]) -> None:
        for item in out:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self.place[item] = target
        for item in back:
            self.bins[target].remove(item)
            self.bins[source].append(item)
            self.place[item] = source
        moved = int(self.sizes[out].sum() - self.sizes[back].sum())
        self.fill[source] -= moved
        self.fill[target] += moved

    def improve(self, source: int) -> bool:
        """Take the step out of ``source`` that raises the squared fill most, if there is one."""
        own, fill = self.bins[source], self.fill
        underfull = np.flatnonzero((fill < self.capacity) & (fill > 0))
        underfull = underfull[underfull != source]
        others = np.flatnonzero((fill[self.place] < self.capacity) & (self.place != source))
        pairs = [(a, b) for i, a in enumerate(own) for b in own[i + 1:]]
        best, step = 0, None
        for out, candidates in [*(([a], None) for a in own), *(([a], others) for a in own), *((list(p), others) for p in pairs)]:
            target = underfull if candidates is None else self.place[candidates]
            moved = int(self.sizes[out].sum()) - (0 if candidates is None else self.sizes[candidates])
            # Moving m tokens from fill s to fill t changes the sum of squares by 2 m (t - s + m).
            gain = np.where((moved > 0) & (fill[target] + moved <= self.capacity), moved * (fill[target] - fill[source] + moved), 0)
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best, step = int(gain[k]), (int(target[k]), out, [] if candidates is None else [int(candidates[k])])
        if step is None:
            return False
        self._transfer(source, *step)
        return True


def pack_sizes(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Group item numbers into as few bins of ``capacity`` as the search finds.

    The search stops when the bins are as few as the sizes allow, or when no
    step out of any underfull bin raises the sum of squared fills.
    """
    search = _Search(sizes, _best_fit(sizes, capacity), capacity)
    least = -(-int(sizes.sum()) // capacity)
    stuck: set[int] = set()
    while np.count_nonzero(search.fill) > least:
        order = np.argsort(search.fill, kind="stable")
        source = next((int(k) for k in order if 0 < search.fill[k] < capacity and int(k) not in stuck), None)
        if source is None:
            break
        if not search.improve(source):
            stuck.add(source)
    return [b for b in search.bins if b]


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` token ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``definition`` is the tokenizer's JSON text. The result has one row per
    piece: the document, the piece's number, the document's ids before it, its
    length and checksum, its sequence and its place there. Pieces of a sequence
    lie one after the other from 0.

    A missing or empty text is packed as its end id alone. Repeated rows are
    packed as often as they occur. An empty table gives an empty result.
    """
    pieces = materialize(token_pieces(docs, definition, capacity, end_id).withColumn("row", F.monotonically_increasing_id()))
    whole = pieces.filter(F.col("length") == capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.filter(F.col("length") < capacity)
    blocks, columns = max(1, -(-rest.count() // block_pieces)), whole.columns

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("row", ignore_index=True)
        bins = pack_sizes(block["length"].to_numpy(), capacity)
        order = np.concatenate([np.array(b) for b in bins])
        counts = np.array([len(b) for b in bins])
        out = block.iloc[order]
        before = out["length"].cumsum().to_numpy() - out["length"].to_numpy()
        firsts = np.repeat(np.cumsum(counts) - counts, counts)
        sequence = int(block["block"].iloc[0]) * (1 << 32) + np.repeat(np.arange(len(bins)), counts)
        return out.assign(sequence_id=sequence, offset=before - before[firsts])[columns]

    packed = (
        rest.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
        .groupBy("block").applyInPandas(pack, PIECES + ", sequence_id long, offset long")
    )
    return whole.unionByName(packed)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_json(TOKENIZER))
