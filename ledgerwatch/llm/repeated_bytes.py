"""Removal of byte strings that occurred earlier in the corpus.

Every byte of a text that lies in a string of 100 bytes which also starts
earlier is removed. Sorting every suffix of the corpus would move many times its
size, so passages that cannot repeat are left out first, without losing any:

1. Of the 8-byte grams in a string, the one with the smallest hash is its
   anchor. Equal strings have their anchor at the same place, and the strings
   of one anchor start next to each other. They form up to four units, by the
   quarter of them in which the anchor lies. All strings of a unit share a core of
   over 70 bytes. Only units whose core occurs twice go on.
2. Units with equal bytes are repeated as a whole: all but the first are removed.
3. The suffixes of first units that share their core are sorted with a difference
   cover. Neighbours in that order with 100 equal bytes are copies.

Hashes only decide which passages meet; copies are found by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tokens import slices
from ledgerwatch.llm.workers import let_go
from ledgerwatch.operators.joins import keep_keys
from ledgerwatch.session import materialize, scratch_path
from ledgerwatch.sources.tables import read_table

LENGTH = 100
GRAM = 8
PARTS = 4
BUCKET_BYTES = 16 << 20  #: text per group of cores
BUCKET_UNITS = 100_000  #: passages per group
CHUNK_UNITS = 1 << 20  #: cores, and below bytes of passages, that a task holds at once
CHUNK_BYTES = 64 << 20
PACKED_BYTES = 32 << 20
SORTED_BYTES = 1_000_000  #: passages whose suffixes are sorted at once

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(17).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Hashes:
    """Hashes of any substrings of one byte string, from sums over its prefixes."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        size = len(data) + 1
        if len(Hashes._powers) < size:
            steps = np.full(2 * size, _BASE, np.uint64), np.full(2 * size, _INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            Hashes._powers, Hashes._inverses = map(np.multiply.accumulate, steps)
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(_SYMBOLS[np.frombuffer(data, np.uint8)] * self._powers[:size - 1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def every(self, length: int) -> np.ndarray:
        """Of all substrings of ``length`` bytes, by their start."""
        sums = self._sums
        return _mix((sums[length:] - sums[:-length]) * self._inverses[:len(sums) - length])


def units(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings of each unit of ``data``, and the hash of the unit's core."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    hashes, span = Hashes(data), length - GRAM + 1
    # The hash in the high half, the place in the low half: the smallest is the leftmost smallest gram.
    least = hashes.every(GRAM) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(data) - GRAM + 1, dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchor))
    part = -(-span // PARTS)
    quarter = (anchor - starts) // part
    cuts = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(quarter) != 0)) + 1
    first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(anchor)]]) - 1
    at, quarter = anchor[first], quarter[first]
    core = hashes.of(at - quarter * part, at - np.minimum(quarter * part + part, span) + 1 + length)
    return first, last, (core ^ quarter.astype(np.uint64)).view(np.int64)


def _arrow_rows(columns, types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


class _Cores:
    """Places of cores, packed in columns of bytes that compress well."""

    ROW = 20  # bytes: core, document, unit

    @classmethod
    def pack(cls, *columns: np.ndarray) -> bytes:
        planes = [c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
        return pa.compress(b"".join(planes), "zstd", asbytes=True)

    @classmethod
    def unpack(cls, count: int, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        planes = np.frombuffer(pa.decompress(data, cls.ROW * count, "zstd", asbytes=True), np.uint8).reshape(cls.ROW, count)
        core, doc, unit = (np.ascontiguousarray(planes[a:b].T) for a, b in ((0, 8), (8, 16), (16, 20)))
        return core.view(np.uint64).ravel(), doc.view(np.int64).ravel(), unit.view(np.int32).ravel()


def _repeated_units(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``wanted``, the numbers of its units whose core occurs more than once in the corpus."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each bucket gets a core once from here. Places of cores that already repeat here go to buckets below 0."""
        let_go()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            core, doc, unit = map(np.concatenate, zip(*found))
            found.clear()
            order = np.argsort(core)
            core, doc, unit = core[order], doc[order], unit[order]
            new = np.concatenate([[True], core[1:] != core[:-1]])
            again = ~(new & np.concatenate([new[1:], [True]]))
            rows = [(-1 - int(core[0] % np.uint64(buckets)), int(again.sum()), _Cores.pack(core[again], doc[again], unit[again]))] if again.any() else []
            core, doc, unit = core[new], doc[new], unit[new]
            bucket = (core % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                rows.append((int(bucket[part[0]]), len(part), _Cores.pack(core[part], doc[part], unit[part])))
            return _arrow_rows(zip(*rows), [pa.int64(), pa.int64(), pa.binary()], ["bucket", "count", "data"])

        waiting = 0
        for batch in (part for whole in batches for part in slices(whole, 200)):
            for doc, text in zip(*[c.to_pylist() for c in batch.columns]):
                core = units(text, length)[2]
                if len(core):
                    # 48 bits are enough here; a chance match only costs a comparison.
                    found.append((core.view(np.uint64) >> np.uint64(16), np.full(len(core), doc, np.int64), np.arange(len(core), dtype=np.int32)))
                    waiting += len(core)
                if waiting >= CHUNK_UNITS:
                    yield packed()
                    waiting = 0
        if found:
            yield packed()

    def repeated(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        core, doc, unit = map(np.concatenate, zip(*[_Cores.unpack(*row) for row in zip(*[table[c].to_pylist() for c in ("count", "data")])]))
        if key[0].as_py() >= 0:
            order = np.argsort(core)
            same = core[order][1:] == core[order][:-1]
            again = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            doc, unit = doc[again], unit[again]
        return pa.table({"doc_id": doc, "unit": unit})

    return docs.mapInArrow(cores, "bucket long, count long, data binary").groupBy("bucket").applyInArrow(
        repeated, "doc_id long, unit int").groupBy("doc_id").agg(F.collect_list("unit").alias("wanted"))


UNIT = "doc_id long, first int, last int, core long, content binary"


class _Firsts:
    """The first place of each content seen; the others are copies."""

    def __init__(self) -> None:
        self._first: dict[bytes, tuple[int, int, int, int]] = {}
        self._copies: list[tuple[int, int, int]] = []
        self.size = 0

    def add(self, content: bytes, place: tuple[int, int, int, int]) -> None:
        """``place`` is (document, first start, last start, core)."""
        known = self._first.setdefault(content, place)
        if known is place:
            self.size += len(content)
            return
        if place < known:
            self._first[content], place = place, known
        self._copies.append(place[:3])
        self.size += 16

    def rows(self) -> pa.RecordBatch:
        """All places, in the layout of ``UNIT``; copies have no core and content. Starts anew."""
        rows = [(*place, content) for content, place in self._first.items()] + [(*place, None, None) for place in self._copies]
        self.__init__()
        return _arrow_rows(zip(*rows) if rows else [()] * 5, [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()],
                           ["doc_id", "first", "last", "core", "content"])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (from 1, below 2 ** 21, and fewer than that) in ascending order.

    Suffixes that start at places 1 and 2 of every three are named by their first three
    symbols, and sorted by the order of the string of names if names repeat. The
    others follow from those, and both orders are merged.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols, np.zeros(4, np.int64)])
    # One more suffix, an empty one, keeps both halves of the names apart where the first half would end without a 0.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names = np.unique(s[sample] << 42 | s[sample + 1] << 21 | s[sample + 2], return_inverse=True)[1].astype(np.int64) + 1
    by_name = np.argsort(names) if names.max() == len(names) else suffix_order(names)
    rank = np.zeros(n + 4, np.int64)
    sample = sample[by_name]
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] << 21 | rank[rest + 1])]
    one, two = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted(s[one] << 21 | rank[one + 1], s[rest] << 21 | rank[rest + 1])
    before += np.searchsorted(s[two] << 42 | s[two + 1] << 21 | rank[two + 2], s[rest] << 42 | s[rest + 1] << 21 | rank[rest + 2])
    order, free = np.empty(n, np.int64), np.ones(n, bool)
    at = before + np.arange(len(rest))
    order[at], free[at] = rest, False
    order[free] = sample
    return order


def copied_strings(contents: list[bytes], docs: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every ``length``-byte string in ``contents`` that has an earlier equal one there."""
    sizes = np.array([len(c) + 1 for c in contents])
    text = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    starts = np.cumsum(sizes) - sizes
    symbols = text.astype(np.int64) + 2
    symbols[starts + sizes - 1] = 1
    order = suffix_order(symbols)
    owner = np.repeat(np.arange(len(contents)), sizes)
    order = order[order + length < (starts + sizes)[owner[order]]]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    same = np.zeros(len(order), bool)
    for k in range(1, len(order), 50_000):
        here = order[k:k + 50_000]
        same[k:k + 50_000] = (windows[here] == windows[order[k - 1:k - 1 + len(here)]]).all(axis=1)
    group = np.cumsum(~same)
    doc, first = docs[owner[order]], firsts[owner[order]] + order - starts[owner[order]]
    by_place = np.lexsort((first, doc, group))
    later = by_place[1:][group[by_place][1:] == group[by_place][:-1]]
    return doc[later], first[later]


def _earlier_copies(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``first`` and ``last``: starts of strings that also start earlier."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Firsts()
        for batch in (part for whole in batches for part in slices(whole, 100)):
            for doc, text, chosen in zip(*[c.to_pylist() for c in batch.columns]):
                chosen = np.unique(chosen)
                first, last, core = (c[chosen].tolist() for c in units(text, length))
                for a, b, c in zip(first, last, core):
                    seen.add(text[a:b + length], (doc, a, b, c))
                if seen.size > CHUNK_BYTES:
                    yield seen.rows()
        yield seen.rows()

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Firsts()
        for batch in (part for whole in batches for part in slices(whole, 2000)):
            for doc, first, core, content in zip(*[batch[c].to_pylist() for c in ("doc_id", "first", "core", "content")]):
                for k, string in enumerate(Hashes(content).every(length).view(np.int64).tolist()):
                    seen.add(content[k:k + length], (doc, first + k, first + k, string))
            if seen.size > CHUNK_BYTES:
                yield seen.rows()
        yield seen.rows()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Many units of a bucket in one row, as texts compress badly one by one."""
        waiting: list[pa.RecordBatch] = []

        def rows() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).sort_by([("bucket", "ascending"), ("core", "ascending")])
            waiting.clear()
            bucket, table = table["bucket"].to_numpy(), table.drop_columns("bucket")
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            parts = []
            for start, end in zip(starts, [*starts[1:], len(bucket)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(table.slice(start, end - start).combine_chunks())
                parts.append(sink.getvalue().to_pybytes())
            return _arrow_rows([bucket[starts], parts], [pa.int64(), pa.binary()], ["bucket", "units"])

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.nbytes for b in waiting) > PACKED_BYTES:
                yield rows()
        if waiting:
            yield rows()

    def compare(table: pa.Table) -> pa.Table:
        """Copies among the units of one bucket, a million bytes of them at a time."""
        table = pa.concat_tables([pa.ipc.open_stream(part).read_all() for part in table["units"].to_pylist()])
        seen, found = _Firsts(), [table.filter(pc.is_null(table["content"])).select(["doc_id", "first", "last"])]
        table = table.filter(pc.is_valid(table["content"]))
        for batch in table.to_batches():
            for doc, first, last, core, content in zip(*[batch[c].to_pylist() for c in ("doc_id", "first", "last", "core", "content")]):
                seen.add(content, (doc, first, last, core))
        table = pa.Table.from_batches([seen.rows()])
        found.append(table.filter(pc.is_null(table["content"])).select(["doc_id", "first", "last"]))
        table = table.filter(pc.is_valid(table["content"])).sort_by("core")
        core = table["core"].to_numpy()
        same = core[1:] == core[:-1]
        table = table.filter(pa.array(np.concatenate([same, [False]])[:len(core)] | np.concatenate([[False], same])[:len(core)]))
        core, ends = table["core"].to_numpy(), np.cumsum(pc.binary_length(table["content"]).to_numpy() + 1)
        cuts = np.append(np.flatnonzero(core[1:] != core[:-1]) + 1, len(core))  # where a core's units end
        start = 0
        while start < len(core):
            most = np.searchsorted(ends, (ends[start - 1] if start else 0) + SORTED_BYTES)
            k = np.searchsorted(cuts, most, side="right") - 1
            end = int(cuts[k]) if k >= 0 and cuts[k] > start else int(cuts[np.searchsorted(cuts, start, side="right")])
            part = table.slice(start, end - start)
            doc, first = copied_strings(part["content"].to_pylist(), part["doc_id"].to_numpy(), part["first"].to_numpy(), length)
            found.append(pa.table({"doc_id": doc, "first": first.astype(np.int32), "last": first.astype(np.int32)}))
            start = end
        return pa.concat_tables(found)

    path = scratch_path(docs.sparkSession, "repeated-bytes")
    docs.join(_repeated_units(docs, length), "doc_id").mapInArrow(contents, UNIT).write.option("compression", "zstd").parquet(path)
    unit = docs.sparkSession.read.parquet(path)
    first = unit.filter(F.col("content").isNotNull())
    # Units of a crowded core are cut into single strings, which meet by their own hash, so no task gets all of them.
    crowded = materialize(first.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > SORTED_BYTES // (2 * length)).select("core"))
    cut = keep_keys(first, crowded, ["core"], "left_semi").mapInArrow(strings, UNIT)
    buckets = 1 + first.count() // BUCKET_UNITS
    met = keep_keys(first, crowded, ["core"], "left_anti").unionByName(cut).withColumn(
        "bucket", F.pmod(F.xxhash64(F.coalesce("core", "doc_id")), F.lit(buckets)))
    copies = met.mapInArrow(packed, "bucket long, units binary").groupBy("bucket").applyInArrow(compare, "doc_id long, first int, last int")
    return unit.filter(F.col("content").isNull()).select("doc_id", "first", "last").unionByName(copies)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from each text every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means a smaller ``doc_id``, or further left in the same document.
    Strings are judged on the input, may overlap, and never cross documents.
    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the bytes left. Missing texts count as
    empty; rows without a ``doc_id`` are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).filter(F.col("doc_id").isNotNull())
    copies = _earlier_copies(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("copies"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 200)):
            rows, copied = [], batch.column(2)
            offsets = copied.offsets.to_numpy()
            first, last = (copied.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for at, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                own = slice(offsets[at], offsets[at + 1])
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, first[own], 1)
                np.add.at(depth, last[own] + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                rows.append((doc, len(text), int(gone.sum()), spans, kept))
            yield _arrow_rows(zip(*rows), [*[pa.int64()] * 4, pa.binary()], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(copies, "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated strings of 100 bytes from the ``documents`` table; return counts and a digest of what is left."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
