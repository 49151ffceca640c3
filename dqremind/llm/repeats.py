"""Removing long byte strings that an earlier document already has.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a
smaller doc_id. The suffixes of a text are compared by their first 50 bytes, as 64-bit
fingerprints, so a sorted array of fingerprints serves as its suffix array.

Only suffixes that may repeat are kept. In every 50 bytes, the 24 bytes with the lowest
hash are the anchor; equal strings have equal anchors. One scan finds the anchors that
several documents have and marks them in a bit table of fixed size, which only ever lets
too many through. Further scans send the stretches around marked anchors to the tasks
that own these anchors, in batches by doc_id. Stretches overlap and take more room than the
text, so each scan sends those of a part of the anchors, and their files are gone before the
next one starts. Each task takes its anchors in several shares, one after the other, and
keeps a logarithmic family of arrays for the share at hand: a batch of new suffixes becomes
an array of its own, is held against all existing ones, and arrays of about one size are
merged.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqremind.llm.storage import stored
from dqremind.llm.words import RangeHashes, mixed, slices, text_bytes

LENGTH = 50
# Long enough to be rarely shared by chance, however large the corpus.
ANCHOR = 24
# Anchors are counted in this many groups, and marked in a table of this many bits.
GROUP_BITS = 8
TABLE_BITS = 27
# While a group is counted, a table of this many places remembers which anchors came before.
SEEN_BITS = 26
PIECE_BYTES = 1 << 20
BATCHES = 8
# The anchors are dealt out to this many scans.
SCANS = 2
# A task packs its stretches once they have this many bytes, so that many of them share a packet.
SENT_BYTES = 32 << 20
# A task holds the suffixes of one share of its anchors at a time.
SHARES = 4
NO_ID = np.iinfo(np.int64).max
_FACTOR = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)


def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` bytes, from those of runs of 1, 2, 4, ... bytes."""
    power = lambda n: np.uint64(pow(_FACTOR, n, 1 << 64))
    runs = {1: _CODES[data]}
    size = 1
    while size * 2 <= length:
        runs[size * 2] = runs[size][: len(data) - 2 * size + 1] * power(size) + runs[size][size : len(data) - size + 1]
        size *= 2
    total, done = None, 0
    for size in sorted(runs, reverse=True):
        if length & size:
            part = runs[size][done : done + len(data) - length + 1]
            total = part if total is None else total * power(size) + part
            done += size
    return mixed(total)


def pieces(batches: Iterator[pa.RecordBatch], overlap: int = LENGTH - 1):
    """The texts of a table in pieces of a few megabytes: bytes, and of each stretch of one text its row, place and bounds.

    A text longer than a piece is cut so that each run of ``overlap + 1`` bytes starts in one piece.
    """
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        rows, places, parts, filled = [], [], [], 0
        for row in np.flatnonzero(np.diff(bounds) > overlap).tolist():
            first, end = int(bounds[row]), int(bounds[row + 1])
            for start in range(first, end - overlap, PIECE_BYTES):
                part = data[start : min(end, start + PIECE_BYTES + overlap)]
                if filled and filled + len(part) > PIECE_BYTES:
                    yield batch, np.concatenate(parts), np.array(rows), np.array(places), np.cumsum([0, *map(len, parts)])
                    rows, places, parts, filled = [], [], [], 0
                rows.append(row), places.append(start - first), parts.append(part)
                filled += len(part)
        if parts:
            yield batch, np.concatenate(parts), np.array(rows), np.array(places), np.cumsum([0, *map(len, parts)])


def _anchored(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts of all 50-byte strings within one text, where their anchors start, and all hashes of anchor size."""
    keys = _rolling(data, ANCHOR)
    # The low bits hold the place, so that the smallest number also tells where it stands.
    width = LENGTH - ANCHOR + 1
    order = (keys & ~np.uint64((1 << 24) - 1)) | np.arange(len(keys), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        order = np.minimum(order[: len(order) - size], order[size:])
        size *= 2
    rest = width - size
    order = np.minimum(order[: len(order) - rest], order[rest:])
    within = np.ones(len(order), dtype=bool)
    for end in bounds[1:-1].tolist():
        within[max(0, end - LENGTH + 1) : end] = False
    starts = np.flatnonzero(within)
    return starts, (order[starts] & np.uint64((1 << 24) - 1)).astype(np.int64), keys


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different anchors of each piece, packed by group; one that several texts have comes twice."""
    for batch, data, rows, _, bounds in pieces(batches):
        _, anchors, keys = _anchored(data, bounds)
        anchors = anchors[np.flatnonzero(np.diff(anchors, prepend=-1))]
        text = rows[np.searchsorted(bounds, anchors, side="right") - 1]
        found = keys[anchors] >> np.uint64(64 - GROUP_BITS - 32)
        order = np.lexsort((text, found))
        found, text = found[order], text[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = found[1:] != found[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        again = ~new & (text != text[first])
        again[1:] &= ~(again[:-1] & ~new[1:])
        found = found[new | again]
        group = (found >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(group, np.arange((1 << GROUP_BITS) + 1))
        packed = [found[a:b].astype(np.uint32).tobytes() for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(range(1 << GROUP_BITS), pa.int32()), pa.array(packed, pa.binary())], names=["part", "anchors"])


def _mark_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each group's share of the bit table: the slots of anchors that came more than once.

    Takes the pieces of a group one after the other; what it remembers has a fixed size.
    """
    part, seen, bits = None, np.zeros(1 << SEEN_BITS, dtype=bool), np.zeros(1 << (TABLE_BITS - GROUP_BITS), dtype=bool)

    def share() -> pa.RecordBatch:
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], names=["part", "bits"])

    for batch in batches:
        for now, packed in zip(batch.column("part").to_pylist(), batch.column("anchors").to_pylist()):
            if now != part:
                if part is not None:
                    yield share()
                part = now
                seen[:], bits[:] = False, False
            anchors = np.frombuffer(packed, np.uint32)
            place = anchors >> np.uint32(32 - SEEN_BITS)
            again = seen[place]
            again[1:] |= anchors[1:] == anchors[:-1]
            bits[anchors[again] >> np.uint32(32 - TABLE_BITS + GROUP_BITS)] = True
            seen[place] = True
    if part is not None:
        yield share()


def _runs(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    change = np.diff(np.concatenate([[0], wanted.astype(np.int8), [0]]))
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1


def _send_stretches(table, shares: int, limits: np.ndarray, scan: int):
    """The stretches around this scan's marked anchors, for the share that has the anchor, packed by batch.

    What an earlier text of the same piece has is settled here: such stretches go out as
    ranges to remove, so a string that very many texts have is sent once a piece.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(table.value, np.uint8)
        waiting, filled = [], 0
        for batch, data, rows, places, bounds in pieces(batches):
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            starts, anchors, keys = _anchored(data, bounds)
            # Neighbouring strings mostly share their anchor, so what depends on it is worked out once for all of them.
            head = np.flatnonzero(np.diff(anchors, prepend=-1))
            count = np.diff(head, append=len(anchors))
            kinds = keys[anchors[head]]
            slot = (kinds >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            marked = (marks[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
            marked &= kinds % np.uint64(SCANS) == scan
            if not marked.any():
                continue
            wanted = np.repeat(marked, count)
            starts, anchors = starts[wanted], anchors[wanted]
            piece = np.searchsorted(bounds, anchors, side="right") - 1
            own = ids[rows[piece]]
            # Only strings whose anchor this piece has more than once may repeat in it.
            settled = np.zeros(len(starts), dtype=bool)
            again = np.flatnonzero(np.repeat(_repeated(kinds[marked]), count[marked]))
            if len(again):
                prints = RangeHashes(data)(starts[again], starts[again] + LENGTH)
                order, first = _same(prints, own[again])
                settled[again[order]] = own[again[order]] > own[again[order[first]]]
            # A stretch ends where the anchor, the outcome or the text changes, or strings are left out.
            cut = np.ones(len(starts), dtype=bool)
            cut[1:] = (np.diff(starts) != 1) | (np.diff(piece) != 0) | (settled[1:] != settled[:-1]) | (~settled[1:] & (np.diff(anchors) != 0))
            head = np.flatnonzero(cut)
            tail = np.append(head[1:], len(starts)) - 1
            done = settled[head]
            owner = np.where(done, piece[head] % shares, (keys[anchors[head]] // np.uint64(SCANS) % np.uint64(shares)).astype(np.int64))
            level = np.where(done, -1, np.searchsorted(limits, own[head], side="right"))
            low, size = starts[head], starts[tail] + LENGTH - starts[head]
            sent = _taken(data, low, np.where(done, 0, size))
            doc = rows[piece[head]]
            waiting.append((
                owner * (BATCHES + 2) + level + 1,
                own[head],
                batch.column("text_key").to_numpy()[doc],
                (low + places[piece[head]] - bounds[piece[head]]).astype(np.int32),
                size.astype(np.int32),
                sent,
            ))
            filled += len(sent)
            if filled >= SENT_BYTES:
                yield _packets(waiting)
                waiting, filled = [], 0
        if waiting:
            yield _packets(waiting)

    return send


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = np.diff(values[order]) == 0
    found = np.empty(len(values), dtype=bool)
    found[order] = np.append(same, False) | np.append(False, same)
    return found


def _taken(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several ranges, one after the other."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]


def _packets(waiting: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row for each share and batch with all its stretches."""
    group, docs, text_keys, starts, sizes, data = (np.concatenate(x) for x in zip(*waiting))
    # Settled stretches go without their bytes.
    n_bytes = np.where(group % (BATCHES + 2) == 0, 0, sizes).astype(np.int64)
    begin = np.cumsum(n_bytes) - n_bytes
    order = np.argsort(group, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(group[order], prepend=-1)), len(group)).tolist()
    groups = [order[a:b] for a, b in zip(edges, edges[1:])]
    columns = {"docs": docs, "text_keys": text_keys, "starts": starts, "sizes": sizes}
    out = {name: [_pack(x[g]) for g in groups] for name, x in columns.items()}
    out["data"] = [_pack(_taken(data, begin[g], n_bytes[g])) for g in groups]
    out["n"], out["n_bytes"] = [len(g) for g in groups], [int(n_bytes[g].sum()) for g in groups]
    found = group[order[edges[:-1]]]
    out["share"], out["batch"] = found // (BATCHES + 2), found % (BATCHES + 2) - 1
    return pa.RecordBatch.from_pydict(out, _SENT)


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpack(rows: list[dict], name: str, kind: type, count: str) -> np.ndarray:
    """One packed column of several rows, each with its number of values in ``count``."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(pa.decompress(r[name], r[count] * size, codec="zstd", asbytes=True) for r in rows), kind)


_SENT = pa.schema([
    ("share", pa.int64()), ("batch", pa.int64()), ("n", pa.int64()), ("n_bytes", pa.int64()),
    *((name, pa.binary()) for name in ("docs", "text_keys", "starts", "sizes", "data")),
])
_FOUND = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int32()), ("starts", pa.binary()), ("ends", pa.binary())])


def _by_print(prints: np.ndarray) -> np.ndarray:
    """The order by fingerprint; equal ones keep theirs.

    Sorting numbers is several times as fast as sorting places by them, so each number holds
    the first bits of a fingerprint and its place. The few places where that isn't enough to
    tell two fingerprints apart are put right afterwards.
    """
    low = np.uint64((1 << len(prints).bit_length()) - 1)
    packed = np.sort((prints & ~low) | np.arange(len(prints), dtype=np.uint64))
    order, heads = (packed & low).astype(np.int64), packed & ~low
    found = prints[order]
    for head in np.unique(heads[1:][(heads[1:] == heads[:-1]) & (found[1:] != found[:-1])]):
        group = slice(np.searchsorted(heads, head), np.searchsorted(heads, head, side="right"))
        order[group] = order[group][np.argsort(found[group], kind="stable")]
    return order


def _same(prints: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by suffix and document, and for each place in it that of the suffix's first document."""
    by_doc = np.argsort(docs, kind="stable")
    order = by_doc[_by_print(prints[by_doc])]
    found = prints[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    return order, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


class SuffixLevels:
    """Sorted arrays of suffixes, each at least twice as large as the next, with the first document of each suffix."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def seen_before(self, prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which suffixes start in a smaller document than their own."""
        found = np.zeros(len(prints), dtype=bool)
        for known, first in self.levels:
            at = np.minimum(np.searchsorted(known, prints), len(known) - 1)
            found |= (known[at] == prints) & (first[at] < docs)
        return found

    def add(self, prints: np.ndarray, docs: np.ndarray) -> None:
        """Takes in a batch; no document in it may be smaller than an earlier one."""
        self.levels.append(self._first_of_each(prints, docs))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            self.levels.append(self._first_of_each(np.concatenate([b, a]), np.concatenate([y, x])))

    @staticmethod
    def _first_of_each(prints: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(prints, kind="stable")
        prints, docs = prints[order], docs[order]
        new = np.ones(len(prints), dtype=bool)
        new[1:] = prints[1:] != prints[:-1]
        return prints[new], docs[new]


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Holds stretches against those of smaller documents. They come share by share, and in it in order of doc_id."""
    index, whole, last = SuffixLevels(), SuffixLevels(), None
    rows = (row for batch in batches for one in range(batch.num_rows) for row in batch.slice(one, 1).to_pylist())
    for (share, number), group in itertools.groupby(rows, lambda row: (row["share"], row["batch"])):
        if share != last:
            index, whole, last = SuffixLevels(), SuffixLevels(), share
        yield from _match_batch(index, whole, list(group), number)


def _match_batch(index: SuffixLevels, whole: SuffixLevels, rows: list[dict], number: int) -> Iterator[pa.RecordBatch]:
    """What earlier documents have of one batch. ``whole`` knows entire stretches, so that only new ones are taken apart."""
    docs = _unpack(rows, "docs", np.int64, "n")
    text_keys, place, size = (_unpack(rows, name, np.int32, "n") for name in ("text_keys", "starts", "sizes"))
    if number < 0:  # settled where they were read
        yield from _ranges(docs, text_keys, place.astype(np.int64), place.astype(np.int64) + size)
        return
    data = _unpack(rows, "data", np.uint8, "n_bytes")
    begin = np.cumsum(size, dtype=np.int64) - size
    hashes = RangeHashes(data)
    copied = _held_against(whole, hashes(begin, begin + size), docs)
    yield from _ranges(docs[copied], text_keys[copied], place[copied].astype(np.int64), place[copied].astype(np.int64) + size[copied])
    docs, text_keys, place, size, begin = (x[~copied] for x in (docs, text_keys, place, size, begin))
    if not len(docs):
        return
    count = size.astype(np.int64) - LENGTH + 1
    stretch = np.repeat(np.arange(len(size)), count)
    offset = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
    at = begin[stretch] + offset
    repeated = _held_against(index, hashes(at, at + LENGTH), docs[stretch])
    # One range for each run of repeated strings in a stretch.
    head, tail = _runs(repeated)
    breaks = np.flatnonzero(np.diff(stretch)) + 1
    inside = breaks[repeated[breaks] & repeated[breaks - 1]]
    head, tail = np.sort(np.concatenate([head, inside])), np.sort(np.concatenate([tail, inside - 1]))
    owner = stretch[head]
    yield from _ranges(docs[owner], text_keys[owner], place[owner] + offset[head], place[owner] + offset[tail] + LENGTH)


def _held_against(index: SuffixLevels, prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which strings a smaller document has, in the index or in this batch, which then joins the index."""
    order, first = _same(prints, docs)
    # Looking strings up in order is much faster than in the order of the text.
    prints, docs = prints[order], docs[order]
    repeated = np.empty(len(order), dtype=bool)
    repeated[order] = index.seen_before(prints, docs) | (docs > docs[first])
    new = first == np.arange(len(first))
    index.add(prints[new], docs[new])
    return repeated


def _ranges(docs: np.ndarray, text_keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Ranges to remove, packed by text."""
    if not len(docs):
        return
    order = np.lexsort((starts, text_keys, docs))
    docs, text_keys, starts, ends = docs[order], text_keys[order], starts[order], ends[order]
    edges = np.append(np.flatnonzero((np.diff(docs, prepend=docs[0] - 1) != 0) | (np.diff(text_keys, prepend=text_keys[0]) != 0)), len(docs))
    packed = [_binary(x.astype(np.int32), edges * 4) for x in (starts, ends)]
    yield pa.RecordBatch.from_arrays([pa.array(docs[edges[:-1]]), pa.array(text_keys[edges[:-1]]), *packed], schema=_FOUND)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A column of the parts of ``data`` between byte ``bounds``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _places(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed places, and how many each row has."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(np.int32), np.diff(bounds) // 4


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the ranges of each text and takes them out."""
    for batch in slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        depth = np.zeros(len(data) + 1, dtype=np.int32)
        found = batch.column("found")
        ranges = found.flatten()
        if len(ranges):
            row = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy())
            for column, step in zip(ranges.flatten(), (1, -1)):
                places, count = _places(column)
                np.add.at(depth, places + bounds[np.repeat(row, count)], step)
        gone = np.cumsum(depth[:-1], dtype=np.int32) > 0
        # A run also begins where a text does.
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        first = bounds[:-1][np.diff(bounds) > 0]
        begins[first] = gone[first]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, begins))
        columns = [np.diff(bounds), np.diff(removed), np.diff(spans)]
        kept = _binary(data[~gone], bounds - removed)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns), kept], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Each document's bytes without those that an earlier document has in a run of 50 or more.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the remaining UTF-8 bytes, which may begin or end inside a character).
    Matches are judged on the input and lie within one document. A null text reads as empty.
    Rows with one doc_id don't clean each other; rows without one come after all others.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", F.hash("text").alias("text_key"), "text")
    counted = texts.select("text").mapInArrow(_count_anchors, "part int, anchors binary")
    shared = counted.repartition(tasks, "part").sortWithinPartitions("part").mapInArrow(_mark_shared, "part int, bits binary")
    size = 1 << (TABLE_BITS - GROUP_BITS - 3)
    marked = {r["part"]: bytes(r["bits"]) for r in stored(shared, "shared-anchors").collect()}
    table = spark.sparkContext.broadcast(b"".join(marked.get(k, bytes(size)) for k in range(1 << GROUP_BITS)))
    limits = np.unique(documents.approxQuantile("doc_id", [k / BATCHES for k in range(1, BATCHES)], 0.01))
    packed = "share long, batch long, n long, n_bytes long, docs binary, text_keys binary, starts binary, sizes binary, data binary"

    def found_by(scan: int) -> DataFrame:
        sent = texts.mapInArrow(_send_stretches(table, tasks * SHARES, limits, scan), packed)
        dealt = sent.repartition(tasks, "share").sortWithinPartitions("share", "batch")
        return stored(dealt.mapInArrow(_match, "doc_id long, text_key int, starts binary, ends binary"), "repeated-ranges")

    found = functools.reduce(DataFrame.unionByName, [found_by(scan) for scan in range(SCANS)])
    ranges = found.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(F.collect_list(F.struct("starts", "ends")).alias("found"))
    same = (F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return texts.join(ranges, same, "left").select("doc_id", "text", "found").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def texts_without_repeats(spark, tables: str) -> DataFrame:
    """What is left of each text of the ``documents`` table without repeated strings, as a digest."""
    left = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
