"""Finding benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of 13 consecutive words (a shorter item is one
window). A window occurs in a document exactly when all its five-word shingles stand
there in order, so it is enough to look for one of them: the one that is rarest in
the documents. The steps are

1. one scan of the documents that keeps only the stretches whose shingles may belong
   to some item (a bit table of fixed size decides, and only ever lets too many through);
2. counting shingles over these stretches, each distinct stretch once with its weight;
3. joining each window's rarest shingle with the stretches, dropping windows that would
   begin before or end after the stretch, and comparing the words that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqremind.llm.rows import join_rows
from dqremind.llm.storage import stored
from dqremind.llm.words import shingles, slices, words_of

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
SHINGLES_AT_ONCE = 20_000
# The bit table over benchmark shingles has this many bits, whatever the benchmark's size.
TABLE_BITS = 1 << 24


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark words and items found in each document.

    Returns one row per input row: ``doc_id``, ``text_key`` (a hash of the text), ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``items`` (sorted ids, as strings, of the items with
    occurring windows). A null or empty text has no words; an item without words has no
    window; repeated rows, also with a null id, are counted each for itself. Other
    columns are ignored.
    """
    windows = stored(_windows(benchmark, window_words), "benchmark-windows")
    table, lengths = _shingle_table(windows)
    shortest = windows.agg(F.min("length")).first()[0] or window_words
    scanned = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _stretch_scan(documents.sparkSession.sparkContext.broadcast(table), lengths, shortest),
        "row long, doc_id long, text_key long, n_words long, stretches array<string>",
    )
    scanned = stored(scanned, "document-stretches")
    held = scanned.select("row", F.explode("stretches").alias("stretch"))
    found = _matches(stored(held.groupBy("stretch").agg(F.count("*").alias("copies")), "stretches"), windows)
    per_row = (
        held.join(found, "stretch")
        .groupBy("row")
        .agg(F.sum("n_hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    return scanned.join(per_row, "row", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each window of each item: its words, its length and its shingles' hashes in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            by_length = {}
            out = {"item_id": [], "words": [], "length": [], "keys": []}
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                first, last = int(words.bounds[i]), int(words.bounds[i + 1])
                length = min(window_words, last - first)
                if not length or item is None:
                    continue
                size = min(SHINGLE_WORDS, length)
                if size not in by_length:
                    by_length[size] = shingles(words, size)
                at, keys = by_length[size]
                for start in range(first, last - length + 1):
                    k = int(np.searchsorted(at, start))
                    out["item_id"].append(item)
                    out["words"].append(words.joined(start, start + length))
                    out["length"].append(length)
                    out["keys"].append(keys[k : k + length - size + 1].view(np.int64).tolist())
            yield pa.RecordBatch.from_pydict(
                out, pa.schema([("item_id", pa.string()), ("words", pa.string()), ("length", pa.int32()), ("keys", pa.list_(pa.int64()))])
            )

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id string, words string, length int, keys array<long>").distinct()


def _shingle_table(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """The packed bit table over all shingles of the windows, and the shingle lengths in use."""
    slot = F.col("key").bitwiseAND(F.lit(TABLE_BITS - 1)).cast("int")
    slots = windows.select(F.explode("keys").alias("key")).select(slot.alias("slot")).distinct()
    bits = np.zeros(TABLE_BITS, dtype=bool)
    bits[slots.toArrow().column("slot").to_numpy()] = True
    sizes = windows.select(F.least("length", F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()
    return np.packbits(bits, bitorder="little"), sorted(r["size"] for r in sizes)


def _stretch_scan(table, lengths: list[int], shortest: int):
    """Keeps, of each document, the stretches of words that the bit table covers without a gap."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in slices(batches):
            words = words_of(batch.column("text"))
            edge = np.zeros(len(words.hashes) + 1, dtype=np.int32)
            for length in lengths:
                first, keys = shingles(words, length)
                slot = (keys & np.uint64(TABLE_BITS - 1)).astype(np.int64)
                hit = first[(bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1]
                np.add.at(edge, hit, 1)
                np.add.at(edge, hit + length, -1)
            covered = np.zeros(len(edge) + 1, dtype=np.int8)
            covered[1:-1] = np.cumsum(edge[:-1]) > 0
            change = np.diff(covered)
            starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
            # Two texts may touch in the word list: cut stretches where a text ends.
            inner = words.bounds[1:-1]
            inner = np.unique(inner[(inner > 0) & (inner < len(words.hashes))])
            inner = inner[(covered[inner] > 0) & (covered[inner + 1] > 0)]
            starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
            long_enough = ends - starts >= shortest
            starts, ends = starts[long_enough], ends[long_enough]
            stretches = [[] for _ in range(batch.num_rows)]
            owner = np.searchsorted(words.bounds, starts, side="right") - 1
            for text, first, last in zip(owner.tolist(), starts.tolist(), ends.tolist()):
                stretches[text].append(words.joined(first, last))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id").cast(pa.int64()), batch.column("text_key"), pa.array(np.diff(words.bounds), pa.int64()), pa.array(stretches, pa.list_(pa.string()))],
                names=["row", "doc_id", "text_key", "n_words", "stretches"],
            )

    return scan


def _matches(stretches: DataFrame, windows: DataFrame) -> DataFrame:
    """For each distinct stretch with an occurring window: words hit and items found."""
    lengths = [r["size"] for r in windows.select(F.least("length", F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()]
    reach = (windows.agg(F.max("length")).first()[0] or 1) - 1

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shingle of a stretch with the words around it that a window could take in."""
        for batch in slices(batches, "stretch"):
            words = words_of(batch.column("stretch"))
            owner = words.text_of_word()
            names, copies = batch.column("stretch_key").to_pylist(), batch.column("copies").to_pylist()
            for length in sorted(lengths):
                every, keys_of_all = shingles(words, length)
                for part in range(0, len(every), SHINGLES_AT_ONCE):
                    first, keys = every[part : part + SHINGLES_AT_ONCE], keys_of_all[part : part + SHINGLES_AT_ONCE]
                    texts = owner[first]
                    low = np.maximum(first - reach, words.bounds[texts])
                    high = np.minimum(first + reach + 1, words.bounds[texts + 1])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([names[t] for t in texts.tolist()], pa.string()),
                            pa.array([copies[t] for t in texts.tolist()], pa.int64()),
                            pa.array(keys.view(np.int64), pa.int64()),
                            pa.array(first - words.bounds[texts], pa.int64()),
                            pa.array(first - low, pa.int64()),
                            pa.array([words.joined(a, b) for a, b in zip(low.tolist(), high.tolist())], pa.string()),
                        ],
                        names=["stretch_key", "copies", "key", "at", "before", "around"],
                    )

    keyed = stretches.withColumn("stretch_key", F.sha2("stretch", 256))
    places = stored(keyed.mapInArrow(positions, "stretch_key string, copies long, key long, at long, before long, around string"), "stretch-shingles")
    rarity = places.groupBy("key").agg(F.sum("copies").alias("seen"))
    # A window with a shingle that occurs nowhere cannot occur itself: the join leaves it short of keys.
    prefix = (
        windows.select("item_id", "words", "length", F.size("keys").alias("n_keys"), F.posexplode("keys").alias("offset", "key"))
        .join(rarity, "key")
        .groupBy("item_id", "words", "length", "n_keys")
        .agg(F.count("*").alias("known"), F.min(F.struct("seen", "offset", "key")).alias("rarest"))
        .where("known = n_keys")
        .select("item_id", "words", "length", "rarest.offset", "rarest.key")
    )
    start = F.col("before") - F.col("offset")
    same = F.array_join(F.slice(F.split("around", " "), (start + 1).cast("int"), F.col("length")), " ") == F.col("words")
    found = (
        places.join(prefix, "key")
        .where(start >= 0)
        .where(same)
        .select("stretch_key", "item_id", (F.col("at") - F.col("offset")).alias("start"), "length")
    )
    per_stretch = found.groupBy("stretch_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))))).cast("long").alias("n_hit"),
        F.collect_set("item_id").alias("items"),
    )
    return stretches.select("stretch", F.sha2("stretch", 256).alias("stretch_key")).join(per_stretch, "stretch_key").select("stretch", "n_hit", "items")


def is_contaminated() -> F.Column:
    """A document is contaminated when at least a twentieth of its words are benchmark words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all columns."""
    found = contamination(documents, benchmark).where(is_contaminated()).select("doc_id", "text_key").distinct()
    return join_rows(documents, found, "left_anti").select("row.*")


def contaminated_documents(spark, tables: str) -> DataFrame:
    """Benchmark contamination of the ``documents`` table, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
