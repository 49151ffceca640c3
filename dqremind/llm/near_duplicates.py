"""Near-duplicate documents: a Jaccard join over five-word shingles by MinHash bands.

1. One scan gives each document its set of shingles, as a strong hash, and the hashes
   of its MinHash bands. Documents with one and the same set are handled as one from here on.
2. Sets that share a band are candidates. They are linked to the smallest set of the
   band's bucket, never to each other, and the connected groups are found.
3. Within a group all sets are compared exactly, as products of blocks of a set-by-shingle
   matrix. Large groups are dealt out as pairs of chunks. A task returns how many links
   each set has and one chain through linked sets, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqremind.llm.graph import components
from dqremind.llm.rows import join_rows
from dqremind.llm.storage import stored
from dqremind.llm.words import Words, mixed, shingles, slices, words_of

SHINGLE_WORDS = 5
LEAST_JACCARD = 0.8
TARGET_RECALL = 0.999
BAND_ROWS = 6
CHUNK_SETS = 1000
CHUNK_CHARS = 8_000_000
COLUMNS = 4096


def band_count(jaccard: float, rows: int, recall: float) -> int:
    """How many bands of ``rows`` hashes find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - jaccard**rows))


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, as text numbers and hashes in order.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    first, keys = shingles(words, length)
    owner = words.text_of_word()[first]
    counts = np.diff(words.bounds)
    for size in range(1, length):
        if np.any(counts == size):
            at, short = shingles(words, size)
            text = words.text_of_word()[at]
            whole = counts[text] == size
            owner, keys = np.concatenate([owner, text[whole]]), np.concatenate([keys, short[whole]])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], keys[new]


def _signatures(bands: int, rows: int, length: int):
    rng = np.random.default_rng(5)
    flips = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    factors = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, keys = shingle_sets(words_of(batch.column("text")), length)
            texts, starts = np.unique(owner, return_index=True)
            set_ids: list[bytes | None] = [None] * batch.num_rows
            band_keys: list[list[int] | None] = [None] * batch.num_rows
            if len(texts):
                halves = [np.add.reduceat(mixed(keys * np.uint64(f)), starts) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
                names = np.stack(halves, axis=1).astype(">u8")
                short = (keys >> np.uint64(32)).astype(np.uint32)
                found = np.zeros((len(texts), bands), dtype=np.uint64)
                for i in range(bands * rows):
                    lowest = np.minimum.reduceat((short ^ flips[i]) * factors[i], starts)
                    found[:, i // rows] = mixed(found[:, i // rows] * np.uint64(0x100000001B3) + lowest + np.uint64(i + 1))
                for k, text in enumerate(texts.tolist()):
                    set_ids[text] = names[k].tobytes()
                    band_keys[text] = found[k].view(np.int64).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), batch.column("chars"), pa.array(set_ids, pa.binary()), pa.array(band_keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "chars", "set_id", "bands"],
            )

    return sign


def _compare(least: float, length: int):
    """Compares the sets of one chunk, or those of one chunk with those of another."""

    def compare(table: pa.Table) -> pa.Table:
        names = table.column("set_no").to_numpy()
        chunk = table.column("chunk").to_numpy()
        one_chunk = table.column("first")[0].as_py() == table.column("second")[0].as_py()
        owner, keys = shingle_sets(words_of(table.column("text").combine_chunks()), length)
        sizes = np.bincount(owner, minlength=len(names))
        order = np.argsort(keys, kind="stable")
        owner, keys = owner[order], keys[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        column = np.cumsum(new) - 1
        common = np.zeros((len(names), len(names)), dtype=np.float32)
        edges = np.searchsorted(column, np.arange(0, column[-1] + 1 + COLUMNS, COLUMNS))
        for a, b in zip(edges[:-1], edges[1:]):
            held = np.zeros((len(names), COLUMNS), dtype=np.float32)
            held[owner[a:b], column[a:b] % COLUMNS] = 1
            common += held @ held.T
        joint = sizes[:, None] + sizes[None, :] - common
        linked = common >= least * joint - 1e-6
        np.fill_diagonal(linked, False)
        if not one_chunk:
            linked &= chunk[:, None] != chunk[None, :]
        label = np.arange(len(names))
        while True:
            lower = np.minimum(label, np.where(linked, label[None, :], len(names)).min(axis=1))
            lower = lower[lower]
            if np.array_equal(lower, label):
                break
            label = lower
        return pa.table({"set_no": names, "links": linked.sum(axis=1), "hub": names[label]})

    return compare


def near_duplicates(documents: DataFrame, least_jaccard: float = LEAST_JACCARD, recall: float = TARGET_RECALL) -> DataFrame:
    """The group of near-duplicates of each document.

    Returns one row per input row: ``doc_id``, ``text_key`` (a hash of the text), ``class_id``
    (the smallest doc_id of the group, which is held together by links), ``n_copies`` (rows with
    the same set of shingles, this one included) and ``n_links`` (other sets at least this
    similar). A text without words is a group of its own, with its own doc_id. Rows without a
    doc_id are grouped too; a group of such rows alone has no class_id. Other columns are ignored.
    """
    bands = band_count(least_jaccard, BAND_ROWS, recall)
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.length("text").cast("long").alias("chars"), "text")
    signed = keyed.mapInArrow(
        _signatures(bands, BAND_ROWS, SHINGLE_WORDS), "doc_id long, text_key long, chars long, set_id binary, bands array<long>"
    )
    signed = stored(signed, "shingle-sets")
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("n_copies"),
        F.min(F.struct("doc_id", "text_key", "chars")).alias("sample"),
        F.first("bands").alias("bands"),
    )
    # Stored, the numbers stay the same for all later steps.
    sets = stored(sets.withColumn("set_no", F.monotonically_increasing_id()), "different-sets")

    banded = sets.select("set_no", F.posexplode("bands").alias("band", "band_key"))
    hubs = banded.groupBy("band", "band_key").agg(F.min("set_no").alias("hub"), F.max("set_no").alias("last")).where("hub <> last").drop("last")
    # A set is linked to the smallest of its hubs, and so are its other hubs: many sets have the same ones.
    reached = banded.join(hubs, ["band", "band_key"]).groupBy("set_no").agg(F.collect_set("hub").alias("hubs"))
    ends = F.explode(F.array_union("hubs", F.array("set_no")))
    rough = components(reached.select(ends.alias("a"), F.array_min("hubs").alias("b")).distinct())

    members = sets.join(rough, F.col("set_no") == F.col("node")).select("set_no", "component", "sample.*")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / CHUNK_SETS), F.ceil(F.sum("chars") / CHUNK_CHARS)).cast("int").alias("n_chunks"))
    members = members.join(sizes, "component").withColumn("chunk", F.pmod(F.xxhash64("set_no"), F.col("n_chunks")).cast("int"))
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_key") == F.col("its_key"))
    texts = (
        keyed.select(F.col("doc_id").alias("its_id"), F.col("text_key").alias("its_key"), "text")
        .join(members, same)
        .dropDuplicates(["doc_id", "text_key"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
        .select("component", "set_no", "chunk", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"), "text")
    )
    compared = texts.groupBy("component", "first", "second").applyInArrow(_compare(least_jaccard, SHINGLE_WORDS), "set_no long, links long, hub long")
    compared = stored(compared, "compared-sets")
    grouped = components(compared.select(F.col("set_no").alias("a"), F.col("hub").alias("b")))
    links = compared.groupBy("set_no").agg(F.sum("links").alias("n_links"))

    named = sets.join(links, "set_no", "left").join(grouped, F.col("set_no") == F.col("node"), "left")
    named = named.select("set_id", "least_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "set_no").alias("component"))
    classes = named.groupBy("component").agg(F.min("least_id").alias("class_id"))
    answers = named.join(classes, "component").select("set_id", "class_id", "n_copies", "n_links")
    return signed.join(answers, "set_id", "left").select(
        "doc_id",
        "text_key",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_copies", F.lit(1).cast("long")).alias("n_copies"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents with the smallest doc_id of their group of near-duplicates; all columns stay.

    Of rows that repeat each other exactly one stays, and rows without a doc_id stay.
    """
    kept = near_duplicates(documents).where("doc_id = class_id").select("doc_id", "text_key").distinct()
    found = join_rows(documents, kept.withColumns({"id": F.col("doc_id"), "key": F.col("text_key")}), "inner")
    numbered = found.withColumn("copy", F.row_number().over(Window.partitionBy("id", "key").orderBy("key")))
    return numbered.where("copy = 1").select("row.*").union(documents.where("doc_id IS NULL"))


def near_duplicate_classes(spark, tables: str) -> DataFrame:
    """Groups of near-duplicates in the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet")).drop("text_key")
