"""Token ids stored so that one short document can be read without its neighbours.

Every document's ids are serialized as little-endian integers and compressed on their own,
with a zstandard dictionary that all documents share; it is trained on serialized id arrays,
so that even a few ids compress well. A folder holds three tables:

``dictionary``
    one row: the dictionary's ``hash`` (SHA-256), its ``content``, and the bytes of one id.
``shards``
    documents in ascending order of ``doc_id``, several to a row: ``part`` and ``shard`` (their
    order), ``first_doc`` and ``last_doc``, ``doc_ids``, ``sizes`` (ids of each document),
    ``before`` (ids in the part before the shard), ``ends`` (the offset index: where each
    document ends in ``data``), ``data`` and the ``dictionary`` hash it needs.
``parts``
    ``part`` and ``start``, the ids of all parts before it.

Spark writes the tables, so a lost task is repeated and never leaves half a file.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqremind.llm.storage import stored
from dqremind.llm.tokenizers import TEXT_BYTES, tokenizer_file, word_encoder
from dqremind.llm.words import slices
from dqremind.session import work_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 2
# The dictionary is trained on so many texts of at most so many characters.
SAMPLE_TEXTS = 2000
SAMPLE_CHARS = 8000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
SHARD_BYTES = 4 << 20
SHARD_DOCUMENTS = 10_000

ENCODED = "doc_id long, tokens long, frame binary"
DICTIONARY = "hash string, content binary, width int"
SHARDS = (
    "part int, shard int, first_doc long, last_doc long, doc_ids array<long>, sizes array<long>, before long, "
    "ends array<long>, data binary, dictionary string"
)
TOKENS = "doc_id long, start long, ids binary"


def encode_texts(batches: Iterable[pa.RecordBatch], tokenizer: bytes, end: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The ``doc_id`` values and id arrays of some megabytes of text at a time; each array ends with ``end``."""
    encoder = word_encoder(tokenizer)
    for batch in slices(batches, size=TEXT_BYTES):
        (found,) = encoder.encode(batch.column("text").cast(pa.large_string()).fill_null(""))
        with_end = np.insert(found.values, found.bounds[1:], end)
        bounds = found.bounds + np.arange(len(found.bounds))
        yield batch.column("doc_id").to_pylist(), [with_end[a:b] for a, b in zip(bounds, bounds[1:])]


def train_dictionary(arrays: list[bytes]) -> bytes:
    """A dictionary for such arrays; with too few to train on, their own bytes serve as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[-DICTIONARY_BYTES:]


@functools.lru_cache(maxsize=2)
def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def _sample(documents: DataFrame, tokenizer: bytes, end: int, dtype: str) -> list[bytes]:
    short = documents.where(F.length("text").between(1, SAMPLE_CHARS))
    picked = short.orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_TEXTS)

    def serialized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, arrays in encode_texts(batches, tokenizer, end):
            yield pa.RecordBatch.from_pydict({"ids": [ids.astype(dtype).tobytes() for ids in arrays]})

    return [bytes(row.ids) for row in picked.mapInArrow(serialized, "ids binary").collect()]


def write_token_files(documents: DataFrame, folder: str, tokenizer: bytes, end: int = END_OF_TEXT, width: int = 2) -> None:
    """Encodes every document's whole text and writes the ids, each followed by ``end``, to a new ``folder``.

    ``documents`` has ``doc_id`` and ``text``; other columns are left out. A null text counts as
    empty. Rows without a doc_id come first, and rows with equal ids stand next to each other.
    ``width`` is the bytes of one id: 2 for vocabularies up to 65,536 ids, else 4.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    dtype = f"<u{width}"
    content = train_dictionary(_sample(documents, tokenizer, end, dtype))
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, content, width)], DICTIONARY).coalesce(1).write.parquet(f"{folder}/dictionary")

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(content))
        for doc_ids, arrays in encode_texts(batches, tokenizer, end):
            frames = [packer.compress(ids.astype(dtype).tobytes()) for ids in arrays]
            columns = [pa.array(doc_ids, pa.int64()), pa.array(map(len, arrays), pa.int64()), pa.array(frames, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "frame"])

    encoded = stored(documents.mapInArrow(compress, ENCODED), "encoded").withColumn("tie", F.xxhash64("frame"))
    # Ranges also split rows that share a doc_id, so no part grows with their number.
    ordered = encoded.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    packed = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "tokens", "frame")
    packed.mapInArrow(functools.partial(_pack, dictionary=name), SHARDS).write.parquet(f"{folder}/shards")
    parts = spark.read.schema(SHARDS).parquet(f"{folder}/shards").groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start")).write.parquet(f"{folder}/parts")


def _pack(batches: Iterable[pa.RecordBatch], dictionary: str) -> Iterator[pa.RecordBatch]:
    """Turns the sorted documents of one part into rows of several documents."""
    held: list[tuple] = []
    shard = before = size = 0

    def row() -> pa.RecordBatch:
        parts, doc_ids, sizes, frames = zip(*held)
        known = [d for d in doc_ids if d is not None]
        values = {
            "part": parts[0], "shard": shard, "first_doc": known[0] if known else None, "last_doc": known[-1] if known else None,
            "doc_ids": doc_ids, "sizes": sizes, "before": before, "ends": np.cumsum([len(f) for f in frames]),
            "data": b"".join(frames), "dictionary": dictionary,
        }
        return pa.RecordBatch.from_pylist([values], schema=_SHARD_SCHEMA)

    for batch in batches:
        for document in zip(*(column.to_pylist() for column in batch.columns)):
            if held and (size + len(document[3]) > SHARD_BYTES or len(held) == SHARD_DOCUMENTS):
                yield row()
                shard, before, size = shard + 1, before + sum(d[2] for d in held), 0
                held.clear()
            held.append(document)
            size += len(document[3])
    if held:
        yield row()


_SHARD_SCHEMA = pa.schema({
    "part": pa.int32(), "shard": pa.int32(), "first_doc": pa.int64(), "last_doc": pa.int64(), "doc_ids": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int64()), "before": pa.int64(), "ends": pa.list_(pa.int64()), "data": pa.binary(), "dictionary": pa.string(),
})


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 4 bytes each) of every stored document.

    With ``doc_ids``, only the shards that may hold one of these are read, and of them only the
    bytes of these documents are decompressed.
    """
    (dictionary,) = spark.read.schema(DICTIONARY).parquet(f"{folder}/dictionary").collect()
    name, content, dtype = dictionary.hash, bytes(dictionary.content), f"<u{dictionary.width}"
    shards = spark.read.schema(SHARDS).parquet(f"{folder}/shards")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        holds = (F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")) for doc_id in wanted)
        shards = shards.where(functools.reduce(lambda a, b: a | b, holds, F.lit(False)))
    starts = spark.read.schema("part int, start long").parquet(f"{folder}/parts")
    rows = shards.join(starts, "part").select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "sizes", "ends", "data", "dictionary")

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for shard in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            if shard["dictionary"] != name:
                raise ValueError(f"a shard needs dictionary {shard['dictionary']}, the folder has {name}")
            starts = shard["start"] + np.cumsum([0, *shard["sizes"]])
            places = zip(shard["doc_ids"], starts.tolist(), [0, *shard["ends"]], shard["ends"])
            for some in _batched((p for p in places if wanted is None or p[0] in wanted)):
                ids = [np.frombuffer(reader.decompress(shard["data"][a:b]), dtype).astype("<u4").tobytes() for _, _, a, b in some]
                columns = [pa.array([p[0] for p in some], pa.int64()), pa.array([p[1] for p in some], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return rows.mapInArrow(unpack, TOKENS)


def _batched(places: Iterable[tuple], bytes_in_batch: int = 1 << 20) -> Iterator[list[tuple]]:
    """Documents in groups of about a megabyte of compressed bytes."""
    some: list[tuple] = []
    size = 0
    for place in places:
        some.append(place)
        size += place[3] - place[2]
        if size >= bytes_in_batch:
            yield some
            some, size = [], 0
    if some:
        yield some


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the token ids of all documents and describes each document as read back.

    Per document: ``start`` (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids_crc32``, a checksum of its ids as little-endian unsigned 32-bit integers.
    """
    folder = f"{work_folder(spark, 'token-files', tables)}/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder, tokenizer_file(TOKENIZER))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, folder).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
