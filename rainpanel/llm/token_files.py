"""Write documents as flat files of token ids and read them back through memory maps.

Each partition of the ordered documents makes three files:

* ``<part>.tokens``: token ids, little-endian unsigned 16-bit, or 32-bit for vocabularies over
  65,536; every document ends with ``end_id``
* ``<part>.offsets``: unsigned 64-bit positions in that file where documents start, and its end
* ``<part>.ids``: signed 64-bit document ids; the lowest value stands for null

``index`` is a small Parquet table with a row per part: its files, its sizes and ``base``, the
number of ids in all parts before it.  Bases are prefix sums over the parts, so parts are
written independently and a document's place in the whole is its base plus its offset.

Every attempt of a task writes files of its own, and only those that the index names count.  A
task that is lost or runs twice leaves files that nobody reads.

Documents follow each other by doc_id, null first; rows with equal ids by a hash of their text.
A null or empty text is the end id alone.  An empty table makes an index without rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.llm.tokenizing import encoder
from rainpanel.session import qualified

NULL_ID = np.iinfo("<i8").min
PARTS = "part int, name string, width int, n_docs long, n_tokens long"
FLUSH_BYTES = 8 << 20


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path, and the path inside it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write ``doc_id`` and ``text`` of ``docs`` into the new folder ``folder``."""
    spark = docs.sparkSession
    uri = qualified(spark, folder)

    def write_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        end = np.array(end_id, encode.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        store, path = file_system(uri)
        store.create_dir(path, recursive=True)
        n_docs = place = 0
        with (store.open_output_stream(f"{path}/{name}.tokens") as tokens,
              store.open_output_stream(f"{path}/{name}.offsets") as offsets,
              store.open_output_stream(f"{path}/{name}.ids") as ids):
            for batch in batches:
                starts, ready, held = [], [], 0
                for text in batch["text"]:
                    found = encode.encode(text) + end
                    starts.append(place)
                    place += len(found) // encode.dtype.itemsize
                    ready.append(found)
                    held += len(found)
                    if held >= FLUSH_BYTES:
                        tokens.write(b"".join(ready))
                        ready, held = [], 0
                tokens.write(b"".join(ready))
                offsets.write(np.array(starts, "<u8").tobytes())
                ids.write(batch["doc_id"].to_numpy("<i8").tobytes())
                n_docs += len(batch)
            offsets.write(np.array([place], "<u8").tobytes())
        if n_docs:
            yield pd.DataFrame([(part, name, encode.dtype.itemsize, n_docs, place)],
                               columns=["part", "name", "width", "n_docs", "n_tokens"])

    tie = F.xxhash64("text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.coalesce("doc_id", F.lit(int(NULL_ID))).alias("doc_id"), "text", tie.alias("tie"))
        .repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    written = sorted(ordered.mapInPandas(write_part, PARTS).collect())  # one row for each part
    bases = accumulate((row["n_tokens"] for row in written), initial=0)
    spark.createDataFrame([(*row, base) for row, base in zip(written, bases)],
                          f"{PARTS}, base long").coalesce(1).write.parquet(f"{folder}/index")


def documents_of(uri: str, part) -> Iterator[tuple[int, int, np.ndarray]]:
    """doc_id, start among all ids, and the ids of each document of one row of the index.

    Local files are memory-mapped; other stores are read a document at a time.
    """
    store, path = file_system(uri)
    dtype = np.dtype(f"<u{part.width}")
    load = lambda kind, of: np.frombuffer(store.open_input_file(f"{path}/{part.name}.{kind}").read(), of)
    ids, offsets = load("ids", "<i8"), load("offsets", "<u8").astype("i8")
    if isinstance(store, fs.LocalFileSystem):
        tokens = np.memmap(f"{path}/{part.name}.tokens", dtype, "r")
        read = lambda start, end: tokens[start:end]
    else:
        file = store.open_input_file(f"{path}/{part.name}.tokens")
        size = dtype.itemsize
        read = lambda start, end: np.frombuffer(file.read_at((end - start) * size, start * size), dtype)
    for doc_id, start, end in zip(ids.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        yield doc_id, part.base + start, read(start, end)


def _scan(spark: SparkSession, folder: str, value: str, of) -> DataFrame:
    """doc_id, start, n_tokens and ``of(ids)`` for every document, a task for each part."""
    uri = qualified(spark, folder)
    name = value.split()[0]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                rows, held = [], 0
                for doc_id, start, ids in documents_of(uri, part):
                    rows.append((doc_id, start, len(ids), of(ids)))
                    held += 64 + (len(ids) if name == "tokens" else 0)
                    if held > 1_000_000:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", name])
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", name])

    index = spark.read.parquet(f"{folder}/index")
    spread = index.repartition(max(1, min(index.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return (
        spread.mapInPandas(scan, f"doc_id long, start long, n_tokens long, {value}")
        .withColumn("doc_id", F.when(F.col("doc_id") != int(NULL_ID), F.col("doc_id")))
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and tokens (with the end id) of every written document."""
    return _scan(spark, folder, "tokens array<long>", lambda ids: ids.astype("i8"))


def checksums(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""
    return _scan(spark, folder, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
