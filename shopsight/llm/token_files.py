"""Write a corpus as compressed token ids and read it back.

Documents are sorted by key over the whole corpus.  Every task encodes its range
of keys into files of about ``FILE_IDS`` ids, each a row of a Parquet table with
the keys and lengths of its documents.  Spark commits the rows of a task as a
whole, so a lost executor leaves no partial file; every file decodes by itself.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.range_coder import decode, encode
from shopsight.llm.tokens import read_tokenizer, text_encoder, text_slices
from shopsight.session import freeze, store_dir
from shopsight.sources.tables import read_source

FILE_IDS = 2_000_000


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the ids of every row of ``docs``, each followed by ``end_id``, in ascending order of keys.

    Returns the stored table: ``part`` and ``file`` order the files.  Null
    texts are the end token alone; null keys come first; rows with one key stay
    next to each other in any order; other columns are not stored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[key].dataType

    def write(batches):
        encode_texts, part, file = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        keys, ids, sizes, waiting = [], [], [], 0

        def row():
            columns = [[part], [file], [pa.concat_arrays(keys)], [np.concatenate(sizes)], [encode(np.concatenate(ids))]]
            kinds = [pa.int32(), pa.int32(), pa.list_(keys[0].type), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["part", "file", "keys", "sizes", "ids"])

        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist()):
                found, begins = encode_texts(texts, end_id)
                keys.append(batch.column(0).slice(first, len(texts)))
                ids.append(found)
                sizes.append(np.diff(begins))
                waiting += len(found)
                if waiting >= FILE_IDS:
                    yield row()
                    keys, ids, sizes, waiting, file = [], [], [], 0, file + 1
        if keys:
            yield row()

    ordered = docs.select(docs[key].alias("key"), docs[text].alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    schema = f"part int, file int, keys array<{kind.simpleString()}>, sizes array<bigint>, ids binary"
    ordered.mapInArrow(write, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _documents(batch: pa.RecordBatch):
    """Part, file, keys, ids and borders of the documents of each file of a batch."""
    for k in range(batch.num_rows):
        part, file, keys, sizes, ids = (batch.column(c)[k] for c in range(5))
        yield part.as_py(), file.as_py(), keys.values, decode(ids.as_py()), np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])


def read_token_files(files: DataFrame) -> DataFrame:
    """Key and ids of every stored document."""

    def read(batches):
        for batch in batches:
            for _, _, keys, ids, borders in _documents(batch):
                lists = pa.ListArray.from_arrays(borders.astype(np.int32), pa.array(ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([keys, lists], ["key", "ids"])

    kind = files.schema["keys"].dataType.elementType.simpleString()
    return files.select("part", "file", "keys", "sizes", "ids").mapInArrow(read, f"key {kind}, ids array<bigint>")


def stored_documents(files: DataFrame) -> DataFrame:
    """Key, first id, number of ids and checksum of every stored document, all from the decoded files."""

    def read(batches):
        for batch in batches:
            for part, file, keys, ids, borders in _documents(batch):
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(borders.tolist(), borders[1:].tolist())]
                n = len(sums)
                columns = [pa.array(np.full(n, part), pa.int32()), pa.array(np.full(n, file), pa.int32()), keys, pa.array(borders[:-1]), pa.array(np.diff(borders)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "file", "key", "inside", "n_tokens", "ids_crc32"])

    kind = files.schema["keys"].dataType.elementType.simpleString()
    schema = f"part int, file int, key {kind}, inside bigint, n_tokens bigint, ids_crc32 bigint"
    # Stored, so that the files are decoded once however the join below is planned.
    found = freeze(files.select("part", "file", "keys", "sizes", "ids").mapInArrow(read, schema))
    sizes = files.select("part", "file", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    earlier = (Window.unboundedPreceding, -1)
    # One row for each task that wrote files.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("total"))
    parts = parts.select("part", F.sum("total").over(Window.orderBy("part").rowsBetween(*earlier)).alias("parts_before"))
    before = F.sum("size").over(Window.partitionBy("part").orderBy("file").rowsBetween(*earlier))
    places = sizes.select("part", "file", before.alias("files_before")).join(parts, "part")
    start = F.coalesce("parts_before", F.lit(0)) + F.coalesce("files_before", F.lit(0)) + F.col("inside")
    return found.join(places, ["part", "file"]).select("key", start.alias("start"), "n_tokens", "ids_crc32")


def written_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the whole corpus as token ids of a lower-case vocabulary and report every document as read back; id 1 ends one."""
    path = f"{store_dir(spark, source_dir, 'tokens')}/{uuid.uuid4().hex}"
    files = write_token_files(read_source(spark, source_dir, "documents"), path, read_tokenizer("word_bpe_49k.json"), end_id=1)
    return stored_documents(files).withColumnRenamed("key", "doc_id")
