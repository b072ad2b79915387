"""Token sequences in length-delimited binary files with an index for shuffled reads.

A record is: the payload's length (8 bytes), its masked checksum (4), the
payload, the payload's masked checksum (4), all little-endian. The payload is
the document id (8 bytes), the width of a token id (1 byte, 2 or 4) and the
ids. Checksums are CRC-32, rotated and shifted so that a checksum over data
that holds checksums stays meaningful. Shards follow each other in ascending
order of document ids. The index, a Parquet table, has the place of each record.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosewise.llm.text import slices
from dosewise.llm.tokens import encoder, tokenizer_path
from dosewise.session import full_path, ship_package, work_dir

END_ID = 2
INDEX = "shard_number int, shard string, position bigint, size bigint, doc_id bigint, n_tokens bigint, shard_start bigint"
RECORDS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>"
HEAD, PAYLOAD_HEAD = struct.Struct("<QI"), struct.Struct("<qB")


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    """One record."""
    payload = PAYLOAD_HEAD.pack(doc_id, width) + ids.astype(f"<u{width}").tobytes()
    size = len(payload).to_bytes(8, "little")
    return size + masked_crc(size).to_bytes(4, "little") + payload + masked_crc(payload).to_bytes(4, "little")


def unframe(record: bytes) -> tuple[int, np.ndarray]:
    """Document id and token ids of a record; raises ValueError if it is damaged."""
    size, size_crc = HEAD.unpack_from(record)
    payload = record[HEAD.size : -4]
    if size_crc != masked_crc(record[:8]) or size != len(payload) or int.from_bytes(record[-4:], "little") != masked_crc(payload):
        raise ValueError("a record's length or checksum doesn't match its data")
    doc_id, width = PAYLOAD_HEAD.unpack_from(payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=PAYLOAD_HEAD.size).astype(np.uint32)


def write_records(docs: DataFrame, folder: str, tokenizer: str, separator: str, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts of ``docs`` (doc_id, text) and write them to ``folder`` in order of doc_id.

    A missing or empty text gives a record with the end id alone, an empty
    table no records; repeated ids follow each other. Rows without a doc_id
    can't be addressed and are left out. Returns the index. It names only
    shards of tasks that succeeded, so a repeated task leaves no double rows.
    """
    ship_package(docs.sparkSession)
    folder = full_path(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        store, root = pafs.FileSystem.from_uri(folder)
        encode = encoder(tokenizer, separator)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        name, out, position, start = f"shard-{number:06d}-{uuid.uuid4().hex}.rec", None, 0, 0
        for part in slices(batches):
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            ids, bounds = encode.encode(part.column("text"))
            doc_ids, places, sizes = part.column("doc_id").to_pylist(), [], []
            for k, doc_id in enumerate(doc_ids):
                record = frame(doc_id, np.append(ids[bounds[k] : bounds[k + 1]], end_id), width)
                out.write(record)
                places.append(position)
                sizes.append(len(record))
                position += len(record)
            counts = np.diff(bounds) + 1
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            n = len(doc_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * n, pa.int32()), pa.array([name] * n), *(pa.array(x, pa.int64()) for x in (places, sizes, doc_ids, counts, starts))],
                names=["shard_number", "shard", "position", "size", "doc_id", "n_tokens", "shard_start"],
            )
        if out is not None:
            out.close()

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    index = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, keep_ids: bool = True) -> DataFrame:
    """Read the records that the rows of ``index`` name, in any order, and check them."""
    shards = index.groupBy("shard_number").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard_number").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard_number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    ship_package(index.sparkSession)
    folder = full_path(index.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        open_name, source = None, None
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                out = []
                for row in batch.slice(k, 1024).to_pylist():
                    if row["shard"] != open_name:
                        open_name, source = row["shard"], store.open_input_file(f"{root}/{row['shard']}")
                    source.seek(row["position"])
                    doc_id, ids = unframe(source.read(row["size"]))
                    out.append((doc_id, row["start"], len(ids), zlib.crc32(ids.astype("<u4")), ids.astype(np.int32) if keep_ids else None))
                names, kinds = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"], [*[pa.int64()] * 4, pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    placed = index.join(F.broadcast(shards), "shard_number").withColumn("start", F.col("before") + F.col("shard_start"))
    records = placed.select("shard", "position", "size", "start").mapInArrow(read, RECORDS)
    return records if keep_ids else records.drop("ids")


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as binary token records and read back, one row each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "records")
    index = write_records(docs, folder, tokenizer_path("word_bpe_49k.json"), separator=" 0 ")
    return read_records(index, folder, keep_ids=False)
