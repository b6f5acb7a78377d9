"""Binary storage for token ids as compressed byte or bit planes, with an index for random access.

The token ids of all documents are concatenated into one stream. Each task splits its partition of the stream into
fixed-size chunks (only the last may be shorter) and writes them to one file. Each chunk is transposed into planes that
hold the same byte or bit of every id, least significant first. Each plane is one checksummed zstandard frame.
For small ids, the high-order planes are nearly constant and compress to almost nothing.

    <folder>/planes/part-<task>-<attempt>.bin   concatenated frames
    <folder>/index/                             Parquet, one row per chunk
    <folder>/format.json                        layout metadata; written last as the commit marker

Each index row holds the chunk's `file`, byte `offset`, frame sizes (`plane_bytes`), `start` position in the stream and
token count (`n_ids`). `doc_ids` lists the documents that end in the chunk, and `doc_ends` their exclusive end offsets.
Each task attempt writes its own file, and the index references only files from successful attempts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stratamart.frames import array_literal
from stratamart.llm.scanning import iter_slices, sanitize_text
from stratamart.llm.tokenizing import Encoder
from stratamart.sizes import get_max_input_bytes, get_shuffle_partitions
from stratamart.storage.location import Location, write_parquet
from stratamart.storage.scratch import materialize, scratch_scope

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
INDEX_SCHEMA = (
    "part int, file string, offset bigint, plane_bytes array<int>, start bigint, n_ids int, "
    "doc_ids array<bigint>, doc_ends array<int>"
)
_SLICE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ChunkLayout:
    """Chunk format: `chunk_ids` ids of `id_bytes` bytes each. `plane_bits` is 8 for byte planes or 1 for bit planes."""

    id_bytes: int
    chunk_ids: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
            or self.chunk_ids < 1
        ):
            raise ValueError(
                "ids have 2 or 4 bytes, planes 1 or 8 bits, and a chunk at least one id"
            )

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        planes = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.plane_bits == 1:
            planes = [
                np.packbits(plane >> bit & 1, bitorder="little")
                for plane in planes
                for bit in range(8)
            ]
        return [plane.tobytes() for plane in planes]

    def from_planes(self, planes: Iterable[bytes], n_ids: int) -> np.ndarray:
        ids = np.zeros(n_ids, "<u4")
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=n_ids, bitorder="little")
            ids |= values.astype(np.uint32) << plane_index * self.plane_bits
        return ids


class TokenFiles:
    """Reader for a folder committed by `write_token_files`. Returns ids as packed little-endian 32-bit integers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder)
        metadata = json.loads((self.folder / "format.json").read_text())
        self.layout = ChunkLayout(**metadata["layout"])
        self.n_ids: int = metadata["n_ids"]
        self._parts: int = metadata["parts"]
        self.index: DataFrame = spark.read.schema(INDEX_SCHEMA).parquet(
            (self.folder / "index").uri
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, stream `start` and `ids` (including the end id), using one task per file."""
        uri, layout = self.folder.arrow_uri(), self.layout

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = []
            for chunk, ids in _read_chunks(batches, uri, layout):
                *complete_docs, remainder = np.split(ids, chunk["doc_ends"])
                if complete_docs:
                    complete_docs[0], pending = (
                        np.concatenate([*pending, complete_docs[0]]),
                        [],
                    )
                    starts = [
                        chunk["start"] + end - len(doc)
                        for end, doc in zip(chunk["doc_ends"], complete_docs)
                    ]
                    doc_ids = pa.array(chunk["doc_ids"], pa.int64())
                    packed = [doc.tobytes() for doc in complete_docs]
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "start": starts, "ids": packed}
                    )
                pending.append(remainder)

        return self._by_file(self.index).mapInArrow(
            read_partition, "doc_id bigint, start bigint, ids binary"
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the token range `[start, stop)` as rows of `start` and `ids`, reading only the overlapping chunks."""
        uri, layout = self.folder.arrow_uri(), self.layout

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, ids in _read_chunks(batches, uri, layout):
                slice_start = max(start, chunk["start"])
                slice_ids = ids[slice_start - chunk["start"] : stop - chunk["start"]]
                yield pa.record_batch(
                    {"start": [slice_start], "ids": [slice_ids.tobytes()]}
                )

        chunks = self.index.where(
            f"greatest(start, {start}) < least(start + n_ids, {stop})"
        )
        return self._by_file(chunks).mapInArrow(
            read_partition, "start bigint, ids binary"
        )

    def _by_file(self, chunks: DataFrame) -> DataFrame:
        return chunks.repartitionById(self._parts, "part").sortWithinPartitions("start")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    chunk_ids: int = 2**16,
    plane_bits: int = 8,
    level: int = 3,
    part_bytes: int = 128 * 2**20,
    escape_special: bool = False,
) -> TokenFiles:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    `tokenizer_file` is read on the driver and broadcast to the executors. It defaults to `DEFAULT_VOCABULARY` in the
    folder given by the TOKENIZER_DIR environment variable. Roughly one file is written per `part_bytes` of input, up to
    the shuffle partition count. Executors write through `pyarrow.fs`, which must be able to access the folder.

    A special token appearing literally in a text is encoded as that token's id. Set `escape_special` to encode it as
    plain text instead, which prevents texts from injecting a document boundary when `end_id` is a special token.

    A null or empty text produces only the end id. Null document ids sort last, and ties on id are broken by text
    hash. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = ChunkLayout(2 if max_token_id < 2**16 else 4, chunk_ids, plane_bits)
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    (target / "planes").make_folder()
    uri = target.arrow_uri()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            chunks = _encode_chunks(
                chain([first_batch], batches),
                Encoder(tokenizer_bc.value, escape_special),
                end_id,
                chunk_ids,
            )
            for index_row in _write_part(chunks, uri, layout, level):
                yield pa.RecordBatch.from_pylist([index_row], schema)

    # Sort before tokenizing, because range partitioning evaluates its input a second time to sample the bounds.
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    sorted_df = texts.repartitionByRange(
        _choose_num_partitions(texts, part_bytes), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with scratch_scope(spark):
        index_df = materialize(sorted_df.mapInArrow(write_partition, INDEX_SCHEMA))
        sizes = dict(index_df.groupBy("part").sum("n_ids").collect())
        part_offsets = list(
            accumulate(
                (sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)),
                initial=0,
            )
        )
        global_start = (
            F.col("start") + array_literal(part_offsets, "bigint")[F.col("part")]
        )
        write_parquet(index_df.withColumn("start", global_start), target / "index")
    metadata = {
        "layout": asdict(layout),
        "end_id": end_id,
        "n_ids": part_offsets[-1],
        "parts": len(part_offsets) - 1,
    }
    (target / "format.json").write_once(json.dumps(metadata))
    return TokenFiles(spark, folder)


def _choose_num_partitions(texts: DataFrame, part_bytes: int) -> int:
    """Choose the fewest partitions that keep all cores busy, since each task encodes a distinct word only once."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return min(
        cores * (get_max_input_bytes(texts) // (cores * part_bytes) + 1),
        get_shuffle_partitions(texts.sparkSession),
    )


# (token ids, ids of the documents that end in the chunk, their end offsets)
_Chunk = tuple[np.ndarray, list[int | None], np.ndarray]


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, chunk_ids: int
) -> Iterator[_Chunk]:
    ids = np.empty(0, np.uint32)
    doc_ids = []
    doc_ends = np.empty(0, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            tokens, counts = encoder.encode(batch["text"][row_slice])
            doc_ids += batch["doc_id"][row_slice].to_pylist()
            doc_ends = np.append(doc_ends, len(ids) + np.cumsum(counts + 1))
            ids = np.append(ids, np.insert(tokens, np.cumsum(counts), end_id))
            while len(ids) >= chunk_ids:
                n_complete = np.searchsorted(doc_ends, chunk_ids, side="right")
                yield ids[:chunk_ids], doc_ids[:n_complete], doc_ends[:n_complete]
                ids = ids[chunk_ids:]
                doc_ids = doc_ids[n_complete:]
                doc_ends = doc_ends[n_complete:] - chunk_ids
    if len(ids):
        yield ids, doc_ids, doc_ends


def _write_part(
    chunks: Iterable[_Chunk], uri: str, layout: ChunkLayout, level: int
) -> Iterator[dict]:
    """Write this task's part file and yield one index row per chunk, with `start` relative to the file's first id."""
    task_context, (filesystem, base_path) = TaskContext.get(), fs.FileSystem.from_uri(
        uri
    )
    file_name = f"planes/part-{task_context.partitionId():06}-{task_context.taskAttemptId()}.bin"
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    start = 0
    with filesystem.open_output_stream(f"{base_path}/{file_name}") as stream:
        for ids, doc_ids, doc_ends in chunks:
            frames, offset = (
                list(map(compressor.compress, layout.to_planes(ids))),
                stream.tell(),
            )
            stream.write(b"".join(frames))
            yield {
                "part": task_context.partitionId(),
                "file": file_name,
                "offset": offset,
                "plane_bytes": list(map(len, frames)),
                "start": start,
                "n_ids": len(ids),
                "doc_ids": doc_ids,
                "doc_ends": doc_ends.tolist(),
            }
            start += len(ids)


def _read_chunks(
    batches: Iterable[pa.RecordBatch], uri: str, layout: ChunkLayout
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each index row with the decoded token ids of its chunk."""
    (filesystem, base_path), decompressor = (
        fs.FileSystem.from_uri(uri),
        zstandard.ZstdDecompressor(),
    )
    for file_name, chunks in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
    ):
        with filesystem.open_input_file(f"{base_path}/{file_name}") as stream:
            for chunk in chunks:
                stream.seek(chunk["offset"])
                planes = [
                    decompressor.decompress(stream.read(size))
                    for size in chunk["plane_bytes"]
                ]
                yield chunk, layout.from_planes(planes, chunk["n_ids"])
