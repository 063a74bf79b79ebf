"""Token ids of documents as Arrow files of equal-length sequences.

The documents, in key order, form one stream of ids that is cut into sequences
of equal length. Each task writes its stretch of the stream as two files in
Arrow's random-access file format: the sequences with their masks, as
fixed-size lists, and an index of the documents in it. Reading loads the
batches that are asked for and slices them without copying; on a local disk the
files can be mapped as well. A table of the written files comes from the tasks
that succeeded, so files of lost or repeated attempts are never read.

Files go to a folder that all machines share. PyArrow opens it by its URI, so
local mounts, HDFS and the common object stores work.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm.batches import ROWS_AT_ONCE, Remembered
from meterline.sources.storage import cut_lineage

SEQUENCE = 2048
SEQUENCES_AT_ONCE = 256
END = 0
REMEMBERED_PIECES = 1_000_000

_BROKEN = re.compile(r"\s (?:\s|\Z)")  # a blank that does not simply begin the next word


class ByteLevelEncoder:
    """Texts to ids with a byte-level tokenizer that cuts words before their leading blank."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are the parallel part
        self._tokenizer = Tokenizer.from_str(spec)
        split = json.loads(spec)["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space"):
            raise ValueError("only byte-level vocabularies that split words by their leading blank")
        self._pieces = Remembered(self._encode, REMEMBERED_PIECES)
        self._blank = np.zeros(self._tokenizer.get_vocab_size(), bool)  # tokens that start with a blank
        self._blank[[i for t, i in self._tokenizer.get_vocab().items() if t.startswith("\u0120")]] = True

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encodes new pieces as one text and cuts its ids where a token starts with a blank."""
        plain = [p for p in self._pieces.unknown(pieces) if p[:1] == " " and p[1:].strip() and "<|" not in p]
        if not plain:
            return
        ids = np.array(self._tokenizer.encode_batch_fast(["".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        starts = np.flatnonzero(self._blank[ids])
        if len(starts) == len(plain):
            packed, edges = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
            for piece, at, to in zip(plain, edges, edges[1:]):
                self._pieces.remember(piece, packed[at:to])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts. Words are encoded once and remembered; rare white space needs its text as one."""
        cut = [None if _BROKEN.search(t) or "\0" in t else t.replace(" ", "\0 ").split("\0") for t in texts]
        self._learn(set().union(*(pieces for pieces in cut if pieces)))
        return [np.frombuffer(self._encode(text) if pieces is None else b"".join(map(self._pieces.__getitem__, pieces)),
                              "<u4") for text, pieces in zip(texts, cut)]

    @property
    def id_type(self) -> str:
        """The narrowest unsigned type that holds every id."""
        return "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def encoder(spec: str) -> ByteLevelEncoder:
    """The encoder of a tokenizer file's content, made once per worker."""
    return ByteLevelEncoder(spec)


class _SequenceWriter:
    """Cuts ids into sequences and writes them in batches of equal size but for the last one."""

    def __init__(self, sink, id_type: str, length: int):
        self._type, self._length = np.dtype(id_type), length
        ids = pa.list_(pa.from_numpy_dtype(self._type), length)
        self._schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self._file = pa.ipc.new_file(sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._count = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._type))
        self._count += len(ids)
        if self._count >= self._length * SEQUENCES_AT_ONCE:
            self._write(self._count // (self._length * SEQUENCES_AT_ONCE) * SEQUENCES_AT_ONCE)

    def _write(self, rows: int) -> None:
        """The next ``rows`` sequences; the last one may need filling up."""
        ids, size = np.concatenate(self._waiting), rows * self._length
        for at in range(0, size, self._length * SEQUENCES_AT_ONCE):
            some = ids[at:min(at + self._length * SEQUENCES_AT_ONCE, size)]
            mask = np.ones(-(-len(some) // self._length) * self._length, bool)
            mask[len(some):] = False
            filled = np.zeros(len(mask), self._type)
            filled[:len(some)] = some
            self._file.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(filled), self._length),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length)], schema=self._schema))
        self._waiting, self._count = [ids[size:]], max(self._count - size, 0)

    def close(self) -> None:
        if self._count:
            self._write(-(-self._count // self._length))
        self._file.close()


def write_token_files(df: DataFrame, spec: str, folder: str, key: str = "doc_id", text: str = "text",
                      length: int = SEQUENCE, end: int = END) -> DataFrame:
    """Writes the ids of all texts in ascending ``key`` order; returns (part, path, documents, tokens) per file.

    ``spec`` is the content of a tokenizer file. Each document ends with the id
    ``end``; a null text has only that. Null keys come first. Equal keys are
    ordered by a hash of their text. An empty table writes no files.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)
    key_type = df.select(key).schema[0].dataType.simpleString()
    ordered = (df.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text"))

    def write(batches):
        own, writer, index, total, documents = encoder(shared.value), None, None, 0, 0
        store, root = FileSystem.from_uri(folder)
        path = f"{root}/{uuid.uuid4().hex}"
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(root, recursive=True)
                sinks = [store.open_output_stream(f"{path}.{kind}.arrow") for kind in ("sequences", "documents")]
                writer = _SequenceWriter(sinks[0], own.id_type, length)
                schema = pa.schema([("key", batch.schema.field(0).type), ("start", pa.int64()), ("tokens", pa.int64())])
                index = pa.ipc.new_file(sinks[1], schema)
            sizes = []
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                for ids in own.encode([t or "" for t in batch.column(1).slice(at, ROWS_AT_ONCE).to_pylist()]):
                    writer.add(np.append(ids, np.uint32(end)))
                    sizes.append(len(ids) + 1)
            starts = total + np.cumsum([0, *sizes[:-1]])
            index.write_batch(pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], schema=schema))
            total, documents = total + sum(sizes), documents + batch.num_rows
        if writer is not None:
            writer.close()
            index.close()
            for sink in sinks:
                sink.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "path": [path], "documents": [documents], "tokens": [total]})

    files = cut_lineage(ordered.mapInArrow(write, "part int, path string, documents long, tokens long"))
    return files.withColumn("key_type", F.lit(key_type))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """(key, start, ids) of every document in the written files.

    ``start`` counts the ids of all documents before it; ``ids`` are packed
    little-endian unsigned 32-bit integers, the end id included.
    """
    first = files.select("key_type").first()
    kind = first[0] if first else "bigint"
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    spread = cut_lineage(placed).repartition(max(files.count(), 1), "path")

    def read(batches):
        store, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{path}.sequences.arrow") as one, \
                        store.open_input_file(f"{path}.documents.arrow") as two:
                    stream = TokenStream(one)
                    index = pa.ipc.open_file(two)
                    for i in range(index.num_record_batches):
                        part = index.get_batch(i)
                        for at in range(0, part.num_rows, SEQUENCES_AT_ONCE):
                            some = part.slice(at, SEQUENCES_AT_ONCE)
                            ids = [stream.take(s, n).astype("<u4").tobytes()
                                   for s, n in zip(some.column(1).to_pylist(), some.column(2).to_pylist())]
                            starts = pa.array(np.asarray(some.column(1)) + offset, pa.int64())
                            yield pa.RecordBatch.from_arrays([some.column(0), starts, pa.array(ids, pa.binary())],
                                                             names=["key", "start", "ids"])

    return spread.mapInArrow(read, f"key {kind}, start long, ids binary")


class TokenStream:
    """Random access to the ids of one file of sequences, a batch at a time."""

    def __init__(self, source):
        self._file = pa.ipc.open_file(source)
        self._length = self._file.schema.field("ids").type.list_size
        self._held: tuple[int, np.ndarray] | None = None

    def _batch(self, at: int) -> np.ndarray:
        if self._held is None or self._held[0] != at:
            self._held = (at, np.asarray(self._file.get_batch(at).column("ids").flatten()))
        return self._held[1]

    def take(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file; a view where they lie in one batch."""
        size = self._length * SEQUENCES_AT_ONCE
        parts = []
        while count:
            at, skip = divmod(start, size)
            some = self._batch(at)[skip:skip + count]
            parts.append(some)
            start, count = start + len(some), count - len(some)
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, np.uint32)
