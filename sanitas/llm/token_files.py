"""Token ids of a corpus in packed binary files.

Every id takes as few bits as the vocabulary needs.  A store is a folder of
files, each with the ids of consecutive documents:

* blocks of ``BLOCK_IDS`` ids, packed with the lowest bit first;
* an Arrow table of the documents, with the place behind each one's last id;
* where every block begins, as unsigned 64-bit integers;
* a fixed trailer that tells where these parts lie.

Blocks begin at whole bytes, so numpy unpacks many at once, and any range of
ids is read from the blocks that hold it.  The table ``index`` beside the files
lists them with the number of ids before each.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

from sanitas.llm.memory import LearningMemory

VOCABULARY = "word_bpe_49k.json"
# Closes every document.
END_ID = 1
BLOCK_IDS = 4_096
# A file is closed once it holds this many ids; a long document may run over.
FILE_IDS = 1 << 25
# Ids and documents that a task holds before it writes or returns them.
_IDS_AT_ONCE = 64 * BLOCK_IDS
_DOCS_AT_ONCE = 2_000
# Memory for the ids of remembered words.
REMEMBERED_BYTES = 48 << 20

# Characters of which normalization changes nothing but the case, in words without others.  The bar
# is left out, as it is part of special tokens.
_SMALL = "a-z\u00df-\u00f6\u00f8-\u00ff\u0100-\u012f\u0132-\u0148\u014a-\u017e\u0400-\u045f"
_PLAIN = _SMALL + "A-Z\u00c0-\u00d6\u00d8-\u00de!-@\\[-`{}~\u00a1\u00a7\u00ab\u00b0\u00b7\u00bb\u00bf\u2010-\u2027\u20ac"
_OTHER = re.compile(f"[^{_PLAIN} \t\n\r]")
_OTHER_WORD = re.compile(f"(?<![^ \t\n\r])[{_PLAIN}]*+[^ \t\n\r]+")
# How the vocabulary cuts plain text in lower case.
_RUN = re.compile(f"[{_SMALL}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\\s0-9{_SMALL}]+")

_TRAILER = struct.Struct("<QQQIH4s")
_MAGIC = b"TOK1"


def id_bits(vocabulary_size: int) -> int:
    """The fewest bits that hold every id of a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each; the last byte is filled up with zeros."""
    octets = np.ascontiguousarray(ids, dtype="<u4").view("u1").reshape(-1, 4)
    return np.packbits(np.unpackbits(octets, axis=1, count=width, bitorder="little"), bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``packed``."""
    bits = np.unpackbits(np.frombuffer(packed, "u1"), count=count * width, bitorder="little").reshape(count, width)
    whole = np.zeros((count, 32), "u1")
    whole[:, :width] = bits
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Writes one file; it appears under its name only when closed."""

    def __init__(self, path: str, width: int):
        self.files, self.path = _opened(path)
        self.files.create_dir(os.path.dirname(self.path), recursive=True)
        self._draft = f"{os.path.dirname(self.path)}/.{uuid.uuid4().hex}"
        self._out = self.files.open_output_stream(self._draft)
        self.width = width
        self.n_ids = 0
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self._docs: list = []
        self._ends: list[int] = []
        self._blocks: list[int] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        self.n_ids += len(ids)
        self._docs.append(doc_id)
        self._ends.append(self.n_ids)
        if self._n_waiting >= _IDS_AT_ONCE:
            self._write(self._n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.zeros(0, "<u4")
        for at in range(0, count, _IDS_AT_ONCE):
            part = ids[at : min(at + _IDS_AT_ONCE, count)]
            start = self._out.tell()
            # A block of 4,096 ids takes whole bytes at any width.
            packed = pack_ids(part, self.width)
            self._blocks += range(start, start + len(packed), BLOCK_IDS * self.width // 8)
            self._out.write(packed)
        self._waiting, self._n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._write(self._n_waiting)
        docs_at = self._out.tell()
        table = pa.table({"doc_id": pa.array(self._docs, pa.string()), "end": pa.array(self._ends, pa.uint64())})
        with pa.ipc.new_stream(self._out, table.schema) as out:
            out.write_table(table)
        blocks_at = self._out.tell()
        self._out.write(np.array(self._blocks, "<u8").tobytes())
        self._out.write(_TRAILER.pack(docs_at, blocks_at, self.n_ids, BLOCK_IDS, self.width, _MAGIC))
        self._out.close()
        self.files.move(self._draft, self.path)


class TokenFile:
    """Reads one file; only the parts that are asked for."""

    def __init__(self, path: str):
        files, path = _opened(path)
        self._in = files.open_input_file(path)
        size = self._in.size()
        trailer = self._in.read_at(_TRAILER.size, size - _TRAILER.size)
        self._docs_at, self._blocks_at, self.n_ids, self._block_ids, self.width, magic = _TRAILER.unpack(trailer)
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        offsets = self._in.read_at(size - _TRAILER.size - self._blocks_at, self._blocks_at)
        self._blocks = np.append(np.frombuffer(offsets, "<u8"), np.uint64(self._docs_at)).astype("int64")

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error) -> None:
        self._in.close()

    def documents(self) -> pa.Table:
        """``doc_id`` and ``end``: every document and the place behind its last id."""
        return pa.ipc.open_stream(self._in.read_at(self._blocks_at - self._docs_at, self._docs_at)).read_all()

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, read from the blocks that hold them."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // self._block_ids, -(-stop // self._block_ids)
        packed = self._in.read_at(int(self._blocks[last] - self._blocks[first]), int(self._blocks[first]))
        skipped = first * self._block_ids
        return unpack_ids(packed, self.width, stop - skipped)[start - skipped :]


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    """Read once by a process, also for several tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


class WordEncoder:
    """The ids that ``tokenizers`` gives for whole texts.

    The vocabulary cuts lower-cased text into runs of letters, single digits and
    runs of signs, and no token runs over such a cut.  Every run is encoded once
    and remembered, whatever stands around it.  Words with characters that
    normalization may change or join are encoded and remembered whole.  When the
    memory for all that is used up, everything is forgotten.
    """

    def __init__(self, definition: str):
        self._tokenizer = _tokenizer(definition)
        self._merge, self._byte_signs = self._tokenizer.model.tokenize, ByteLevel().normalize_str
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.known = LearningMemory(REMEMBERED_BYTES, self._run_ids)

    def encode(self, text: str) -> np.ndarray:
        self.known.make_room()
        whole = _OTHER_WORD.findall(text) if _OTHER.search(text) else []
        if whole:
            # A zero, which is no plain character, keeps the place of each of these words.
            text = _OTHER_WORD.sub("\0", text)
        runs = _RUN.findall(text.lower())
        if whole:
            new = list(self.known.unknown(whole))
            for at in range(0, len(new), 10_000):
                self._learn(new[at : at + 10_000])
            words = iter(whole)
            runs = [next(words) if run == "\0" else run for run in runs]
        return np.frombuffer(b"".join(map(self.known.found.__getitem__, runs)), "<u4")

    def _run_ids(self, run: str) -> bytes:
        """The ids of a run, which is normalized and cut already, so only merges are left."""
        return array("I", [token.id for token in self._merge(run if run.isascii() else self._byte_signs(run))]).tobytes()

    def _learn(self, words: list[str]) -> None:
        # One call for many words costs half as much as a call for each.
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        begins = np.fromiter((start for start, _ in encoded.offsets), "int64", len(ids))
        ends = np.cumsum([len(word) + 1 for word in words])
        cuts = [0, *np.searchsorted(begins, ends)]
        for word, first, last in zip(words, cuts, cuts[1:]):
            self.known.learn(word, ids[first:last].tobytes())


def write_token_files(
    docs: DataFrame, path: str, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write a store of token files to the new folder ``path``.

    Documents follow each other by ascending id; null ids come first, and
    repeated ids are ordered by their texts.  A null text counts as empty, and
    ``END_ID`` closes every document.  Other columns are ignored.  An empty
    table gives a store without files.

    The texts are range-partitioned once, by id and text, so no id is too
    frequent for a task.  A task that is run again writes the same files.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir, VOCABULARY), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(definition.value)
        width = id_bits(encoder.vocabulary_size)
        end, writer, part, name = np.array([END_ID], "<u4"), None, 0, ""

        def closed() -> pd.DataFrame:
            writer.close()
            return pd.DataFrame({"task": [task], "part": [part], "name": [name], "n_ids": [writer.n_ids]})

        for batch in batches:
            for task, doc_id, text in zip(batch["task"], batch["id"], batch["text"]):
                if writer is None:
                    name = f"ids-{task:06d}-{part:04d}.tok"
                    writer = TokenFileWriter(f"{path}/{name}", width)
                writer.add(doc_id, np.concatenate([encoder.encode(text), end]))
                if writer.n_ids >= FILE_IDS:
                    yield closed()
                    writer, part = None, part + 1
        if writer is not None:
            yield closed()

    order = [F.col("key").asc_nulls_first(), "digest"]
    ordered = (
        docs.select(F.col(id_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
        .withColumn("digest", F.xxhash64("text"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order, "text")
        .select(F.spark_partition_id().alias("task"), F.col("key").cast("string").alias("id"), "text")
    )
    files = ordered.mapInPandas(written, "task int, part int, name string, n_ids long")
    files.write.parquet(f"{path}/files")
    # One row for each file.
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    listed = spark.read.parquet(f"{path}/files").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    listed.select("name", "start", "n_ids").write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """``(doc_id, start, tokens)`` of every document in a store.

    ``start`` counts the ids of all documents before it; ``tokens`` holds its
    ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["name"], batch["start"]):
                with TokenFile(f"{path}/{name}") as file:
                    docs = file.documents()
                    ends = docs["end"].to_numpy().astype("int64")
                    starts = np.append(0, ends[:-1])
                    first = 0
                    while first < len(ends):
                        # Up to as many documents and ids as fit a batch, one document at least.
                        most = np.searchsorted(ends, starts[first] + _IDS_AT_ONCE, side="right")
                        last = max(first + 1, min(int(most), first + _DOCS_AT_ONCE))
                        ids = file.ids(starts[first], ends[last - 1])
                        cuts = ends[first : last - 1] - starts[first]
                        yield pd.DataFrame({
                            "doc_id": docs["doc_id"][first:last].to_pylist(),
                            "start": start + starts[first:last],
                            "tokens": [part.tobytes() for part in np.split(ids, cuts)],
                        })
                        first = last

    files = spark.read.parquet(f"{path}/index")
    found = files.repartition(spark.sparkContext.defaultParallelism).mapInPandas(documents, "doc_id string, start long, tokens binary")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


class TokenStore:
    """Random access to the ids of a whole store, as a training job reads them."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = spark.read.parquet(f"{path}/index").orderBy("start").toPandas()
        self.n_ids = int(self._files["n_ids"].sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, counted over all documents in order."""
        held = self._files[(self._files["start"] < stop) & (self._files["start"] + self._files["n_ids"] > start)]
        parts = [np.zeros(0, "<u4")]
        for name, first in zip(held["name"], held["start"]):
            with TokenFile(f"{self.path}/{name}") as file:
                parts.append(file.ids(max(0, start - first), stop - first))
        return np.concatenate(parts)
