"""Token-id files with a shared compression dictionary and access to single documents.

A file holds whole documents in ascending id order, one zstandard frame each, so
that a short document is read alone. All files of a run share one dictionary,
trained on serialized id arrays, without which short frames compress badly.

Layout of a file, numbers little-endian:

* the frames of the documents, one after the other;
* the index: for each document its id (signed 64 bits), the end of its frame and
  its number of token ids (unsigned 64 bits each);
* the footer: the number of documents (64 bits), the bytes of one token id (64
  bits), the SHA-256 of the dictionary (32 bytes) and the mark ``TOKNIDX1``.

The dictionary lies beside the files, named by its hash.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared_files import create_file, open_file
from tessera.llm.tokens import part_encoder
from tessera.llm.words import record_batches, rows

MARK = b"TOKNIDX1"
_FOOTER = struct.Struct("<QQ32s8s")
_INDEX = np.dtype([("id", "<i8"), ("end", "<u8"), ("tokens", "<u8")])
#: Documents that the dictionary is trained on, and its size.
SAMPLE_DOCUMENTS, DICTIONARY_BYTES = 1_000, 64 << 10

_MANIFEST = pa.schema([
    ("part", pa.int64()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64()),
])
_TOKENS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, into files under ``folder``.

    Returns the manifest, one row for each file: part (files in id order), path,
    documents, tokens. Only files that it lists count; a task that ran twice may
    leave another. Null texts have the end id only, and rows with a null id are
    left out. Repeated ids stay, by text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    bytes_per_id = 2 if max(part_encoder(tokenizer).vocabulary, end_id + 1) <= 1 << 16 else 4
    writer = _Writer(folder, tokenizer, end_id, f"<u{bytes_per_id}")
    sample = texts.orderBy(F.xxhash64("id"), "text").limit(SAMPLE_DOCUMENTS)
    trained = sample.mapInArrow(writer.train, "dictionary binary").first()
    writer.save(bytes(trained[0]) if trained else b"")
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(
        lambda batches: record_batches(writer.write(batches), _MANIFEST),
        "part long, path string, documents long, tokens long",
    ).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


class _Writer:
    def __init__(self, folder: str, tokenizer: str, end_id: int, kind: str):
        self.folder, self.tokenizer, self.kind = folder, tokenizer, np.dtype(kind)
        self.end = np.array([end_id], "<u4").tobytes()
        self.dictionary = b""

    def encode(self, text: str | None) -> bytes:
        ids = part_encoder(self.tokenizer).encode(text) + self.end
        return np.frombuffer(ids, "<u4").astype(self.kind).tobytes()

    def train(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [self.encode(text) for (text,) in rows(batches, "text")]
        try:
            found = [zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()] if samples else []
        except zstandard.ZstdError:  # too little text to learn from; frames then stand alone
            found = []
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["dictionary"])

    def save(self, dictionary: bytes) -> None:
        self.dictionary = dictionary
        _, out = create_file(self.folder, ".dictionary", hashlib.sha256(dictionary).hexdigest())
        with out:
            out.write(dictionary)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor(dict_data=_dictionary(self.dictionary))
        index, out, end, total = [], None, 0, 0
        for doc_id, text in rows(batches, "id", "text"):
            if out is None:
                path, out = create_file(self.folder, ".tokens")
            ids = self.encode(text)
            frame = compressor.compress(ids)
            out.write(frame)
            end += len(frame)
            total += len(ids) // self.kind.itemsize
            index.append((doc_id, end, len(ids) // self.kind.itemsize))
        if out is not None:
            out.write(np.array(index, _INDEX).tobytes())
            digest = hashlib.sha256(self.dictionary).digest()
            out.write(_FOOTER.pack(len(index), self.kind.itemsize, digest, MARK))
            out.close()
            yield TaskContext.get().partitionId(), path, len(index), total


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


@lru_cache(maxsize=4)
def _saved_dictionary(folder: str, digest: str) -> zstandard.ZstdCompressionDict | None:
    with open_file(f"{folder}/{digest}.dictionary") as file:
        data = file.read()
    if hashlib.sha256(data).hexdigest() != digest:
        raise ValueError(f"the dictionary {digest} in {folder} has other contents than when the files were written")
    return _dictionary(data)


class TokenFile:
    """Documents of one file, by place or by id."""

    def __init__(self, path: str):
        self._file = open_file(path)
        size = self._file.size()
        documents, width, digest, mark = _FOOTER.unpack(self._file.read_at(_FOOTER.size, size - _FOOTER.size))
        if mark != MARK:
            raise ValueError(f"{path} is no token file")
        length = documents * _INDEX.itemsize
        self.index = np.frombuffer(self._file.read_at(length, size - _FOOTER.size - length), _INDEX)
        self._kind = np.dtype(f"<u{width}")
        dictionary = _saved_dictionary(path.rpartition("/")[0], digest.hex())
        self._decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)

    def ids(self, place: int) -> np.ndarray:
        start = int(self.index["end"][place - 1]) if place else 0
        frame = self._file.read_at(int(self.index["end"][place]) - start, start)
        return np.frombuffer(self._decompressor.decompress(frame), self._kind)

    def find(self, doc_id: int) -> np.ndarray | None:
        """Ids of the first document with an id, or None."""
        place = int(np.searchsorted(self.index["id"], doc_id))
        return self.ids(place) if place < len(self.index) and self.index["id"][place] == doc_id else None

    def close(self) -> None:
        self._file.close()


def read_token_files(manifest: DataFrame) -> DataFrame:
    """All documents of the files in a manifest: doc_id, start, ids.

    ``start`` counts the ids of all documents before this one in id order and
    ``ids`` holds the document's own, as little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return files.repartition(max(1, manifest.count()), "path").mapInArrow(
        lambda batches: record_batches(_read(batches), _TOKENS, size=512), "doc_id long, start long, ids binary"
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for path, start in rows(batches, "path", "start"):
        file = TokenFile(path)
        for place, (doc_id, _, tokens) in enumerate(file.index.tolist()):
            yield doc_id, start, file.ids(place).astype("<u4").tobytes()
            start += tokens
        file.close()
