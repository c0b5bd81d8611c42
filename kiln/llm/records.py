"""Token ids as length-delimited binary records.

A data file is a sequence of records:

    uint64 length | uint32 masked checksum of the length | payload | uint32 masked checksum of the payload

with a payload of one int64 document id and the token ids, two bytes each for a
vocabulary of at most 65,536 ids and else four, all little-endian.  Checksums
are CRC-32, rotated by 15 bits and shifted by a constant, because a checksum
stored beside data that itself holds checksums is weak.  Next to each data file
lies an index of record offsets, so that a reader can take records in any order.
A manifest (Parquet) lists the files of a finished write in document order;
files that a lost task left behind are in no manifest.

Documents are written in ascending id order, repeated ids by text.  A null text
is empty, a null id comes first and is stored as the smallest integer.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.rows import slices_of_bytes
from kiln.runtime import read_table, run_folder

HEAD = struct.Struct("<QI")
NO_ID = -(2**63)
MASK_DELTA = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    """CRC-32 of ``data``, rotated right by 15 bits and shifted by a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_frame(data: memoryview, at: int) -> tuple[memoryview, int]:
    """The payload of the record at ``at`` and the offset of the next one; damaged records raise ValueError."""
    length, check = HEAD.unpack_from(data, at)
    start = at + HEAD.size
    if masked_crc(data[at : at + 8]) != check:
        raise ValueError(f"damaged length at byte {at}")
    payload = data[start : start + length]
    (check,) = struct.unpack_from("<I", data, start + length)
    if masked_crc(payload) != check:
        raise ValueError(f"damaged payload at byte {at}")
    return payload, start + length + 4


class PieceEncoder:
    """Token ids of whole texts by a byte-level BPE tokenizer, as little-endian bytes.

    The tokenizer never joins a character to white space after it, nor a letter to a
    full stop or comma after it.  So the texts of a batch are cut before each run of white
    space, each different piece is encoded once, and the ids of the pieces are joined.
    Frequent pieces are remembered between batches; new ones are encoded together and told
    apart by their lengths in bytes.  Texts with other white space than blanks and line
    feeds, or with a special token's string, are encoded whole.
    """

    OTHER_SPACE = re.compile("[\x00\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")

    def __init__(self, tokenizer_file: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 2**16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # one character of a token's written form stands for one byte
        self.lengths = np.array([len(self.tokenizer.id_to_token(k) or "") for k in range(size)])
        #: The ids of a piece; None if a text with it must be encoded whole.
        self.known: dict[str, bytes | None] = {}
        self.limit = limit

    def whole(self, text: str) -> np.ndarray:
        """Ids of one string as the tokenizer gives them."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def needs_whole_text(self, piece: str) -> bool:
        """Whether the ids of ``piece`` may depend on the text around it."""
        return bool(self.OTHER_SPACE.search(piece)) or any(s in piece for s in self.special)

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces."""
        if self.needs_whole_text("".join(pieces)):
            odd = {p for p in pieces if self.needs_whole_text(p)}
            self.known.update(dict.fromkeys(odd))
            pieces = [p for p in pieces if p not in odd]
        ending = {p: p[:-1] for p in pieces if p[-1] in ".," and p[-2:-1].isalpha()}
        plain = [p for p in {".", ",", *(ending.get(p, p) for p in pieces)} if p not in self.known]
        apart = [p for p in plain if p[0] in " \n" and p[-1] not in " \n"]
        if apart:
            ids = self.whole("".join(apart))
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(p.encode()) for p in apart])) + 1
            data, width, start = ids.tobytes(), self.dtype.itemsize, 0
            for piece, end in zip(apart, (ends * width).tolist()):
                self.known[piece] = data[start:end]
                start = end
        for piece in plain:
            if piece not in self.known:
                self.known[piece] = self.whole(piece).tobytes()
        for piece, start in ending.items():
            self.known[piece] = self.known[start] + self.known[piece[-1]]

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null is empty."""
        if len(self.known) > self.limit:
            self.known.clear()
        texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: bounds[-1]]
        space = (data == 32) | (data == 10)
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[: bounds[0]] = False
        starts[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        cuts = np.append(np.flatnonzero(starts), bounds[-1])
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), texts.buffers()[2]).dictionary_encode()
        different, which = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()

        new = [p for p in different if p not in self.known]
        if new:
            self.learn(new)
        ids = [self.known[p] for p in different]
        odd = np.array([i is None for i in ids])
        ids = [i or b"" for i in ids]
        pool = np.frombuffer(b"".join(ids), self.dtype)
        sizes = np.array([len(i) for i in ids]) // self.dtype.itemsize
        counts = sizes[which]
        ends = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - counts)
        joined = pool[np.repeat(shift, counts) + np.arange(ends[-1])].tobytes()

        first = np.searchsorted(cuts, bounds)
        at = (np.append(0, ends)[first] * self.dtype.itemsize).tolist()
        out = [joined[a:b] for a, b in zip(at, at[1:])]
        if odd.any():
            for k in np.unique(np.searchsorted(first, np.flatnonzero(odd[which]), "right") - 1).tolist():
                out[k] = self.whole(texts[k].as_py()).tobytes()
        return out


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the path in it.  Spark's ``s3a`` and ``s3n`` are ``s3`` here."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for each Python worker, kept between tasks."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, end it with ``end_id``, write the records in id order and return the manifest.

    ``folder`` must be new and on storage that all executors share.  Each range of
    ids becomes one file.  The manifest has a row for each file: ``part`` (its
    position), ``file``, ``records``, ``ids`` and ``width`` (bytes of one id).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        width = encode.dtype.itemsize
        end = np.array([end_id], encode.dtype).tobytes()
        part = TaskContext.get().partitionId()
        store, root = storage(folder)
        name, out, offsets, at, ids = f"part-{part:06d}-{uuid.uuid4().hex}", None, [], 0, 0
        for batch in slices_of_bytes(batches, 1):
            if out is None:
                out = store.open_output_stream(f"{root}/{name}.records")
            for doc_id, payload in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                payload += end
                ids += len(payload) // width
                record = frame(struct.pack("<q", NO_ID if doc_id is None else doc_id) + payload)
                out.write(record)
                offsets.append(at)
                at += len(record)
        if out is not None:
            out.close()
            with store.open_output_stream(f"{root}/{name}.index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "records": [len(offsets)], "ids": [ids], "width": [width]})

    store, root = storage(folder)
    store.create_dir(root, recursive=True)
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    manifest = ordered.mapInArrow(write, "part long, file string, records long, ids long, width long")
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_records(folder: str, file: str, width: int, order: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, token ids) of one data file, in file order or at the record numbers in ``order``."""
    store, root = storage(folder)
    with store.open_input_file(f"{root}/{file}.index") as f:
        offsets = np.frombuffer(f.read(), "<u8")
    with store.open_input_file(f"{root}/{file}.records") as f:
        for k in range(len(offsets)) if order is None else order:
            f.seek(int(offsets[k]))
            head = f.read(HEAD.size)
            payload, _ = read_frame(memoryview(head + f.read(HEAD.unpack(head)[0] + 4)), 0)
            (doc_id,) = struct.unpack_from("<q", payload)
            yield None if doc_id == NO_ID else doc_id, np.frombuffer(payload[8:], f"<u{width}")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of a finished write: doc_id, start (ids before it), n_tokens, ids_crc32 (of the ids as 32-bit integers).

    Files are read by many tasks; a running sum over the manifest, which has one row for each file, gives their starts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, start = [], row["before"]
                for doc_id, ids in read_records(folder, row["file"], row["width"]):
                    found.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(f"{folder}/manifest")
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = files.withColumn("before", before)
    spread = files.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_records(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all ``documents`` as token records and report, from the files, where each one lies and its checksum."""
    return token_record_digest(spark, read_table(spark, tables, "documents"), tokenizer_file)


def token_record_digest(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The digest of :func:`read_token_records` for ``docs``, written to a new folder of the workspace.

    ``tokenizer_file`` defaults to the 50,257-id byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    folder = run_folder(spark, "token_records")
    write_token_records(docs, folder, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_records(spark, folder)
