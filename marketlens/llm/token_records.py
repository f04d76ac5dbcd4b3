"""Token ids of documents in length-delimited binary files, with an index for shuffled reads.

A file is a run of records, one per document, without header or padding::

    length    uint64   bytes of data
    check     uint32   masked CRC-32 of the eight length bytes
    data      length   width byte (2 or 4), then the token ids at that width
    check     uint32   masked CRC-32 of the data

All numbers are little-endian. A check is masked as ``rotate_right(crc, 15) +
0xA282EAD8``, so that a checksum stored inside data does not check itself. Ids
take two bytes where all of a document's ids fit.

The index tells file, offset and length of each record, so a reader can fetch
records in any order. It also commits them: files that a lost or repeated task
left behind are in no index.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.columnar import TextSlice, text_slices
from marketlens.llm.recent import RecentValues
from marketlens.llm.storage import map_batches, materialize, new_folder

END_ID = 2

#: Pieces of text whose ids a Python worker remembers, from one task to the next; twice as many at most.
REMEMBERED_PIECES = 250_000

_HEAD = struct.Struct("<QI")
_FOOT = struct.Struct("<I")

#: Bytes of text that are cut into pieces at once.
STEP_BYTES = 1 << 21

#: White space as the tokenizer's pattern sees it: single bytes, and the longer characters as three bytes.
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LONG_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_LONG_CODES = np.array([int.from_bytes(space.ljust(3, b"\0")) for space in _LONG_SPACES])
_LONG_FIRSTS = np.isin(np.arange(256), [space[0] for space in _LONG_SPACES])

#: Letters and digits of ASCII, and its signs.
_PLAIN = np.array([chr(c).isalnum() and c < 0x80 for c in range(256)])
_SIGNS = np.isin(np.arange(256), np.arange(0x21, 0x7F)) & ~_PLAIN

#: Letters that take two bytes, by both bytes as one number.
_TWO_BYTE_LETTERS = np.isin(np.arange(1 << 16), [int.from_bytes(chr(c).encode()) for c in range(0x80, 0x800) if chr(c).isalpha()])

#: The model writes each byte as a character: visible ones of Latin-1 as they are, the others from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [byte for byte in range(0x100) if byte not in _VISIBLE]
_BYTE_CHARACTERS = "".join(chr(byte if byte in _VISIBLE else 0x100 + _HIDDEN.index(byte)) for byte in range(0x100))

INDEX_COLUMNS = "doc_id long, file string, offset long, length long, n_tokens long"


def masked_crc(data: bytes) -> int:
    """CRC-32 of ``data``, rotated and shifted."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """One record of token ids."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    data = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return _HEAD.pack(len(data), masked_crc(length)) + data + _FOOT.pack(masked_crc(data))


def unframe(record: bytes) -> np.ndarray:
    """The token ids of one record; a ``ValueError`` if any byte of it changed."""
    if len(record) < _HEAD.size + _FOOT.size + 1:
        raise ValueError("record is cut off")
    length, check = _HEAD.unpack_from(record)
    data = record[_HEAD.size : -_FOOT.size]
    if masked_crc(record[:8]) != check or length != len(data):
        raise ValueError("record has a damaged length")
    if masked_crc(data) != _FOOT.unpack(record[-_FOOT.size :])[0]:
        raise ValueError("record has damaged data")
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.uint32)


def _white(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text belongs to white space."""
    white = _SPACES[data]
    first = np.flatnonzero(_LONG_FIRSTS[data])
    if len(first):
        codes = np.append(data, np.zeros(2, np.uint8))[first[:, None] + np.arange(3)].astype(np.int64) @ [1 << 16, 1 << 8, 1]
        two = data[first] == 0xC2
        codes[two] &= 0xFFFF00
        long = np.isin(codes, _LONG_CODES)
        for k in range(3):
            white[first[long & ~two if k == 2 else long] + k] = True
    return white


def _piece_starts(part: TextSlice) -> np.ndarray:
    """Where the pieces of all texts of a slice begin.

    The tokenizer's pattern never matches across these places, and what it finds
    on either side does not depend on the other: before white space, before and
    after the last white space ahead of a word (but a space stays with its word),
    and between a letter or digit and a sign.
    """
    data, heads = part.data, part.offsets[:-1]
    heads = heads[heads < len(data)]
    white = _white(data)
    begins = np.zeros(len(data), bool)
    signs = _SIGNS[data[1:]]
    begins[1:] = white[1:] & ~white[:-1] | signs & _PLAIN[data[:-1]]
    after_long = np.flatnonzero(signs & (data[:-1] >= 0x80)) + 1
    begins[after_long] = _TWO_BYTE_LETTERS[data[after_long - 2].astype(np.int64) << 8 | data[after_long - 1]]
    resumes = np.append(False, white[:-1] & ~white[1:])
    resumes[heads] = False
    last = np.flatnonzero(resumes) - 1
    last = last[data[last] < 0x80]
    begins[last] = True
    begins[last[data[last] != 0x20] + 1] = True
    begins[heads] = True
    return np.flatnonzero(begins)


class WordwiseTokenizer:
    """The tokenizer of a vocabulary file, remembering the ids of pieces it has seen.

    A tokenizer with the pattern of ``ByteLevel`` never joins two words. So texts
    are cut into words, signs and white space, and each different piece of many
    texts is looked up or encoded once. Names of special tokens in a text are
    ordinary text.
    """

    def __init__(self, vocabulary: str):
        # Tasks already share out the cores; threads of the library would only compete for them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._kind = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self._break = self._ids("\n")[0]
        self._merge = self._tokenizer.model.tokenize
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._merges_words = self._tokenizer.normalizer is None and all(token.special for token in added)
        self._known = RecentValues(self._encode_pieces, REMEMBERED_PIECES)

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The packed ids of each piece. Most are words or numbers, and merging their bytes directly takes a third of the time."""
        texts = [piece.decode() for piece in pieces]
        bare = [text.removeprefix(" ") for text in texts]
        whole = [self._merges_words and (text.isalpha() or text.isdecimal()) for text in bare]
        others = self._encode_lines([text for text, one in zip(texts, whole, strict=True) if not one])
        for piece, one in zip(pieces, whole, strict=True):
            yield self._encode_word(piece) if one else next(others)

    def _encode_word(self, word: bytes) -> bytes:
        characters, _ = codecs.charmap_decode(word, "strict", _BYTE_CHARACTERS)
        return array(self._kind, [token.id for token in self._merge(characters)]).tobytes()

    def _encode_lines(self, pieces: list[str]) -> Iterator[bytes]:
        """The packed ids of each piece. Many are encoded as the lines of one text, and its ids cut at the line breaks."""
        for at in range(0, len(pieces), 1000):
            group = pieces[at : at + 1000]
            lines = self._ids("".join([piece + "\n" for piece in group]))
            breaks = np.flatnonzero(lines == self._break)
            # White space at a line's edge joins the break, and a piece can hold breaks: then each one goes by itself.
            if len(breaks) == len(group) and not any("\n" in piece for piece in group):
                packed, width = lines.tobytes(), lines.itemsize
                ends = (breaks * width).tolist()
                yield from (packed[start:end] for start, end in zip([0, *(end + width for end in ends[:-1])], ends, strict=True))
            else:
                yield from (self._ids(piece).tobytes() for piece in group)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self._kind)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        return list(self.encode_column(pa.array(texts, pa.large_string())))

    def encode_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of an Arrow column; null is an empty text."""
        for part in text_slices(texts, STEP_BYTES):
            starts = _piece_starts(part)
            bounds = np.append(starts, len(part.data))
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(part.data)]).dictionary_encode()
            different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            packed = pa.array(self._known.listed(different), pa.large_binary()).take(pieces.indices)
            ids = np.frombuffer(packed.buffers()[2] or b"", self._kind)
            ends = np.frombuffer(packed.buffers()[1], np.int64)[np.searchsorted(starts, part.offsets)] // ids.itemsize
            yield from (ids[start:end].astype(np.uint32) for start, end in itertools.pairwise(ends.tolist()))


@functools.cache
def _tokenizer(vocabulary: str) -> WordwiseTokenizer:
    """One tokenizer per Python worker, so that its memory serves all tasks of the worker."""
    return WordwiseTokenizer(vocabulary)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI as Spark names it, and the path in it."""
    folder = re.sub(r"^s3[an]://", "s3://", folder)
    return fs.FileSystem.from_uri(folder) if re.match(r"[a-z0-9]+:", folder) else (fs.LocalFileSystem(), folder)


def _write(folder: str, vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        tokenizer = _tokenizer(vocabulary)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.rec"
        offset, out = 0, None
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                lengths, tokens = [], []
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                for ids in tokenizer.encode_column(batch.column(1)):
                    record = frame(np.append(ids, np.uint32(end_id)))
                    out.write(record)
                    lengths.append(len(record))
                    tokens.append(len(ids) + 1)
                ends = offset + np.cumsum(lengths)
                starts = pa.array((ends - lengths).astype(np.int64))
                offset = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * batch.num_rows), starts, pa.array(lengths, pa.int64()), pa.array(tokens, pa.int64())],
                    ["doc_id", "file", "offset", "length", "n_tokens"],
                )
        finally:
            if out is not None:
                out.close()
            pa.default_memory_pool().release_unused()

    return run


def write_token_records(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into files below ``folder`` and return their index.

    Files follow each other by name as their documents do by doc_id, and so do
    the records in each. ``folder`` must be one that all executors share; a null
    text is an empty one, and every document ends with ``end_id``. Rows that
    repeat a doc_id each get a record, and a null doc_id comes first. The
    returned index is computed once and kept.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = read.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.transform(map_batches, _write(folder, vocabulary, end_id), INDEX_COLUMNS))


def _read(folder: str, before: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        name, source, reached = None, None, 0
        for batch in batches:
            counts, checks, starts = [], [], []
            rows = zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True)
            for file, offset, length in rows:
                if file != name:
                    if source is not None:
                        source.close()
                    name, source, reached = file, store.open_input_file(f"{root}/{file}"), before[file]
                ids = unframe(source.read_at(length, offset))
                counts.append(len(ids))
                checks.append(zlib.crc32(ids.astype("<u4").tobytes()))
                starts.append(reached)
                reached += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (starts, counts, checks))], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )
        if source is not None:
            source.close()

    return run


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record of an index, from its files.

    ``start`` counts the ids of all records before it, ``ids_crc32`` is the
    CRC-32 of the ids as unsigned 32-bit little-endian numbers. A damaged file
    fails the job. The driver gets one sum per file.
    """
    before, reached = {}, 0
    for row in index.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect():
        before[row.file] = reached
        reached += row.n
    return index.transform(map_batches, _read(folder, before), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_record_digest(documents: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write ``documents`` as token records to a new shared folder and read them back."""
    folder = new_folder(documents.sparkSession, "token-records")
    return read_token_records(write_token_records(documents, folder, vocabulary, end_id), folder)
