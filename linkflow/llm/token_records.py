"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record is the payload's length (8 bytes), the masked checksum of those bytes (4), the payload and the
payload's masked checksum (4), all little-endian. Checksums are CRC-32, rotated and shifted so that
records may hold records without confusing a reader that looks for a frame. The payload is a byte with
the width of an id (2 or 4, plus 128 when the document has no id), the doc_id (8) and the token ids.

Documents are dealt out by ranges of doc_id and sorted, so the files in order hold the documents in
ascending order; null ids come first, repeated ids in the order of a hash of their texts. The index
table lists every record's file, offset and length, so a training job can read records in any order.

Defined results: null and empty texts hold the end id alone; repeated rows give a record each; an empty
table gives no files and an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.record_files import read_records, write_records
from linkflow.llm.tables import read_text_table
from linkflow.llm.word_cache import WordCache
from linkflow.runtime import fresh_dir

END_ID = 1
_TAIL = b".,!?;:"
_READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def masked(data: bytes) -> int:
    value = crc32(data)
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframed(data: bytes) -> Iterator[bytes]:
    """The payloads of whole records; raises ValueError where a checksum does not fit."""
    at = 0
    while at < len(data):
        size, check = struct.unpack_from("<QI", data, at)
        payload = data[at + 12:at + 12 + size]
        if check != masked(data[at:at + 8]) or struct.unpack_from("<I", data, at + 12 + size)[0] != masked(payload):
            raise ValueError(f"damaged record at byte {at}")
        yield payload
        at += size + 16


class WordIds(WordCache):
    """Token ids, as packed integers, of the words a process has seen.

    For tokenizers that drop white space and letter case: words then never share a token, and neither
    do a letter or digit and the punctuation behind it."""

    limit = 500_000

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.model = self.tokenizer.model
        #: Whether runs of small ASCII letters reach the tokenizer's model as they are.
        self.direct = all(self._reaches_model(word) for word in (string.ascii_lowercase, "a", "st", "ll"))
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _reaches_model(self, word: str) -> bool:
        whole = self.tokenizer.encode(word, add_special_tokens=False).ids
        return whole == [token.id for token in self.model.tokenize(word)]

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def compute(self, word: bytes) -> bytes:
        if self.direct and word.isalpha() and word.islower():
            return self.pack([token.id for token in self.model.tokenize(word.decode())])
        core = word.rstrip(_TAIL)
        if core != word and core[-1:].isalnum():
            return self[core] + self[word[len(core):]]
        return self.pack(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        raw = (text or "").encode("utf-8", "replace")
        lower = raw.lower()
        # Special tokens are found in the text as it stands, so their letter case counts.
        return b"".join(map(self.__getitem__, (raw if any(s in lower for s in self.special) else lower).split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The tokenizer of ``tokenizer_file``, loaded once per Python process."""
    return WordIds(tokenizer_file)


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write a record per row of ``docs`` under the new ``folder`` and return the offset index."""
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_tie"))
    ordered = ordered.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")

    def frame(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int]]:
        words = word_ids(tokenizer_file)
        end = words.pack([end_id])
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = words.encode(text.as_py()) + end
            head = struct.pack("<Bq", words.width + 128 * (doc_id is None), doc_id or 0)
            yield framed(head + ids), len(ids) // words.width

    return write_records(ordered.drop("_tie"), folder, frame, ".records")


def read_token_records(index: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record, read from the files."""
    def parse(data: bytes, start: int) -> Iterator[tuple]:
        for payload in unframed(data):
            width, doc_id = struct.unpack_from("<Bq", payload)
            ids = np.frombuffer(payload, dtype=f"<u{width & 127}", offset=9)
            yield None if width & 128 else doc_id, start, len(ids), crc32(ids.astype("<u4").tobytes())
            start += len(ids)

    return read_records(index, parse, "doc_id long, start long, n_tokens long, ids_crc32 long", _READ)


def token_record_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the whole corpus as token records and describe every record as read back from the files."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_text_table(spark, data_dir, "documents")
    return read_token_records(write_token_records(docs, fresh_dir(spark, "token-records"), tokenizer_file))
