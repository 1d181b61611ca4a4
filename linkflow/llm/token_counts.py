"""Token counts of whole texts, remembered between runs so that each distinct text is encoded once.

The cache is a table of (digest, n_tokens) for each tokenizer version, where the version is a digest of the
tokenizer's file, its library and the library's version. A run

1. gives every document the digest of its normalised text, which may be anything the tokenizer does not see,
2. finds the distinct digests that the cache lacks,
3. encodes one text for each of these and appends their counts to the cache,
4. joins the documents with the cache.

Only texts to encode are shuffled, one copy from each task. Where the cache knows most texts, the few
missing digests go to the tasks instead, so that known texts never leave theirs.

Every run appends a folder of its own and only finished ones are read: runs may share a cache at the same
time, and what a failed one left behind is ignored. Defined results: null and empty texts have no tokens;
repeated rows are counted each; an empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.exact_copies import normalised
from linkflow.llm.tables import read_text_table
from linkflow.llm.token_records import WordIds
from linkflow.runtime import checkpoint, fresh_dir, is_committed, list_dirs, new_attempt_dir, write_table

LIMIT = 2_048
#: At most so many missing digests, and at most this share of all, are sent to every task.
FEW_MISSING, SMALL_SHARE = 1_000_000, 0.1
_COUNTS = "digest binary, n_tokens long"
#: Splits words at white space and between letters, digits and other characters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def drops_space(tokenizer_file: str) -> bool:
    """Whether a tokenizer ignores letter case and how wide white space is, so that words can be encoded one by one."""
    if not tokenizer_file.endswith(".json"):
        return False
    with open(tokenizer_file, encoding="utf-8") as source:
        settings = json.load(source)
    steps = [s.get("type") for s in (settings.get("normalizer") or {}).get("normalizers", [])]
    splits = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    return steps == ["NFC", "Replace", "Lowercase"] and splits[0].get("pattern") == {"Regex": _WORD_PATTERN} \
        and splits[0].get("behavior") == "Removed" and splits[0].get("invert") is True


@lru_cache(maxsize=2)
def token_counter(tokenizer_file: str) -> Callable[[str], int]:
    """A function that counts a text's tokens, loaded once per Python process."""
    if tokenizer_file.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=tokenizer_file)
        return lambda text: len(model.encode(text, num_threads=1))
    if drops_space(tokenizer_file):
        words = WordIds(tokenizer_file)
        return lambda text: len(words.encode(text)) // words.width
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def tokenizer_version(tokenizer_file: str) -> str:
    """A digest of all that decides how the tokenizer cuts a text."""
    import sentencepiece
    import tokenizers

    library = sentencepiece if tokenizer_file.endswith(".model") else tokenizers
    digest = hashlib.sha256(f"{library.__name__} {library.__version__} ".encode())
    with open(tokenizer_file, "rb") as source:
        digest.update(source.read())
    return digest.hexdigest()


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(digest, n_tokens) of everything that finished runs have counted; a row per digest."""
    runs = [f"{cache}/{version}/{name}" for name in list_dirs(spark, f"{cache}/{version}")]
    runs = [run for run in runs if is_committed(spark, run)]
    found = spark.read.schema(_COUNTS).parquet(*runs) if runs else spark.createDataFrame([], _COUNTS)
    return found.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _encoded(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer_file)
        for batch in batches:
            sizes = pa.array([count(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, _COUNTS)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs``; adds what was not counted before to ``cache``."""
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_file)
    text: Column = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = normalised(text) if drops_space(tokenizer_file) else text
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    texts = docs.select(content.alias("text")).select(digest, "text")
    rows = checkpoint(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content.alias("text"))
                      .select("doc_id", "n_bytes", digest))
    wanted = checkpoint(rows.select("digest").distinct())
    missing = checkpoint(wanted.join(cached_counts(spark, cache, version), "digest", "left_anti"))
    n_missing = missing.count()
    if n_missing <= min(FEW_MISSING, SMALL_SHARE * wanted.count()):
        texts = texts.join(F.broadcast(missing), "digest", "left_semi")
    once = texts.groupBy("digest").agg(F.first("text").alias("text")).join(missing, "digest", "left_semi")
    if n_missing:
        write_table(_encoded(once, tokenizer_file), new_attempt_dir(f"{cache}/{version}", "run"))
    counts = checkpoint(cached_counts(spark, cache, version).join(wanted, "digest", "left_semi"))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def token_count_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                       cache: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    Name a shared folder as ``cache`` to keep the counts for later runs; without one the run starts with
    an empty cache and encodes every distinct text."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_text_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_file, cache or fresh_dir(spark, "token-counts")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
