"""Token ids in ORC files, in the order of the documents' ids.

ORC keeps ids as run-length encoded integers in stripes that tasks read apart from each other. Each stripe has an index with
the smallest and largest doc_id of every stretch of rows and a Bloom filter of them, so a search for some documents reads
only stretches that may hold them. Every row knows how many ids its file has before it, so that a document's place in the
whole sequence follows from the sizes of the files.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spawnlens.llm.tables import slices

#: How byte-level vocabularies part a text before they merge bytes.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that a word follows always begins a new part, so that words can be encoded apart.
WORD_BREAK = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?:\s|$)")
#: Words that a task remembers before it starts anew, and the characters of the longest.
REMEMBERED = 400_000
LONGEST = 64
ROWS_PER_INDEX_ENTRY = 1_000


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def word_encoder(vocabulary: str, tokenizer: Tokenizer) -> Callable[[str], list[int]] | None:
    """A fast encoder of single words for a plain byte-level vocabulary whose ids follow the order of its merges, else None."""
    parts = json.loads(vocabulary)
    model, split = parts["model"], parts.get("pre_tokenizer") or {}
    plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex") and not split["add_prefix_space"]
    added = [t for t in parts["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])]
    if not plain or parts.get("normalizer") or model.get("dropout") or model.get("ignore_merges") or added:
        return None
    special = [t["content"] for t in parts["added_tokens"]]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ranks = [model["vocab"][token] for token in merged]
    letters = byte_letters()
    if ranks != sorted(ranks) or any(model["vocab"].get(letter, len(ranks)) >= ranks[0] for letter in letters):
        return None
    tokens = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("words", pat_str=PRETOKENS, mergeable_ranks=tokens, special_tokens={})

    def encode(word: str) -> list[int]:
        if len(word) > LONGEST or any(token in word for token in special):
            return tokenizer.encode(word, add_special_tokens=False).ids
        return fast.encode_ordinary(word)

    return encode


class Encoder(dict):
    """Encodes texts as the tokenizers library does. Holds the ids, as bytes, of words that it has met after a space."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word = word_encoder(vocabulary, self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.word(" " + word)).tobytes()
        if len(word) < LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.word:
            return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *words = WORD_BREAK.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        return array("i", self.word(first)).tobytes() + b"".join(map(self.__getitem__, words))


def write_tokens(docs: DataFrame, vocabulary_file: str, folder: str, end_id: int) -> None:
    """Write the token ids of every row of `docs` (doc_id, text), with `end_id` after each document, to ORC files in `folder`.

    The ids are those of the tokenizers library with the vocabulary in `vocabulary_file`, without added special tokens. Rows
    lie in ascending order of doc_id, over all files; rows without one come first, and rows that share one lie in an order
    that their texts decide. Null and empty texts have the end id only. Other columns are ignored. The folder must be new.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("i", [end_id]).tobytes()
    held: list[Encoder] = []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held[0] if held else held.append(Encoder(shared.value)) or held[0]
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids = [encoder.encode(text) + end for text in batch.column("text").to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))
            columns = [batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "before", "n_tokens", "ids"])
            before += int(bounds[-1])

    text = F.coalesce("text", F.lit(""))
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select("doc_id", text.alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"doc_id {kind}, part int, before long, n_tokens long, ids array<int>")
    encoded.write.options(**{
        "orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": str(ROWS_PER_INDEX_ENTRY)}).orc(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in `folder`: doc_id, start, n_tokens, ids. `start` counts the ids of all documents before it.

    A condition on doc_id reaches the files, where it rules out whole files, stripes and stretches of rows.
    """
    stored = spark.read.orc(folder)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per file
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))
    placed = stored.join(F.broadcast(offsets), "part")
    return placed.select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """One row per row of `tokens`: doc_id, start, n_tokens, ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, bounds = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            found = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(found, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(sums, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
