"""Byte-pair encoding and decoding that encodes repeated text once.

Texts are cut before every space, a rule that looks only at the text itself, so the same passage gives the same chunks
in every document. Chunks that many documents share are encoded once for all of them; what is left is encoded once per
task. Putting the chunks' tokens together is only right where the tokenizer treats both sides of a cut apart, so each
kind of join is tried out by encoding across it, and chunks around a join that disagrees are merged and encoded anew
until both results agree.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spawnlens.llm.tables import SMALL_SLICE_BYTES, map_text, slices

#: Characters of further chunks that a task remembers before it starts anew.
REMEMBERED = 2_000_000
#: Text that a task counts chunks of at a time, in bytes.
COUNTED = 32 << 20
#: Texts that the tokenizer gets at a time: what it returns takes many times the memory of the ids.
ENCODED = 2_000


class ChunkEncoder:
    """Encodes texts chunk by chunk. Encodings are kept as the bytes of 32-bit ids."""

    def __init__(self, vocabulary: str, shared: dict[str, bytes]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.shared = shared
        self.known: dict[str, bytes] = {}
        self.room = REMEMBERED
        self.joins: dict[tuple[str, str], bool] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = (texts[start : start + ENCODED] for start in range(0, len(texts), ENCODED))
        return [array("i", e.ids).tobytes() for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def after_space(self, chunks: list[str]) -> list[bytes]:
        """The encodings of chunks that follow a space."""
        if self.room < 0:
            self.known, self.room = {}, REMEMBERED
        if new := [chunk for chunk in chunks if chunk not in self.shared and chunk not in self.known]:
            self.known.update(zip(new, self.encode([" " + chunk for chunk in new])))
            self.room -= sum(map(len, new))
        return [self.shared[chunk] if chunk in self.shared else self.known[chunk] for chunk in chunks]

    def agree(self, joins: list[tuple[str, str]]) -> list[bool]:
        """Whether encoding across each join gives the same ids as joining both encodings."""
        ids = self.encode([text for left, right in joins for text in (left, " " + right, f"{left} {right}")])
        return [left + right == both for left, right, both in zip(ids[::3], ids[1::3], ids[2::3])]

    def repaired(self, text: str) -> bytes:
        """Merge chunks across joins that disagree, encode each merged piece, and try the joins that are left again."""
        first, *chunks = text.split(" ")
        pieces = [first]
        for chunk in chunks:
            if self.joins.get((pieces[-1][-1:], chunk[:1]), True) and self.agree([(pieces[-1], chunk)])[0]:
                pieces.append(chunk)
            else:
                pieces[-1] += " " + chunk
        return b"".join(self.encode([pieces[0], *(" " + piece for piece in pieces[1:])]))

    def disagreeing(self, chunks: pa.Array, codes: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Which of the joins after the places `inner` are of a kind that changes the tokens.

        A kind is the characters beside the join. Each kind is tried once, on the first join that has it.
        """
        ends = pc.utf8_slice_codeunits(chunks, -1).dictionary_encode()
        starts = pc.utf8_slice_codeunits(chunks, 0, 1).dictionary_encode()
        n = len(starts.dictionary)
        kinds = ends.indices.to_numpy()[codes[inner]].astype(np.int64) * n + starts.indices.to_numpy()[codes[inner + 1]]
        distinct, examples = np.unique(kinds, return_index=True)
        end_texts, start_texts = ends.dictionary.to_pylist(), starts.dictionary.to_pylist()
        named = [(end_texts[k // n], start_texts[k % n]) for k in distinct.tolist()]
        if new := [(kind, inner[at]) for kind, at in zip(named, examples.tolist()) if kind not in self.joins]:
            tried = self.agree([(chunks[codes[at]].as_py(), chunks[codes[at + 1]].as_py()) for _, at in new])
            self.joins.update(zip([kind for kind, _ in new], tried))
        return np.isin(kinds, distinct[[not self.joins[kind] for kind in named]])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        cut = pc.split_pattern(texts, " ")
        places = cut.values.dictionary_encode()
        chunks, codes, begins = places.dictionary.to_numpy(zero_copy_only=False), places.indices.to_numpy(), cut.offsets.to_numpy()[:-1]
        later = np.ones(len(codes), bool)
        later[begins] = False
        inner = np.flatnonzero(later) - 1
        broken = np.searchsorted(begins, inner[self.disagreeing(places.dictionary, codes, inner)], "right") - 1
        used = np.unique(codes[later])
        found = self.after_space(chunks[used].tolist()) + self.encode(chunks[codes[begins]].tolist())
        row = np.zeros(len(chunks), np.int64)
        row[used] = np.arange(len(used))
        rows = row[codes]
        rows[begins] = len(used) + np.arange(len(begins))
        parts = id_lists(found).take(pa.array(rows))
        ids = pa.ListArray.from_arrays(parts.offsets.take(cut.offsets), parts.values)
        if not len(broken):
            return ids
        again = {i: self.repaired(texts[i].as_py()) for i in np.unique(broken).tolist()}
        return id_lists([again[i] if i in again else np.array(ids[i].values).tobytes() for i in range(len(ids))])


def id_lists(encodings: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, encodings)]) // 4
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(encodings), np.int32))


def spaced(ids: pa.ListArray, words: pa.Array) -> list[bytes]:
    """For each list the words that its ids stand for, joined by one space."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, words.take(ids.values)), " ").cast(pa.binary()).to_pylist()


def shared_chunks(docs: DataFrame, vocabulary: str, most: int = 450_000) -> dict[str, bytes]:
    """The `most` frequent chunks of the corpus with their encodings, each encoded once.

    The bound only decides where a chunk is encoded, never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", COUNTED):
            counted = pc.split_pattern(part.column("text").fill_null(""), " ").values.value_counts()
            chunks, n = counted.field("values"), counted.field("counts")
            often = pc.and_(pc.greater(n, 1), pc.less(pc.utf8_length(chunks), 64))
            yield pa.RecordBatch.from_arrays([chunks.filter(often), n.filter(often)], ["chunk", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(vocabulary, {})
        for batch in batches:
            chunks = batch.column("chunk").to_pylist()
            ids = encoder.encode([" " + chunk for chunk in chunks])
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(ids, pa.binary())], ["chunk", "ids"])

    frequent = (
        docs.select("text").mapInArrow(count, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "chunk").limit(most).select("chunk")
    )
    spread = frequent.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    chunks, ids = (column.to_pylist() for column in spread.mapInArrow(encode, "chunk string, ids binary").toArrow().columns)
    return dict(zip(chunks, ids))


def encode_documents(docs: DataFrame, vocabulary_file: str, with_ids: bool = False) -> DataFrame:
    """One row per row of `docs`: doc_id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, ids.

    The ids are those of the tokenizers library with the vocabulary in `vocabulary_file`, without added special tokens;
    the decoded text is what it makes of all the ids. Digests are lower-case hex SHA-256 of the decimal ids joined by
    one space, and of the decoded text in UTF-8. Null and empty texts have no tokens. Whole texts are encoded, however
    long. Repeated rows and null ids are answered row by row; other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, shared_chunks(docs, vocabulary)))
    held: list[tuple[ChunkEncoder, pa.Array, pa.Array]] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            encoder = ChunkEncoder(*shared.value)
            size = 1 + max(encoder.tokenizer.get_vocab().values())
            held.append((encoder, pa.array(map(str, range(size)), pa.string()), pa.array(map(encoder.tokenizer.id_to_token, range(size)), pa.string())))
        encoder, numbers, tokens = held[0]
        ids = encoder(batch.column("text"))
        if encoder.tokenizer.decoder is None:  # decoding joins the tokens by a space
            decoded = spaced(ids, tokens)
        else:
            decoded = [text.encode() for text in encoder.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False)]
        digests = [pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()) for texts in (spaced(ids, numbers), decoded)]
        columns = [batch.column(0), pc.list_value_length(ids).cast(pa.int64()), *digests]
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        if with_ids:
            columns, names = [*columns, ids], [*names, "ids"]
        return pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_text(docs, ["doc_id"], work, schema + (", ids array<int>" if with_ids else ""), most=SMALL_SLICE_BYTES)
