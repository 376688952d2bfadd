"""Language identification by compression.

Each language gets a dictionary of raw example text. A text is compressed once per language with that language's
dictionary; the language whose dictionary makes it smallest wins. Where the two best lie close together the
prediction is marked as not accepted.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spawnlens.llm.tables import map_text

UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")  # also finds fractions and superscripts, which aren't letters
NO_LETTERS = re.compile(r"[\W\d_]+")
#: A dictionary only helps the text that follows it closely, so long texts are compressed in pieces of this size.
PIECE_BYTES = 8192
LEVEL = 4


def words_only(text: str) -> bytes:
    """Lower-cased words: punctuation, digits and capitals say little about the language."""
    return NO_LETTERS.sub(" ", text.lower()).strip().encode()


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER.finditer(text))


def fit_dictionaries(
    labelled: DataFrame, documents_per_language: int = 256, dictionary_bytes: int = 96_000
) -> dict[str, bytes]:
    """Raw-content dictionaries by language, from a bounded sample of labelled documents.

    `labelled` has doc_id, text and lang. Each language gives at most `documents_per_language` documents, chosen by
    a hash of their id, and each of them an equal share of at most `dictionary_bytes` of lower-cased words. Rows
    without an id, a language or letters teach nothing. An empty table gives no dictionaries.
    """
    usable = labelled.select("doc_id", "text", "lang").where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("lang", "doc_id").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= documents_per_language).select("lang", "doc_id").distinct()
        .withColumn("documents", F.count("*").over(Window.partitionBy("lang")))
    )

    def shares(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = zip(batch.column("text").to_pylist(), batch.column("documents").to_pylist())
        cut = [words_only(text)[: max(64, dictionary_bytes // documents)] for text, documents in texts]
        return pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("doc_id"), pa.array(cut, pa.binary())], ["lang", "doc_id", "words"])

    rows = usable.join(F.broadcast(chosen), ["lang", "doc_id"])
    schema = f"lang string, doc_id {labelled.schema['doc_id'].dataType.simpleString()}, words binary"
    found: dict[str, list[bytes]] = {}
    for row in sorted(map_text(rows, ["lang", "doc_id", "documents"], shares, schema).distinct().collect()):
        found.setdefault(row.lang, []).append(bytes(row.words))
    result = {lang: b"\n".join(texts)[:dictionary_bytes] for lang, texts in found.items()}
    return {lang: data for lang, data in result.items() if len(data) >= 8}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02) -> DataFrame:
    """One row per row of `docs`: doc_id, lang_pred, score, margin, accepted.

    `margin` is the share by which the best language's size lies under the second's; under `min_margin` the
    prediction is kept but `accepted` is false. Null texts and texts without a letter give `und` with score 0, as
    does a call without dictionaries. Equal sizes go to the language that comes first in the alphabet. Repeated rows
    and null ids are answered row by row; other columns are ignored.
    """
    langs = sorted(dictionaries)
    packed = [dictionaries[lang] for lang in langs]
    held: list[zstandard.ZstdCompressor] = []

    def compressors() -> list[zstandard.ZstdCompressor]:
        if not held:
            for data in packed:
                known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=LEVEL)
                held.append(zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False))
        return held

    def judge(text: str) -> tuple[str, float, float, bool]:
        if not langs or not has_letter(text):
            return UNDETERMINED, 0.0, 0.0, False
        data = words_only(text)
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(c.compress(piece)) for piece in pieces) for c in compressors()]
        best = min(range(len(sizes)), key=lambda i: (sizes[i], i))
        second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
        margin = (second - sizes[best]) / second
        score = 1 / sum(math.exp(-min(50.0, 40 * (s - sizes[best]) / second)) for s in sizes)
        return langs[best], score, margin, margin >= min_margin

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        judged = [judge(text) for text in batch.column("text").to_pylist()]
        columns = list(zip(*judged)) or [(), (), (), ()]
        kinds = [pa.string(), pa.float64(), pa.float64(), pa.bool_()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["doc_id", "lang_pred", "score", "margin", "accepted"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, margin double, accepted boolean"
    return map_text(docs, ["doc_id"], work, schema)
