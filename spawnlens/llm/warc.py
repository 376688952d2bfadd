"""Web archives: writing WARC records with revisits for repeated payloads, and reading archives back in splits.

A reader that starts in the middle of an archive can't tell a record's first line from the same text inside a page. So
every task only emits candidates, each with the offset where the next record must start, and following these offsets
from the start of the file tells the records from the rest.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spawnlens.llm.tables import slices
from spawnlens.session import checkpoint_dir

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
PAGE_URN = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Columns that tell where a piece was read, and those that tell what is in it.
PLACE = ["file", "split", "place"]
RECORD = {"record_type": pa.string(), "page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
RECORD_SCHEMA = "record_type string, page_id long, refers_to long, payload_bytes long, payload_digest string"
PARSED = {"bytes": pa.int64(), "head_bytes": pa.int64(), "length": pa.int64(), "complete": pa.bool_(), **RECORD}
NOTHING = (None,) * len(RECORD)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text in upper-case base32: every five hex digits are four characters of five bits."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write one record per row of `pages` (page_id, url, html) into WARC files in `folder`.

    Of pages with equal payloads of at least `least_bytes` bytes the one with the smallest page_id becomes a response
    and the others revisit it; smaller ones are all responses. A null html is an empty payload. A record without
    page_id has no number in its record id. Line breaks in a url are percent-encoded; other columns are ignored.
    Each task writes its own file, so files stay small enough to be read whole; with `compression` "none" they can be split.
    """
    html = F.coalesce("html", F.lit(""))
    content = F.when(F.octet_length(html) >= least_bytes, F.sha2(html, 256)).otherwise(F.concat_ws(":", "page_id", F.lit("own")))
    rows = pages.select("page_id", "url", html.alias("html"), content.alias("content"))
    originals = rows.groupBy("content").agg(F.min("page_id").alias("original"))
    joined = rows.join(originals, "content")
    revisit = F.col("page_id") != F.col("original")
    revisit = F.coalesce(revisit, F.col("original").isNotNull())

    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    urn = lambda column: F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length("html").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("original")), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("WARC-Payload-Digest", F.lit("sha1:"), base32_sha1(F.col("html"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    joined.select(record.alias("value")).write.option("lineSep", END).text(folder, compression=compression)


def header_fields(head: bytes) -> dict[bytes, bytes]:
    """The header lines of a record or an HTTP message by lower-case name; of repeated ones the first."""
    fields: dict[bytes, bytes] = {}
    for line in head.split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if colon:
            fields.setdefault(name.strip().lower(), value.strip())
    return fields


def whole_number(text: bytes | None) -> int | None:
    return int(text) if text and text.isdigit() and len(text) < 19 else None


def described(fields: dict[bytes, bytes], block: bytes) -> tuple[str | None, int | None, int | None, int | None, str | None]:
    """What a record says: its type, page, the page it refers to, and the size and digest of the full payload."""
    page = lambda name: whole_number(fields.get(name, b"").removeprefix(b"<" + PAGE_URN.encode()).removesuffix(b">"))
    http, _, payload = block.partition(END.encode())
    kind, digest, size = fields.get(b"warc-type", b"").decode(errors="replace"), fields.get(b"warc-payload-digest", b""), len(payload)
    if kind == "revisit":
        digest, size = digest.rpartition(b":")[2].decode(errors="replace"), whole_number(header_fields(http).get(b"content-length"))
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return kind or None, page(b"warc-record-id"), page(b"warc-refers-to"), size, digest or None


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every place that looks like a record's first line, in as many splits as the reader likes."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), "value")


def candidates(cut: DataFrame) -> DataFrame:
    """One row per piece: its place, its size, and what it says if it is a record.

    `complete` tells that the record ends where the next piece begins.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "value"):
            rows = []
            for value in batch.column("value").cast(pa.binary()).to_pylist():
                head, _, body = value.partition(END.encode())
                fields = header_fields(head)
                length = whole_number(fields.get(b"content-length"))
                complete = length is not None and len(body) == length + len(END)
                rows.append((len(value), len(head) + len(END), length, complete, *(described(fields, body[: -len(END)]) if complete else NOTHING)))
            columns = zip(*rows) if rows else [()] * len(PARSED)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in PLACE), *(pa.array(c, kind) for c, kind in zip(columns, PARSED.values()))], [*PLACE, *PARSED])

    return cut.mapInArrow(parse, "file string, split long, place long, bytes long, head_bytes long, length long, complete boolean, " + RECORD_SCHEMA)


def located(found: DataFrame) -> DataFrame:
    """Add each piece's offset in its file. Sums run within splits, then over splits."""
    step = F.col("bytes") + len(MAGIC)
    within = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    splits = found.groupBy("file", "split").agg(F.sum(step).alias("size"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    placed = found.withColumn("within", F.coalesce(F.sum(step).over(within), F.lit(0))).join(starts, ["file", "split"])
    offset = F.col("start") + F.col("within") - len(MAGIC)  # what stands before the first cut of a file begins at -len(MAGIC)
    return placed.withColumn("offset", offset).where("offset >= 0").drop("start", "within")


def reachable(found: DataFrame) -> DataFrame:
    """The candidates that following `next` from the start of their file leads to.

    Candidates that follow each other directly form runs within a split, all left by the same exit. Pointer jumping over
    the runs doubles the distance it covers each round, so the rounds grow with the logarithm of a file's runs.
    """
    order = Window.partitionBy("file", "split").orderBy("offset")
    follows = F.lag("next").over(order).eqNullSafe(F.col("offset"))
    runs = found.withColumn("head", F.when(~follows, F.col("offset"))).withColumn(
        "run", F.last("head", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("head")
    exits = runs.groupBy("file", "run").agg(F.max(F.struct("offset", "next")).getField("next").alias("exit"))
    landing = runs.select("file", F.col("offset").alias("exit"), F.col("run").alias("to"))
    links = exits.join(landing, ["file", "exit"]).select("file", "run", "to", "exit").checkpoint()
    reached = runs.where("offset = 0").select("file", "run").checkpoint()
    jumps, size, last = links.select("file", "run", "to"), reached.count(), -1
    while size != last:
        landed = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = reached.union(landed).distinct().checkpoint()
        second = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("further"))
        jumps = jumps.join(second, ["file", "to"]).select("file", "run", F.col("further").alias("to")).checkpoint()
        size, last = reached.count(), size
    entries = links.join(reached, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("exit").alias("entry"))
    entries = entries.union(runs.where("offset = 0").select("file", "run", F.lit(0).alias("entry")))
    return runs.join(entries, ["file", "run"]).where("offset >= entry").drop("run", "entry")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in `folder`: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are those of the full payload: computed for responses, as recorded for revisits. Text inside a
    payload that looks like a record isn't one. Nothing behind a damaged record of a file is read. An empty folder of
    archives gives no rows.
    """
    work = f"{checkpoint_dir(spark)}/archive-index-{uuid4().hex}"
    candidates(pieces(spark, folder)).write.parquet(work)
    successor = F.col("offset") + len(MAGIC) + F.col("head_bytes") + F.col("length") + len(END)
    records = reachable(located(spark.read.parquet(work)).withColumn("next", successor)).checkpoint()
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    whole = records.where("complete").select(*columns)
    broken = records.where("NOT complete AND next IS NOT NULL").select("file", F.col("offset").alias("record"), F.col("next").alias("until"))
    return whole if broken.isEmpty() else whole.unionByName(rejoined(spark, folder, broken).select(*columns))


def rejoined(spark: SparkSession, folder: str, broken: DataFrame) -> DataFrame:
    """Records whose payload holds text that the reader cuts at, put together from their pieces.

    Their files are cut anew, maybe in other splits than before. So the pieces are stored, and found by the offsets that
    follow from these stored pieces alone.
    """
    work = f"{checkpoint_dir(spark)}/archive-pieces-{uuid4().hex}"
    pieces(spark, folder).join(broken.select("file").distinct(), "file", "left_semi").write.parquet(work)
    cut = spark.read.parquet(work)
    parts = located(cut.select(*PLACE, F.octet_length("value").cast("long").alias("bytes"))).join(broken, "file").where("offset >= record AND offset < until")
    texts = cut.join(parts, PLACE).groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("value").cast(pa.binary()).to_pylist():
                head, _, body = value.partition(END.encode())
                rows.append(described(header_fields(head), body[: -len(END)]))
            columns = zip(*rows) if rows else [()] * len(NOTHING)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, RECORD.values())], [*RECORD])

    return texts.select(F.array_join("parts.value", MAGIC).alias("value")).mapInArrow(parse, RECORD_SCHEMA)
