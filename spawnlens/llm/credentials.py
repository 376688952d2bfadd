"""Secret scanning with linked parts of one credential.

Strong patterns are reported wherever they match. Weaker signs (an endpoint, a user name, a long random token) are
common in clean text, so they are reported only where parts that complete each other lie in one block of text or close
together: an access identifier or an endpoint with a token that could be its secret.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from spawnlens.llm.tables import map_text

Span = tuple[int, int]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # the same spans as all runs, those under 16 dropped
KINDS = ("assign", "access", "hex", "identity", "endpoint", "companion")

IDENTITY = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[^\s"',;]{3,}""", re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+")
#: A token that may be a secret: long, in one piece, with upper case, lower case and digits.
COMPANION = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}")
#: Blank lines part blocks, such as paragraphs or the sections of a configuration file.
BLANK_LINE = re.compile(r"\n[^\S\n]*\n")


def strong_spans(text: str) -> dict[str, list[Span]]:
    return {
        "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 12],
        "access": [m.span() for m in ACCESS.finditer(text) if m.end() - m.start() >= 18],
        "hex": [m.span() for m in HEX.finditer(text)],
    }


def scopes(text: str, reach: int) -> Callable[[Span], Span]:
    """For a span the range in which its complements may lie: its whole block, and `reach` code points around it."""
    breaks = [m.span() for m in BLANK_LINE.finditer(text)]
    starts, ends = [s for s, _ in breaks] + [len(text)], [0] + [e for _, e in breaks]

    def scope(span: Span) -> Span:
        block = bisect_left(starts, span[0], 0, len(breaks))
        return min(ends[block], span[0] - reach), max(starts[block], span[1] + reach)

    return scope


def interval_join(left: list[Span], right: list[Span], scope: Callable[[Span], Span]) -> tuple[set[Span], set[Span]]:
    """Spans of either side that have one of the other in their scope, in time that follows the number of spans.

    Both lists are in order and free of overlaps within themselves.
    """
    def near(span: Span, starts: list[int], ends: list[int]) -> bool:
        first, last = scope(span)
        return bisect_left(ends, first) < bisect_right(starts, last)

    ends = {id(side): ([s for s, _ in side], [e for _, e in side]) for side in (left, right)}
    return {s for s in left if near(s, *ends[id(right)])}, {s for s in right if near(s, *ends[id(left)])}


def linked_spans(text: str, strong: dict[str, list[Span]], reach: int) -> dict[str, list[Span]]:
    """Weak parts that complete another part of a credential in the same block or close by."""
    taken = sorted(span for spans in strong.values() for span in spans)
    starts, furthest = [s for s, _ in taken], [0, *accumulate((e for _, e in taken), max)]

    def free(span: Span) -> bool:
        return furthest[bisect_left(starts, span[1])] <= span[0]

    endpoints = [m.span() for m in ENDPOINT.finditer(text)] if "://" in text else []
    identities = [span for m in IDENTITY.finditer(text) if free(span := m.span())]
    if not (endpoints or identities or strong["access"]):
        return {}
    begun, ended = [s for s, _ in endpoints], [0, *(e for _, e in endpoints)]
    inside = lambda span: span[0] < ended[bisect_right(begun, span[0])]
    companions = [span for m in COMPANION.finditer(text) if free(span := m.span()) and not inside(span)]
    scope = scopes(text, reach)
    found: dict[str, set[Span]] = {"identity": set(), "endpoint": set(), "companion": set()}
    for kind, own in (("identity", identities), ("endpoint", endpoints), ("access", strong["access"])):
        for secrets, weak in ((companions, True), (strong["assign"], False), (strong["hex"], False)):
            parts, complements = interval_join(own, secrets, scope)
            if kind != "access":
                found[kind] |= parts
            if weak and kind != "endpoint":  # an endpoint alone doesn't make a token a secret
                found["companion"] |= complements
    return {kind: sorted(spans) for kind, spans in found.items()}


def written(spans: dict[str, list[Span]]) -> str:
    """kind:start:end, by start, then by kind."""
    rows = sorted((start, KINDS.index(kind), end) for kind, own in spans.items() for start, end in own)
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in rows)


def find_secrets(docs: DataFrame, reach: int = 160) -> DataFrame:
    """One row per row of `docs`: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_linked.

    Spans are in code points, the end excluded, over the whole text. `base_sha256` is the SHA-256 of the strong spans
    alone; `spans` also has the linked ones, found in the same block as a part that completes them, or within `reach`
    code points of it. Null and empty texts have no spans. Repeated rows and null ids are answered row by row; other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text").to_pylist():
            strong = strong_spans(text)
            linked = linked_spans(text, strong, reach)
            rows.append((*(len(strong[k]) for k in KINDS[:3]), hashlib.sha256(written(strong).encode()).hexdigest(),
                         written(strong | linked), sum(map(len, linked.values()))))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_linked"])

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
              "base_sha256 string, spans string, n_linked long")
    return map_text(docs, ["doc_id"], work, schema)
