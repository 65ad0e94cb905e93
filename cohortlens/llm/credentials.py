"""Find credentials, single ones and those that only parts together give away.

Assignments to names like ``password``, access identifiers and long
hexadecimal strings are reported wherever they stand. A temporary or rarer
identifier, a 40-letter string or an endpoint alone proves nothing; it is
reported where its interval, widened by ``REACH`` characters, meets that of
another kind of part in the same scope. A scope runs over single empty lines
and ends at two in a row.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What is reported by itself, in the order in which equal starts are listed.
BASE_KINDS = ["assign", "access", "hex"]
#: Parts that count only beside a part of another kind.
LINKED_KINDS = ["linked_identifier", "linked_secret", "linked_endpoint"]
KINDS = BASE_KINDS + LINKED_KINDS
REACH = 400

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Identifiers that could also be words in capitals.
WEAK_NAMES = ("ASIA", "ABIA", "ACCA", "GOOG")
WEAK_ACCESS = re.compile(rf"(?<![A-Z0-9])(?:{'|'.join(WEAK_NAMES)})[A-Z0-9]{{16,}}")
HEX = re.compile(r"[0-9a-f]{24,}")
SECRET = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ENDPOINT = re.compile(r"\b(?:https?|s3|ftp|jdbc:[a-z]+)://[^\s\"'<>]+|\b[a-z0-9-]+(?:\.[a-z0-9-]+)+\.(?:com|net|org|io)\b")
SCOPE_END = re.compile(r"\n[\x20\t\r]*\n[\x20\t\r]*\n")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    low = text.lower()
    found = []
    if any(name in low for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def overlaps(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    i = bisect_left(spans, (end,))
    return bool(i and spans[i - 1][1] > start)


def linked_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Identifiers, secrets and endpoints whose widened interval meets a part of
    another kind within one scope. What ``taken`` already covers is no news, but
    others may be linked to it."""
    identifiers = [(a, b) for a, b, kind in taken if kind == "access"]
    if any(name in text for name in WEAK_NAMES):
        identifiers = sorted(identifiers + [m.span() for m in WEAK_ACCESS.finditer(text)])
    # Hexadecimal strings are mostly checksums, which say nothing about their surroundings.
    secrets = [m.span() for m in SECRET.finditer(text) if not HEX.fullmatch(m[0])]
    if not identifiers and not secrets:
        return []
    endpoints = [m.span() for m in ENDPOINT.finditer(text)]
    # Addresses often stand beside paths and long names, so a secret known only by
    # an endpoint must lie outside of all endpoints and have both letters and digits.
    mixed = lambda part: any(c.isdigit() for c in part) and any(c.isalpha() for c in part)
    apart = [(a, b) for a, b in secrets if mixed(text[a:b]) and not overlaps(a, b, endpoints)]
    ends = [m.start() for m in SCOPE_END.finditer(text)]
    scope = lambda at: bisect_left(ends, at)

    def meets(start: int, end: int, others: list[tuple[int, int]]) -> bool:
        after = bisect_left(others, (start,))
        return any(a - end <= REACH and start - b <= REACH and scope(a) == scope(start) for a, b in others[max(0, after - 1) : after + 1])

    pairs = [
        ("linked_identifier", identifiers, secrets), ("linked_identifier", identifiers, endpoints), ("linked_secret", secrets, identifiers),
        ("linked_secret", apart, endpoints), ("linked_endpoint", endpoints, identifiers), ("linked_endpoint", endpoints, apart),
    ]
    covered = sorted((a, b) for a, b, _ in taken)
    return list({(a, b, kind) for kind, parts, others in pairs if others for a, b in parts if meets(a, b, others) and not overlaps(a, b, covered)})


def spans_of(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all finds in a whole text, by start and kind."""
    found = base_spans(text)
    found += linked_spans(text, found)
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every find, overlapping ones as one, replaced by a mark."""
    out, at = [], 0
    for start, end, _ in spans:
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], "[removed]"]
        at = end
    return "".join([*out, text[at:]]) if out else text


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_credentials(docs: DataFrame, text: str = "text", redact: bool = False) -> DataFrame:
    """Every row of ``docs`` with ``credential_spans``; ends are exclusive and
    count code points. With ``redact``, finds are taken out of the text too.

    A null text has no finds and stays null. Repeated rows are scanned each, an
    empty table stays empty, and a column named ``credential_spans`` is replaced.
    """
    rest = docs.drop("credential_spans")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = batch.column(at).to_pylist()
            found = [spans_of(t) if t else [] for t in texts]
            columns = [*batch.columns, pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in f] for f in found], kind)]
            if redact:
                columns[at] = pa.array([redacted(t, f) if f else t for t, f in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "credential_spans"])

    return rest.mapInArrow(work, rest.select("*", F.lit(None).cast(SPANS).alias("credential_spans")).schema)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
