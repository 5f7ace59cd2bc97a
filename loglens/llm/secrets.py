"""Secrets in free text, source code and configuration.

Three patterns find credentials by their form. An assignment-aware lexer adds those that only
their target gives away: it reads ``name = literal`` pairs in source and configuration syntax,
follows constants from name to name, joins concatenated literals, and scores each literal by how
sensitive the name is that it ends up in and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
PATTERN_KINDS = ("assign", "access", "hex")

# One side of an assignment: a quoted literal, or a bare word.
_QUOTED = r'"(?:[^"\\\n]|\\.)*+"|\'(?:[^\'\\\n]|\\.)*+\''
_OPERAND = rf"(?:{_QUOTED}|[^\s\"'+;,(){{}}\[\]]++)"
PAIR = re.compile(
    rf"""(?P<quote>["']?)(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)(?P=quote)[\x20\t]*+(?::=|=>|=(?!=)|:)[\x20\t]*+"""
    rf"""(?P<value>{_OPERAND}(?:[\x20\t]*+\+[\x20\t]*+{_OPERAND})*+)"""
)
OPERAND = re.compile(_OPERAND)

# How strongly a target name suggests a secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0, "credential": 0.9, "credentials": 0.9,
    "signingkey": 0.9, "encryptionkey": 0.9, "bearer": 0.8, "auth": 0.6,
}
SENSITIVE = r"(?i)pass|pwd|secret|token|key|credential|bearer|auth"
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|undefined|change_?me|example|your[_-].*|\$\{.*|<.*)$")
MIN_LENGTH = 6
# Joined constants are scored by so many characters at most.
LONGEST = 4096
MIN_SCORE = 1.2

SPANS = "array<struct<kind:string,start:int,end:int,name:string,score:double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float | None = None


def name_weight(name: str) -> float:
    """Weight of the most sensitive term that the name's words spell, alone or joined."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    terms = [p.lower() for p in parts]
    terms += [a + b for a, b in zip(terms, terms[1:])]
    return max((NAME_WEIGHTS.get(t, 0.0) for t in terms), default=0.0)


def randomness(value: str) -> float:
    """Bits of entropy per character over the 4 bits of a random hexadecimal digit, at most 1."""
    n = len(value)
    return min(1.0, -sum(c / n * math.log2(c / n) for c in Counter(value).values()) / 4)


class Assigned(NamedTuple):
    """The right side of an assignment: its text, the literals written there and the constants it refers to."""

    text: str
    places: list[tuple[int, int]]
    constants: list[Assigned]


def assigned_literals(text: str) -> Iterator[Span]:
    """Literals whose target names are sensitive, constants followed from name to name.

    A literal that reaches several such names counts for the one with the best score, the first of
    equals. Each assignment is followed once, so constants that are joined again and again cost no more.
    """
    constants: dict[str, Assigned] = {}
    sensitive: list[tuple[float, str, Assigned]] = []
    for pair in PAIR.finditer(text):
        value = Assigned("", [], [])
        for part in OPERAND.finditer(text, *pair.span("value")):
            word, start, end = part.group(), *part.span()
            if word[0] in "\"'":
                word, start, end = word[1:-1], start + 1, end - 1
            elif word in constants:
                value.constants.append(constants[word])
                value = value._replace(text=(value.text + constants[word].text)[:LONGEST])
                continue
            value.places.append((start, end))
            value = value._replace(text=(value.text + word)[:LONGEST])
        name = pair.group("name")
        constants[name] = value
        weight = name_weight(name)
        if weight and len(value.text) >= MIN_LENGTH and " " not in value.text and not PLACEHOLDER.match(value.text):
            score = weight + randomness(value.text)
            if score >= MIN_SCORE:
                sensitive.append((score, name, value))
    followed = set()
    for score, name, value in sorted(sensitive, key=lambda found: -found[0]):
        waiting = [value]
        while waiting:
            value = waiting.pop()
            if id(value) not in followed:
                followed.add(id(value))
                waiting += value.constants
                yield from (Span("named", start, end, name, round(score, 6)) for start, end in value.places if end > start)


def secret_spans(text: str, named: bool = True) -> list[Span]:
    """All spans of one text by start, then kind; positions count code points, the end exclusive."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(1)) >= MIN_LENGTH]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    if named:
        found += assigned_literals(text)
    order = (*PATTERN_KINDS, "named")
    return sorted(found, key=lambda s: (s.start, order.index(s.kind), s.end))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())])
    for batch in batches:
        texts = batch.column("text")
        # Only texts that hold a trace of some pattern are worth lexing; the others have no span.
        named = pc.match_substring_regex(texts, SENSITIVE)
        trace = pc.or_(named, pc.match_substring_regex(texts, "AKIA|[0-9a-f]{24}"))
        spans = [
            [s._asdict() for s in secret_spans(text.as_py(), bool(n.as_py()))] if t.as_py() else []
            for text, t, n in zip(texts, trace, named)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(kind))], ["id", "spans"])


def find_secrets(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(id, spans)`` per text with every secret found in the whole of it.

    A null or empty text has an empty list. Repeated rows each give their row; other columns of
    ``texts`` are not read. An empty table gives an empty table.
    """
    narrow = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {narrow.schema['id'].dataType.simpleString()}, spans {SPANS}"
    return narrow.mapInArrow(_scan, schema)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of matches of each pattern, a digest of their places, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select(
        F.col("id").alias("doc_id"),
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(by_pattern, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )
