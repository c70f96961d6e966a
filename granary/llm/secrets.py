"""Find secrets in texts, linking the parts of credentials that are spread over a passage.

Some strings are secrets on their face.  Others, such as a long random word, a user name or
an address, mean nothing alone: they are reported only where the parts that
make a usable credential stand close together.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import batches
from granary.sources.tables import read_table

_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Candidates for keys.  A match can only begin where a run of such characters does, so each character is read once.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+=*+(?![A-Za-z0-9+/_=-])")
_USER = re.compile(r"""(?ai:\b(?:user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""")
_ENDPOINT = re.compile(r"""(?ai:[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+)""")

#: Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "user", "endpoint")
#: Characters to either side of a part within which its counterparts are looked for.
SCOPE = 200
SPANS = "array<struct<kind:string,start:long,end:long>>"

#: A stretch of so many random characters changes its sort of character 19 times on average, one of words about 6 times.
STRETCH, CHANGES = 32, 11
_SORTS = str.maketrans({chr(c): "0" if c < 58 else "A" if c < 91 else "a" for c in (*range(48, 58), *range(65, 91), *range(97, 123))})

Span = tuple[int, int]


class _Intervals:
    """Spans by start, to ask whether any of them meets an interval."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [a for a, _ in spans]
        self.ends = list(accumulate((b for _, b in spans), max))

    def meet(self, start: int, end: int) -> bool:
        """Whether a span begins before ``end`` and the furthest of those ends after ``start``."""
        k = bisect_right(self.starts, end)
        return k > 0 and self.ends[k - 1] >= start


def _random(run: str) -> bool:
    """Whether a run has all sorts of characters, and a stretch in which they alternate as in a key."""
    sorts = run.translate(_SORTS)
    if not {"0", "A", "a"}.issubset(sorts):
        return False
    changes = list(accumulate((a != b and a.isalnum() and b.isalnum() for a, b in zip(sorts, sorts[1:])), initial=0))
    return any(b - a >= CHANGES for a, b in zip(changes, changes[STRETCH - 1:]))


def scan(text: str, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of one text, by start and kind; positions count characters.

    Three kinds stand alone: ``assign`` (a named value of six characters or more), ``access`` (an access
    identifier) and ``hex`` (24 hexadecimal digits or more).  Linked kinds need
    counterparts within ``scope`` characters: a random-looking ``key`` an
    identifier; a ``user`` name or an ``endpoint`` an identifier of the other
    sort and a secret.  Scopes end at empty lines.
    """
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    named = "=" in text or ":" in text
    if named:
        found["assign"] = [m.span() for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found["access"] = [m.span() for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found["hex"] = [m.span() for m in _HEX.finditer(text)]
    users = [m.span() for m in _USER.finditer(text)] if named else []
    if found["access"] or users:
        _link(text, found, users, scope)
    return sorted(((kind, *span) for kind, spans in found.items() for span in spans),
                  key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _link(text: str, found: dict[str, list[Span]], users: list[Span], scope: int) -> None:
    """Add the weak candidates whose complementary parts co-occur."""
    breaks = [m.start() for m in re.finditer(r"\n[ \t]*\n", text)]

    def around(span: Span) -> Span:
        k = bisect_right(breaks, span[0])
        low = breaks[k - 1] + 1 if k else 0
        high = breaks[k] if k < len(breaks) else len(text)
        return max(low, span[0] - scope), min(high, span[1] + scope)

    identifiers = _Intervals(found["access"] + users)
    plain = _Intervals(found["assign"] + found["hex"])
    found["key"] = [m.span() for m in _RUN.finditer(text)
                    if identifiers.meet(*around(m.span())) and not plain.meet(m.start() + 1, m.end() - 1) and _random(m.group())]
    secrets = _Intervals(found["assign"] + found["hex"] + found["key"])
    found["user"] = [u for u in users if secrets.meet(*around(u))]
    if "://" in text:
        known = _Intervals(found["access"] + found["user"])
        found["endpoint"] = [m.span() for m in _ENDPOINT.finditer(text)
                             if known.meet(*around(m.span())) and secrets.meet(*around(m.span()))]


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE, keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, the array of spans that :func:`scan` finds in each whole text.

    A null or empty text has none; every row is scanned, repeated ones too.
    An existing column ``secrets`` is replaced.
    """
    def run(rows: pa.RecordBatch) -> list:
        return [[[dict(zip(("kind", "start", "end"), span)) for span in scan(t, scope)]
                 for t in batches.texts(rows, text)]]

    return batches.append(docs, text, f"secrets {SPANS}", run, keep)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every run of overlapping spans replaced by the first one's kind in brackets."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """The documents with every secret replaced by its kind in brackets; a null text stays null.

    A column ``n_chars`` is brought in line with the new text.  All rows and other columns stay.
    """
    # The new text gets a name of its own inside a struct, which no column can clash with.
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))

    def cleaned(rows: pa.RecordBatch) -> list:
        return [[t and redact(t, scan(t, scope)) for t in rows.column("text").to_pylist()]]

    done = batches.append(packed, "text", "cleaned string", cleaned, keep=["row"])
    new = {text: F.col("cleaned")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("cleaned").cast(docs.schema["n_chars"].dataType), F.col("row.n_chars"))
    return done.select([new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, counted by kind and listed."""
    found = find_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
