"""Secret scanning with links between the parts of a credential.

Three kinds of span count on their own: assignments to password-like names,
access identifiers and long hexadecimal strings. Other parts are weak: a random
looking string or an endpoint is everywhere in ordinary text. They are reported
only when parts that complete a credential lie close together in one scope: an
access identifier with a secret string, or a secret string with an endpoint and
an identifier. Parts are linked by an interval join over their positions, which
sorts them and looks up neighbours instead of forming pairs.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dockpulse.llm.batches import annotate

#: Names that hold secrets, in either case of the ASCII letters, then the value given to them.
ASSIGN = re.compile(
    r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Weak parts: a long run of base64 characters, also right after the ``=`` of a setting, and an address of a service.
KEY_TEXT = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=])")
ENDPOINT = re.compile(r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+")

#: Shortest value of an assignment.
MIN_VALUE = 6
#: Parts of one credential lie at most so many characters apart, in the same scope.
LINK_CHARS = 300
#: A scope ends at an empty line.
SCOPE_END = re.compile(r"\n[ \t\r]*\n")

BASE_KINDS = ("assign", "access", "hex")
ORDER = {kind: i for i, kind in enumerate((*BASE_KINDS, "key", "endpoint"))}

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
]))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that count on their own, as (kind, start, end) in code points, end exclusive."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


def _looks_random(value: str) -> bool:
    """Upper case, lower case and digits mixed, as in encoded bytes and unlike words and paths."""
    return any(map(str.isupper, value)) and any(map(str.islower, value)) and sum(map(str.isdigit, value)) >= 2


def near(starts: np.ndarray, ends: np.ndarray, scopes: np.ndarray, others: list[tuple[int, int]], ends_of_scopes: np.ndarray) -> np.ndarray:
    """For each interval, whether one of ``others`` lies within ``LINK_CHARS`` of it in its scope.

    ``others`` don't overlap each other, so the nearest on either side are found by binary search.
    """
    hit = np.zeros(len(starts), dtype=bool)
    if not others:
        return hit
    at = np.array(sorted(others), dtype=np.int64)
    scope = np.searchsorted(ends_of_scopes, at[:, 0], "right")
    after = np.searchsorted(at[:, 0], starts)
    for side in (after - 1, after):
        ok = (side >= 0) & (side < len(at))
        k = np.clip(side, 0, len(at) - 1)
        gap = np.maximum(at[k, 0] - ends, starts - at[k, 1])
        hit |= ok & (gap <= LINK_CHARS) & (scope[k] == scopes)
    return hit


def linked_spans(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Weak parts that complete a credential together with other parts near them."""
    access = [(a, b) for kind, a, b in base if kind == "access"]
    endpoints = [(m.start(), m.end()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    if not access and not (endpoints and base):
        return []
    values = [(a, b) for kind, a, b in base if kind != "access"]
    keys = [(m.start(), m.end()) for m in KEY_TEXT.finditer(text) if _looks_random(m[0])]
    # What is part of an endpoint, an access identifier or a reported value isn't a part of its own.
    taken = np.array(sorted(endpoints + access + values), dtype=np.int64).reshape(-1, 2)
    reach = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]

    def free(span: tuple[int, int]) -> bool:
        k = np.searchsorted(taken[:, 0], span[1])
        return k == 0 or reach[k - 1] <= span[0]

    keys = [span for span in keys if free(span)]
    scopes = np.array([m.start() for m in SCOPE_END.finditer(text)], dtype=np.int64)
    out = []
    for kind, spans, partners in (("key", keys, [access]), ("endpoint", endpoints, [access, keys + values])):
        if spans:
            at = np.array(spans, dtype=np.int64)
            scope = np.searchsorted(scopes, at[:, 0], "right")
            hit = np.ones(len(at), dtype=bool)
            for others in partners:
                hit &= near(at[:, 0], at[:, 1], scope, others, scopes)
            out += [(kind, *span) for span, is_hit in zip(spans, hit) if is_hit]
    return out


def scan_text(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text by start, then kind; none in a null text."""
    if not text:
        return []
    base = base_spans(text)
    return sorted(base + linked_spans(text, base), key=lambda s: (s[1], ORDER[s[0]]))


def find_secrets(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds each text's secrets: columns ``row`` (the ``keep`` columns) and ``result.spans``.

    Every row is scanned whole and on its own. Null and empty texts have no spans.
    """
    keep = [c for c in df.columns if c != text] if keep is None else keep
    schema = T.StructType([T.StructField("spans", SPANS)])

    def score(texts):
        return {"spans": [[dict(zip(("kind", "start", "end"), s)) for s in scan_text(t)] for t in texts]}

    return annotate(df, [text], keep, schema, lambda: score)


def redact_text(text: str | None) -> str | None:
    """The text with every secret replaced by the name of its kind; where spans overlap, the first one names them."""
    spans = scan_text(text)
    if not spans:
        return text
    out, at, open_until = [], 0, -1
    for kind, start, end in spans:
        if start >= open_until:
            out += [text[at:start], f"[{kind}]"]
        open_until = at = max(open_until, end)
    return "".join([*out, text[at:]])


def redact_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with the secrets of ``text`` replaced."""
    schema = T.StructType([T.StructField("text", T.StringType())])
    rest = [c for c in df.columns if c != text]
    out = annotate(df, [text], rest, schema, lambda: lambda texts: {"text": [redact_text(t) for t in texts]})
    field = lambda part, name: out[part][name].alias(name)
    return out.select(*[out["result"]["text"].alias(text) if c == text else field("row", c) for c in df.columns])


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


DIGEST = T.StructType([
    *[T.StructField(f"n_{kind}", T.LongType()) for kind in BASE_KINDS],
    T.StructField("base_sha256", T.StringType()),
    T.StructField("spans", T.StringType()),
])


def secret_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: how many spans of each base kind, their digest, and all spans as ``kind:start:end``."""

    def score(texts):
        out = {name: [] for name in DIGEST.names}
        for t in texts:
            spans = scan_text(t)
            base = [s for s in spans if s[0] in BASE_KINDS]
            for kind in BASE_KINDS:
                out[f"n_{kind}"].append(sum(s[0] == kind for s in base))
            out["base_sha256"].append(hashlib.sha256(joined(base).encode()).hexdigest())
            out["spans"].append(joined(spans))
        return out

    return annotate(df, [text], [key], DIGEST, lambda: score).select(f"row.{key}", "result.*")
