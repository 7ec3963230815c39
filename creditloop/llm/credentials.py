"""Secrets in texts, with weak candidates linked to the parts that complete them.

Strong patterns are reported as they are.  Weak candidates, such as a short password or
an unmarked random token, mean nothing alone.  They are reported when complementary parts
stand in the same scope: a secret needs an identifier or an endpoint near it.
"""

from __future__ import annotations

import re
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloop.llm.spans import Span, count_of, find_spans, span_digest

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

#: Characters between two parts of one credential, at most.
SCOPE = 200

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_IDENTIFIER = re.compile(r"""(?ai:\b(?:user(?:name)?|login|client_id|access_key_id))["']? *[:=] *["']?([A-Za-z0-9._@-]{3,})""")
_ENDPOINT = re.compile(r"""(?:[a-z][a-z0-9+]{2,15}://[^\s"'<>]{4,}|(?ai:\b(?:host|endpoint|server))["']? *[:=] *["']?[A-Za-z0-9.-]{4,})""")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")


#: A pattern runs only over texts that hold one of its words, as these are quick to look for.
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_IDENTIFIER_WORDS = ("user", "login", "client_id", "access_key_id")
_ENDPOINT_WORDS = ("://", "host", "endpoint", "server")


def _mixed(token: str) -> bool:
    """Capitals, small letters and digits in turn, as random tokens have them."""
    kinds = ["A" if c.isupper() else "a" if c.islower() else "0" for c in token if c.isalnum()]
    return len(set(kinds)) == 3 and 3 * sum(a != b for a, b in zip(kinds, kinds[1:])) > len(kinds)


def _near(span: Span, others: list[Span]) -> bool:
    """Whether one of ``others``, in order and disjoint, lies within the scope around ``span``."""
    after = bisect_left(others, span[1], key=lambda other: other[1])
    return any(
        other[1] <= span[2] + SCOPE and other[2] >= span[1] - SCOPE for other in others[max(0, after - 1):after + 1]
    )


def _overlaps(span: Span, base: list[Span]) -> bool:
    """Whether a strong span covers part of ``span``.  At most three strong spans, one a kind, overlap each other."""
    after = bisect_left(base, span[1], key=lambda other: other[1])
    return any(other[1] < span[2] and span[1] < other[2] for other in base[max(0, after - 3):after + 1])


def credential_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the three strong patterns, and all spans; each list by start, then kind."""
    base: list[Span] = []
    weak: list[Span] = []
    small = text.lower()

    def search(pattern: re.Pattern, words: tuple[str, ...]) -> list[re.Match]:
        return list(pattern.finditer(text)) if any(word in small for word in words) else []

    for m in search(_ASSIGN, _ASSIGN_WORDS):
        (base if m.end(2) - m.start(2) >= 8 else weak).append(("assign", m.start(), m.end()))
    weak = [("secret", start, end) for _, start, end in weak]
    access = [("access", m.start(), m.end()) for m in search(_ACCESS, ("akia",))]
    base += access
    base += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    order = lambda span: (span[1], KINDS.index(span[0]))
    base.sort(key=order)
    identifiers = [("identifier", m.start(), m.end()) for m in search(_IDENTIFIER, _IDENTIFIER_WORDS)]
    endpoints = [("endpoint", m.start(), m.end()) for m in search(_ENDPOINT, _ENDPOINT_WORDS)]
    if not (access or identifiers or endpoints):
        return base, base
    weak += [("secret", m.start(), m.end()) for m in _TOKEN.finditer(text) if _mixed(m.group())]
    weak = [span for span in weak if not _overlaps(span, base)]
    weak.sort(key=order)
    secrets = sorted([*weak, *(span for span in base if span[0] != "access")], key=order)
    names = sorted([*identifiers, *access], key=order)
    linked = [span for span in weak if _near(span, names) or _near(span, endpoints)]
    linked += [span for span in identifiers if _near(span, secrets)]
    linked += [span for span in endpoints if _near(span, secrets) and _near(span, names)]
    return base, sorted(base + linked, key=order) if linked else base


def credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets and linked credential parts: ``id_col``, ``base`` and ``spans``, arrays of kind, start, end.

    Kinds are ``KINDS``.  Null and empty texts have none.  Each input row, repeated or with a
    null id, gives a row.  Other columns are ignored; an empty table gives an empty result.
    """
    return find_spans(docs, credential_spans, id_col, text_col)


def credentials_in_documents(spark, folder: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    found = credentials(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        *(count_of("base", kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(span_digest("base"), 256).alias("base_sha256"),
        span_digest("spans").alias("spans"),
    )
