"""Personal data in texts, found by expanding anchors.

An Aho-Corasick automaton runs over a text once and stops at anchors: at-signs, plus
signs, digits, URL schemes and words that announce an account number.  Around each anchor
a small parser finds the boundaries and validates what it holds.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloop.llm.spans import Span, count_of, find_spans, span_digest
from creditloop.llm.words import limit_batches

KINDS = ("email", "ip", "card", "phone", "login", "account")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RUN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: One number on its own: a card in groups of four or unbroken, a phone number in up to five groups.
_CARD = re.compile(r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])")
_PHONE = re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])")
_LOGIN = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
#: What may stand between a cue and its number: a sign or just a space.
_TO_NUMBER = re.compile(r"(?: (?i:number|no\.?|id))?(?: ?[:#=] ?| )")
_ACCOUNT = re.compile(r"[A-Z]{0,4}[0-9][A-Z0-9-]{5,33}(?![A-Za-z0-9])")
#: After just a space, a day or a span of years is no account number.
_DATE = re.compile(r"(?:19|20)[0-9]{2}-(?:[0-9]{2}-[0-9]{2}|(?:19|20)[0-9]{2})(?![0-9-])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

_SCHEMES = ("http://", "https://", "ftp://", "ssh://")
_CUES = ("account", "acct", "iban", "passport", "customer")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in "@+0123456789":
        automaton.add_word(word, "0" if word.isdigit() else word)
    for word in _SCHEMES:
        automaton.add_word(word, "scheme")
    for word in _CUES:
        for form in {word, word.capitalize(), word.upper()}:
            automaton.add_word(form, "cue")
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _is_card(run: str) -> bool:
    digits = run.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_iban(run: str) -> bool:
    """Whether the check digits of an account number are right; spaces don't count."""
    run = run.replace(" ", "")
    return 15 <= len(run) <= 34 and int("".join(str(int(c, 36)) for c in run[4:] + run[:4])) % 97 == 1


def _account(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the account number that a cue before ``at`` announces.

    An IBAN may stand in groups of four; words or numbers can follow it, so its check digits
    tell where it ends.  Any other number is unbroken.
    """
    sign = _TO_NUMBER.match(text, at)
    if not sign:
        return None
    start = sign.end()
    if run := _IBAN.match(text, start):
        end = run.end()
        while end > start:
            if is_iban(text[start:end]):
                return start, end
            end = text.rfind(" ", start, end)
    number = _ACCOUNT.match(text, start)
    if not number or (set(":#=").isdisjoint(sign.group()) and _DATE.match(text, start)):
        return None
    return start, number.end()


def _digit_count(run: str) -> int:
    return sum(c.isdigit() for c in run)


def personal_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the four fixed patterns, and all spans; each list by kind, then start.

    Fixed patterns take the longest run of allowed characters, so a phone number and a card
    number side by side can make one invalid run.  Such runs are parsed again for single
    numbers, which are in the second list only.
    """
    base: list[Span] = []
    more: list[Span] = []
    email_to = ip_to = card_to = phone_to = 0
    for at, kind in _anchors().iter(text):
        if kind == "0":
            if at >= card_to:
                run = _CARD_RUN.match(text, at)
                card_to = run.end() if run else at + 1
                if run and _is_card(run.group()):
                    base.append(("card", at, card_to))
                elif run and card_to - at > 16:
                    more += [("card", m.start(), m.end()) for m in _CARD.finditer(text, at, card_to) if _is_card(m.group())]
            if at >= ip_to:
                run = _IP.match(text, at)
                ip_to = (run or _DIGITS.match(text, at)).end()
                if run and all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in run.group().split(".")):
                    base.append(("ip", at, ip_to))
        elif kind == "@":
            start = at
            while start > email_to and text[start - 1] in _LOCAL:
                start -= 1
            domain = _DOMAIN.match(text, at + 1)
            if domain and start < at:
                email_to = domain.end()
                base.append(("email", start, email_to))
        elif kind == "+":
            run = _PHONE_RUN.match(text, at) if at >= phone_to else None
            if run:
                phone_to = run.end()
                if 8 <= _digit_count(run.group()) <= 15:
                    base.append(("phone", at, phone_to))
                elif (one := _PHONE.match(text, at)) and 8 <= _digit_count(one.group()) <= 15:
                    more.append(("phone", at, one.end()))
        elif kind == "scheme":
            if login := _LOGIN.match(text, at + 1):
                more.append(("login", login.start(), login.end()))
        elif number := _account(text, at + 1):
            more.append(("account", *number))
    order = lambda span: (KINDS.index(span[0]), span[1])
    base.sort(key=order)
    return base, sorted(base + more, key=order) if more else base


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data: ``id_col``, ``base`` and ``spans``, arrays of kind, start, end.

    Kinds are ``KINDS``.  Null and empty texts have none.  Each input row, repeated or with a
    null id, gives a row.  Other columns are ignored; an empty table gives an empty result.
    """
    return find_spans(docs, personal_spans, id_col, text_col)


def masked(text: str) -> str:
    """The text with each span of personal data replaced by its kind in brackets."""
    out, done = [], 0
    for start, negative_end, kind in sorted((s, -e, k) for k, s, e in personal_spans(text)[1]):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, -negative_end)
    return "".join(out) + text[done:] if out else text


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``; all rows and columns stay, and null texts stay null."""
    limit_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(text.as_py()) if text.is_valid else None for text in texts], pa.string())

    return docs.withColumn(text_col, mask(F.col(text_col)))


def personal_data_in_documents(spark, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        *(count_of("base", kind).alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(span_digest("base"), 256).alias("base_sha256"),
        span_digest("spans").alias("spans"),
    )
