"""Personal data, found from anchors.

One Aho-Corasick pass finds the few characters and cue words that personal data
cannot do without: at-signs, plus signs, digits, URL schemes and words such as
``account``.  From each anchor a small parser expands to the boundaries of the
address or number and validates it.  Text without anchors costs one pass.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

# Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

SCHEMES = ("http://", "https://", "ftp://", "ssh://")
ACCOUNT_CUES = ("account", "iban", "acct", "konto", "compte", "cuenta")

EMAIL_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
LOGIN = re.compile(r"[^\s/?#@]+@[A-Za-z0-9.-]+")
CUE_END = re.compile(r"[a-z]*\.?\x20?(?:number|no|nr|id)?[.:#]?\x20?", re.IGNORECASE)
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]){11,30}")
ACCOUNT = re.compile(r"[0-9A-Z]{2,4}(?:\x20?[0-9A-Z]{2,4}){1,8}(?![0-9A-Za-z])")

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType())
                  .add("end", IntegerType()))


@lru_cache(maxsize=1)
def anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in ("@", "+", *"0123456789", *SCHEMES):
        automaton.add_word(word, word)
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, form)
    automaton.make_automaton()
    return automaton


def luhn_valid(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban_end(text: str, start: int) -> int | None:
    """Where the longest international account number from ``start`` on ends whose check
    digits are right and which no letter or digit follows; None if there is none."""
    found = IBAN.match(text, start)
    for end in range(found.end(), start + 14, -1) if found else ():
        if text[end - 1] != " " and not text[end:end + 1].isalnum():
            number = text[start:end].replace(" ", "")
            if len(number) >= 15 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
                return end
    return None


def _only_digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, in code points, by
    start and then kind.

    Within a kind, spans are the leftmost that don't overlap; a candidate that
    fails its validation is skipped as a whole.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)  # where the next candidate of a kind may start

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, anchor in anchors().iter(text):
        at = last + 1 - len(anchor)
        if anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in EMAIL_NAME:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                add("email", start, domain.end())
        elif anchor == "+":
            if at >= done["phone"] and (phone := PHONE.match(text, at)):
                add("phone", at, phone.end(), 10 <= len(_only_digits(phone[0])) <= 15)
        elif len(anchor) == 1:
            if at >= done["ip"]:
                if ip := IP.match(text, at):
                    add("ip", at, ip.end(), all(len(p.lstrip("0")) < 4 and int(p) < 256
                                                for p in ip[0].split(".")))
                else:
                    done["ip"] = DIGITS.match(text, at).end()
            if at >= done["card"]:
                if card := CARD.match(text, at):
                    digits = _only_digits(card[0])
                    add("card", at, card.end(), 14 <= len(digits) <= 19 and luhn_valid(digits))
                else:
                    done["card"] = at + 1
        elif anchor in SCHEMES:
            if at >= done["login"] and (login := LOGIN.match(text, last + 1)):
                add("login", last + 1, login.end())
        elif at >= done["account"]:
            start = CUE_END.match(text, last + 1).end()
            if end := iban_end(text, start):
                add("account", start, end)
            elif (account := ACCOUNT.match(text, start)) and not IBAN.match(text, start):
                add("account", start, account.end(), anchor.lower() != "iban" and len(_only_digits(account[0])) >= 6)
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return spans


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    found, ends = [], [0]
    for text in texts:
        found += personal_spans(text.as_py() or "")
        ends.append(len(found))
    kinds, starts, stops = zip(*found) if found else ((), (), ())
    items = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())],
        ["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; code points, end exclusive) of
    every document.

    Emails, IP addresses, card and phone numbers come first; logins in URLs and
    account numbers behind a cue word are found besides.  Null and empty texts
    have no spans.  Repeated rows are searched like any other, and other columns
    are ignored.
    """
    return docs.select("doc_id", _spans("text").alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
