"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds the few places where personal data can be: at-signs,
digits, plus signs, URL schemes and words that announce an account or a secret. Around each
anchor a small parser finds the exact boundaries and checks what it found. Most of a text is
never looked at by any parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from meteoflow.llm.arrow import map_texts

# In the order in which spans are reported. The first four follow from their form alone, the
# others need a scheme or an announcing word before them.
FORMS = ("email", "ip", "card", "phone")
KINDS = (*FORMS, "url", "account", "secret")
SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"

DIGITS = "0123456789"
ACCOUNT_CUES = ("account", "iban", "konto", "compte", "cuenta")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
FOUR_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Only addresses that carry a login count: scheme://user:password@host...
LOGIN_URL = re.compile(r"://[^\s/@:\"'<>]++:[^\s/@\"'<>]++@[^\s\"'<>]++")
ACCOUNT = re.compile(r"(?i:[ _-]?(?:number|no|nr)\b\.?)?[ :=#]{1,3}((?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})|[0-9](?:[ -]?[0-9]){7,16})(?![A-Za-z0-9])")
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9+/_.~-]{8,})")


@cache
def anchors() -> ahocorasick.Automaton:
    """Automaton of all anchors, each with its parser's name."""
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *DIGITS):
        automaton.add_word(anchor, "digit" if anchor in DIGITS else anchor)
    for name, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for written in (cue, cue.capitalize(), cue.upper()):
                automaton.add_word(written, name)
    automaton.make_automaton()
    return automaton


def count_digits(found: str) -> int:
    return sum(map(found.count, DIGITS))


def passes_luhn(found: str) -> bool:
    """Whether the check digit of a card number is right."""
    digits = [int(character) for character in found if character in DIGITS]
    return (sum(digits[-1::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])) % 10 == 0


def passes_mod_97(found: str) -> bool:
    """Whether the check digits of an international account number are right."""
    compact = found.replace(" ", "")
    return int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4])) % 97 == 1


def is_byte(number: str) -> bool:
    significant = number.lstrip("0")
    return len(significant) < 4 and int(significant or 0) < 256


def local_part_start(text: str, at: int, first: int) -> int:
    """Where the characters before the at-sign at ``at`` that may belong to an address begin."""
    start = at
    # Looked at in growing pieces, as most are short and a few very long.
    size = 32
    while start > first:
        piece = text[max(first, start - size) : start]
        length = LOCAL_PART.match(piece[::-1]).end()
        start -= length
        if length < len(piece):
            break
        size *= 2
    return start


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, in code points, end exclusive.

    Within a kind, spans run from left to right and don't overlap; one that fails its check is
    dropped as a whole. Accounts, secrets and URLs that touch a span told by its form are left out.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_end = ip_end = card_end = secret_end = 0
    last_digit = -2
    for place, anchor in anchors().iter(text):
        if anchor == "digit":
            starts, last_digit = place != last_digit + 1, place
            if not starts:
                continue
            if place >= card_end and (match := SPACED_DIGITS.match(text, place)):
                card_end = match.end()
                if 13 <= card_end - place <= 37 and 13 <= count_digits(match[0]) <= 19 and passes_luhn(match[0]):
                    found["card"].append(match.span())
            if place >= ip_end and (match := FOUR_NUMBERS.match(text, place)):
                ip_end = match.end()
                if all(map(is_byte, match[0].split("."))):
                    found["ip"].append(match.span())
        elif anchor == "@":
            start = local_part_start(text, place, email_end)
            if start < place and (match := DOMAIN.match(text, place + 1)):
                email_end = match.end()
                found["email"].append((start, email_end))
        elif anchor == "+":
            if (match := DIALLED.match(text, place)) and 9 <= count_digits(match[0]) <= 15:
                found["phone"].append(match.span())
        elif anchor == "://":
            if match := LOGIN_URL.match(text, place - 2):
                start = local_part_start(text, place - 2, 0)
                found["url"].append((start, match.end()))
        elif anchor == "account":
            if (match := ACCOUNT.match(text, place + 1)) and (match[1][0] in DIGITS or passes_mod_97(match[1])):
                found["account"].append(match.span(1))
        elif place >= secret_end and (match := SECRET.match(text, place + 1)) and re.search("[0-9]", match[1]):
            secret_end = match.end(1)
            found["secret"].append(match.span(1))
    formed = [span for kind in FORMS for span in found[kind]]
    for kind in KINDS[len(FORMS) :]:
        if found[kind]:
            found[kind] = [(start, end) for start, end in found[kind] if all(end <= low or high <= start for low, high in formed)]
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and the spans (kind, start, end) of every row of ``documents``.

    A NULL text counts as empty and has no spans. Every row is judged on its own, repeated
    ones too.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in find_spans(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_texts(documents.select("doc_id", "text"), search, SCHEMA)


def redacted(text: str) -> str:
    """``text`` with each span replaced by its kind, as in ``[email]``; overlapping spans become one."""
    parts, end = [], 0
    for start, stop, kind in sorted((start, stop, kind) for kind, start, stop in find_spans(text)):
        if start >= end:
            parts += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with all personal data in their texts replaced; NULL texts stay NULL."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [text and redacted(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return map_texts(documents, replace, documents.schema)
