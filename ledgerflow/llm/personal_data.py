"""Find personal data in texts, also where it is disguised.

Plain patterns find e-mail and IP addresses, card and phone numbers. Then
transducers undo disguises: look-alike letters and invisible characters, digits
written as words, "at" and "dot" written out. Each keeps, for every character it
writes, the place in the source that it stands for, so that what the patterns
find in the plain text is reported at its place in the original.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from ledgerflow.llm.spans import Covered, Span, with_spans

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def find_plain(text: str) -> list[tuple[str, int, int]]:
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@dataclass
class Mapped:
    """A rewritten text; character i stands for ``starts[i]`` to ``ends[i]`` of the source."""

    text: str
    starts: array[int]
    ends: array[int]

    def replace(self, edits: Iterable[tuple[int, int, str]]) -> Mapped:
        """Write a text from start to end of each edit; it stands for all that was there."""
        parts, starts, ends, done = [], array("q"), array("q"), 0
        for a, b, new in edits:
            if new == self.text[a:b]:
                continue
            parts += [self.text[done:a], new]
            starts += self.starts[done:a] + array("q", [self.starts[a]]) * len(new)
            ends += self.ends[done:a] + array("q", [self.ends[b - 1]]) * len(new)
            done = b
        if not done:
            return self
        return Mapped("".join(parts) + self.text[done:], starts + self.starts[done:], ends + self.ends[done:])

    def rewrite(self, pattern: re.Pattern[str], write: Callable[[re.Match[str]], str]) -> Mapped:
        """Replace the matches of a pattern."""
        return self.replace((m.start(), m.end(), write(m)) for m in pattern.finditer(self.text))


#: Letters that look like ASCII ones, each above its twin.
_LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТУХЅІЈаеорсухѕіјԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν",
    "ABEKMHOPCTYXSIJaeopcyxsijdhqwABEZHIKMNOPTYXoav",
)
_FOREIGN = re.compile("[Ͱ-ԯ！-～]")
_INVISIBLE = re.compile("[­​-‏⁠﻿]+")

#: Digits as words in English, German, French and Spanish.
_DIGIT_WORDS = {
    w: str(d)
    for d, words in enumerate((
        "zero null zéro cero oh", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
        "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve",
    ))
    for w in words.split()
}
_WORD = "(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + ")"
_NUMBER = rf"(?:{_WORD}|[0-9]+)"
_POINT = r"(?:\.|\s+(?:dot|punkt|point|punto)\s+)"
#: Numbers in a row, as digits or words, with or without points between them; one "plus" may lead.
_SPELLED = re.compile(rf"(?i)\b(?:plus[\s,-]+)?{_NUMBER}(?:(?:{_POINT}|[\s,-]+){_NUMBER}\b)+")
_SPELLED_PART = re.compile(r"(?i)[^\W\d_]+|[0-9]+|\.")

# White space counts from its start on, so that a long run is read once.
_OPEN, _CLOSE = r"(?:(?<!\s)\s+)?[(\[{<]\s*", r"\s*[)\]}>]\s*"
_AT_SIGN = re.compile(rf"(?i){_OPEN}(?:at|ät|arroba|@){_CLOSE}")
_DOT_SIGN = re.compile(rf"(?i){_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}")
#: Bare words count only together: "name at host dot tld".
_SPOKEN = re.compile(
    rf"(?i)(?<![A-Za-z0-9._%+-])[a-z0-9._%+-]+\s+(?:at|arroba|@)\s+(?!{_NUMBER}(?:{_POINT}{_NUMBER}){{3}}\b)[a-z0-9-]+(?:\s+(?:dot|punkt|point|punto)\s+[a-z0-9-]+)+"
    r"|(?<![A-Za-z0-9._%+-])[a-z0-9._%+-]+@[a-z0-9-]+(?:\s+(?:dot|punkt|point|punto)\s+[a-z0-9-]+)+"
)
_SPOKEN_AT, _SPOKEN_DOT = re.compile(r"(?i)\s+(?:at|arroba|@)\s+"), re.compile(r"(?i)\s+(?:dot|punkt|point|punto)\s+")

_DISGUISE = re.compile(
    rf"(?i)[Ͱ-ԯ！-～­​-‏⁠﻿]|[(\[{{<]\s*(?:at|ät|arroba|@|dot|punkt|point|punto|\.)\s*[)\]}}>]"
    rf"|\s(?:dot|punkt|point|punto)\s|\b(?:{_WORD}[\s,.-]+{_NUMBER}|[0-9]+[\s,.-]+{_WORD})\b"
)


def _as_ascii(m: re.Match[str]) -> str:
    code = ord(m[0])
    return chr(code - 0xFEE0) if code >= 0xFF01 else m[0].translate(_LOOKALIKES)


def _written(word: str) -> str:
    word = word.lower()
    return _DIGIT_WORDS.get(word) or (word if word.isdigit() else "+" if word == "plus" else ".")


def _as_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits that write spelled numbers as digits.

    Single digits are joined. Longer numbers and those after a comma stay apart by
    a space, which cards and phone numbers may have, and so does what can't be in
    one part of an IP address.
    """
    for m in _SPELLED.finditer(text):
        if not re.search(r"[^\W\d_]", m[0]):
            continue
        parts = list(_SPELLED_PART.finditer(text, m.start(), m.end()))
        new = [_written(p[0]) for p in parts]
        gaps = ["", *(text[p.end() : q.start()] for p, q in pairwise(parts))]
        apart = {i for i in range(1, len(new)) if (new[i - 1] + new[i]).isdigit() and (len(new[i - 1] + new[i]) > 2 or "," in gaps[i])}
        for point in (i for i, word in enumerate(new) if word == "."):
            first = point - 1
            while first > max(0, point - 3) and first not in apart and new[first - 1].isdigit() and int("".join(new[first - 1 : point])) <= 255:
                first -= 1
            if first > 0 and new[first - 1].isdigit():
                apart.add(first)
        for i, part in enumerate(parts):
            if gaps[i]:
                yield parts[i - 1].end(), part.start(), " " if i in apart else ""
            yield part.start(), part.end(), new[i]


def undisguised(text: str) -> Mapped:
    """The text in plain form, with each character's place in the source."""
    plain = Mapped(text, array("q", range(len(text))), array("q", range(1, len(text) + 1)))
    plain = plain.rewrite(_INVISIBLE, lambda m: "").rewrite(_FOREIGN, _as_ascii)
    plain = plain.rewrite(_AT_SIGN, lambda m: "@").rewrite(_DOT_SIGN, lambda m: ".")
    plain = plain.rewrite(_SPOKEN, lambda m: _SPOKEN_DOT.sub(".", _SPOKEN_AT.sub("@", m[0])))
    return plain.replace(_as_digits(plain.text))


def find_personal_data(text: str) -> list[Span]:
    found: list[Span] = [(*span, True) for span in find_plain(text)]
    if _DISGUISE.search(text):
        plain = undisguised(text)
        if plain.text != text:
            known = {kind: Covered(s for s in found if s[0] == kind) for kind in KINDS}
            for kind, a, b in find_plain(plain.text):
                start, end = plain.starts[a], plain.ends[b - 1]
                if not known[kind].overlaps(start, end):
                    found.append((kind, start, end, False))
    return found


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``, the spans of personal data in ``text`` (see ``with_spans``)."""
    return with_spans(docs, "personal_data", find_personal_data, KINDS)
