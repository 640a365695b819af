"""Find credentials in texts by known forms and by the entropy of strings.

The plain patterns find assignments (``password=...``), access keys and long hex
strings. Others are found by how evenly a string uses its alphabet: a window
slides over each candidate, its character counts are kept up to date by one
addition and one removal a step, and the window's Shannon entropy must reach the
threshold of the candidate's character class.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

from ledgerflow.llm.spans import Covered, Span, with_spans

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

WINDOW = 20
#: Character classes from narrow to wide, with the bits a character that a window must reach.
#: Of random strings of 20 letters and digits, about 2 in 100 stay below, also in base32.
CLASSES = (
    (re.compile(r"[0-9a-fA-F-]+"), 3.0),
    (re.compile(r"[A-Z0-9]+"), 3.4),
    (re.compile(r"[a-z0-9]+"), 3.4),
    (re.compile(r"[A-Za-z0-9]+"), 3.7),
    (re.compile(r"[A-Za-z0-9+/=_-]+"), 3.9),
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/=_-]{20,}")
#: Strings inside a candidate, such as the value of ``seed=...`` or what follows a prefix.
_PART = re.compile(r"[A-Za-z0-9]{20,}")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")

#: Strings that look random but are public: UUIDs, checksums named as such, placeholders, paths.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"(?i)(sha(1|256|384|512)|md5)[-=].*"),
    re.compile(r"(?i).*(example|sample|placeholder|changeme|x{6}|0{8}|123456789).*"),
    re.compile(r"/?(?:[A-Za-z]{2,}[0-9]{0,4}[/_=-]+)+[A-Za-z]{2,}[0-9]{0,4}/?"),  # joined words: paths, slugs
    re.compile(r"[a-z]+[0-9]{1,4}"),  # words written together, with a number
)

_PLOGP = [0.0] + [n / WINDOW * math.log2(n / WINDOW) for n in range(1, WINDOW + 1)]


def highest_entropy(text: str) -> float:
    """The highest entropy of any ``WINDOW`` characters, in bits a character."""
    counts: dict[str, int] = {}
    total = best = 0.0
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += _PLOGP[n] - _PLOGP[n + 1]
        counts[c] = n + 1
        if i >= WINDOW - 1:
            best = max(best, total)
            out = text[i - WINDOW + 1]
            n = counts[out]
            total += _PLOGP[n] - _PLOGP[n - 1]
            counts[out] = n - 1
    return best


def _is_random(text: str) -> bool:
    if not (_DIGIT.search(text) and _LETTER.search(text)):
        return False
    if any(allowed.fullmatch(text) for allowed in ALLOWED):
        return False
    if next(highest_entropy(text) >= bits for chars, bits in CLASSES if chars.fullmatch(text)):
        return True
    return any(part != text and _is_random(part) for part in _PART.findall(text))


def find_credentials(text: str) -> list[Span]:
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end(), True) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), True) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", m.start(), m.end(), True) for m in _HEX.finditer(text)]
    plain = Covered(found)
    for m in _CANDIDATE.finditer(text):
        if not plain.overlaps(m.start(), m.end()) and _is_random(m[0]):
            found.append(("entropy", m.start(), m.end(), False))
    return found


def scan_credentials(docs: DataFrame) -> DataFrame:
    """Add ``credentials``, the spans of credentials in ``text`` (see ``with_spans``)."""
    return with_spans(docs, "credentials", find_credentials, KINDS)
