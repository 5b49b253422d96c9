"""Credentials in texts: by known shapes, and by how hard a value is to guess.

Known shapes are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Their values end at the first unusual character. The
whole value behind these names, weaker ones (``auth=``, ``pwd:``) or ``Bearer``
counts too if guessing it would be costly. The cost is that of the
cheapest way to cut the value into common words, other words by their letters,
dates, repeats, keyboard walks and characters tried one by one. Settings and
paths are long but made of words, so the cost must also come near to that of
trying every character.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionkit.llm.licence_texts import TEXTS

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAME = (
    r"""(?:(?:password|passwd|pass|passphrase|pwd|pin|secret|token|credentials?|authorization|auth"""
    r"""|bearer|login|api_?key|key)["']?\x20*[:=]\x20*|bearer\x20+)"""
)
_INNER_NAME = re.compile(_NAME, re.I | re.A)
_HINT = re.compile(
    _NAME + r"""(?:"([^\s"]{8,})|'([^\s']{8,})|([^\s"'<>]{8,}))""",
    re.I | re.A,
)
#: No name with its quote and sign is longer.
_LONGEST_NAME = 16

#: Words that people build passwords from, and those that names and plain values are made of.
COMMON_WORDS = (
    "password", "passwort", "secret", "admin", "administrator", "login", "welcome", "letmein",
    "master", "monkey", "dragon", "shadow", "sunshine", "princess", "football", "baseball",
    "superman", "batman", "trustno", "iloveyou", "hello", "freedom", "whatever", "starwars",
    "summer", "winter", "spring", "autumn", "test", "guest", "root", "user", "default", "change",
    "changeme", "example", "sample", "temp", "demo", "null", "none", "true", "false", "public",
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "on", "are", "as", "with", "at", "be",
    "this", "have", "from", "or", "one", "by", "not", "what", "all", "when", "your", "can", "there",
    "use", "an", "each", "which", "how", "their", "if", "will", "up", "other", "about", "out", "many",
    "then", "them", "some", "more", "see", "no", "way", "than", "first", "who", "now", "day", "get",
    "set", "may", "part", "key", "value", "name", "id", "new", "old", "file", "path", "data", "type",
    "com", "org", "net", "www", "http", "https", "local", "host", "server", "config", "self", "env",
)
#: Letters of a word, or of a list's entry, that are looked at together.
_LONGEST_PART = 40
_WALKS = ("qwertyuiop", "qwertzuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_LOOKALIKE = str.maketrans("013457@$!", "oieastasi")
_DATE = re.compile(
    r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
    r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d"
)
_WORD = re.compile(rf"[A-Z]{{4,{_LONGEST_PART}}}|[^\W\d_][^\W\d_A-Z]{{3,{_LONGEST_PART}}}")
#: Guesses as powers of ten: any day of 150 years; any word of a large dictionary.
_DATE_COST, _ANY_WORD_COST = log10(150 * 366), 5.3
#: Letters that cost less on average follow one another as they do in words.
_LETTER_COST = 1.4
#: For each further part, as an attacker does not know how many there are.
_PART_COST = 0.5
#: Random values of 8 letters pass; a word with a date behind it does not.
LEAST_COST = 11.1
#: A value of words is far cheaper than trying all characters, and a random one is not.
LEAST_SHARE = 0.72
#: Longer values are weighed in pieces of this length that overlap by half.
_PIECE = 64


@lru_cache(maxsize=1)
def _letter_costs() -> dict[str, float]:
    """Guesses for a letter behind another, by how often it stands there in the licence texts.

    A space stands for the beginning of a word.
    """
    words = re.findall("[a-z]+", " ".join(text for _, text in TEXTS).lower())
    pairs = Counter(pair for word in words for pair in zip(" " + word, word, strict=False))
    first = Counter(a for a, _ in pairs.elements())
    letters = "abcdefghijklmnopqrstuvwxyz"
    return {a + b: -log10((pairs[a, b] + 0.5) / (first[a] + 13)) for a in " " + letters for b in letters}


def _character_cost(value: str) -> float:
    """Cost of one character tried from the kinds of characters that ``value`` has."""
    digits, small = any(map(str.isdigit, value)), any(map(str.islower, value))
    capitals = any(map(str.isupper, value))
    others = not all(c.isdigit() or c.isalpha() for c in value)
    return log10(10 * digits + 26 * small + 26 * capitals + 33 * others or 26)


def _walk_length(value: str, at: int) -> int:
    """Characters from ``at`` on that lie side by side on a keyboard row or in the alphabet."""
    best = 0
    for row in _WALKS:
        for line in (row, row[::-1]):
            first = line.find(value[at])
            length = 0
            while first >= 0 and value[at + length : at + length + 1] == line[first + length : first + length + 1] != "":
                length += 1
            best = max(best, length)
    return best


def _parts(value: str, plain: str, at: int, words: dict[str, float], one: float):
    """``(end, cost)`` of every pattern that begins at a position; ``one`` is a character's cost."""
    yield at + 1, one
    for end in range(at + 3, min(len(value), at + _LONGEST_PART) + 1):
        cost = words.get(plain[at:end])
        if cost is not None:
            yield end, cost + (plain[at:end] != value[at:end]) * 0.6
    for date in filter(None, [_DATE.match(value, at)]):
        yield date.end(), _DATE_COST
    for size in (1, 2, 3, 4):
        unit, end = value[at : at + size], at + size
        while value.startswith(unit, end):
            end += size
        if end - at >= max(3, 2 * size):
            yield end, size * one + log10((end - at) / size)
    walk = _walk_length(plain, at)
    if walk >= 4:
        yield at + walk, log10(len(_WALKS) * 20 * walk)
    for word in filter(None, [_WORD.match(value, at)]):
        pairs, letters = _letter_costs(), " " + word[0].lower()
        cost = sum(pairs.get(letters[i : i + 2], one) for i in range(len(word[0])))
        yield word.end(), min(cost, _ANY_WORD_COST) if cost < _LETTER_COST * len(word[0]) else cost


def guess_cost(
    value: str, words: tuple[str, ...] = COMMON_WORDS, enough: float = float("inf")
) -> float:
    """Guesses needed to find ``value``, as a power of ten, but at most ``enough``.

    Dynamic programming over the positions: the cheapest way to reach each end
    is the cheapest way to reach a part's start plus that part. Ways that cost
    ``enough`` are not followed further, so long random values end early.
    """
    ranks = _ranks(words)
    lower = value.lower()
    plain = lower.translate(_LOOKALIKE)
    least = [0.0] + [enough] * len(value)
    furthest, one = 0, _character_cost(value)
    for at in range(len(value)):
        if at > furthest:
            return enough
        if least[at] >= enough:
            continue
        for end, cost in _parts(value, plain if value[at].isalpha() else lower, at, ranks, one):
            total = least[at] + cost + (0 if end == at + 1 else _PART_COST)
            if total < least[end]:
                least[end] = total
                furthest = max(furthest, end)
    return least[-1]


@lru_cache(maxsize=8)
def _ranks(words: tuple[str, ...]) -> dict[str, float]:
    return {w: log10(rank + 1) for rank, w in enumerate(words, 1)}


@lru_cache(maxsize=4096)
def _is_costly(piece: str, least_cost: float) -> bool:
    least = max(least_cost, LEAST_SHARE * _character_cost(piece) * len(piece))
    return guess_cost(piece, enough=least) >= least


def is_random(value: str, least_cost: float = LEAST_COST) -> bool:
    """Whether a value, or some stretch of a long one, is hard to guess and not made of words."""
    starts = range(0, max(1, len(value) - _PIECE // 2), _PIECE // 2)
    return any(_is_costly(value[i : i + _PIECE], least_cost) for i in starts)


def _costly_values(text: str, least_cost: float) -> Iterator[tuple[int, int]]:
    """Spans of names with values that are hard to guess.

    Values inside a value, as in ``auth=user=me&pin=...``, are weighed one by one. The
    end of a value is searched again, as it may be a name whose own value follows.
    """
    at = end = 0
    while m := _HINT.search(text, at):
        if m.end() > end and any(is_random(v, least_cost) for v in _INNER_NAME.split(m[m.lastindex])):
            yield m.span()
        end = max(end, m.end())
        at = max(m.start(m.lastindex), m.end() - _LONGEST_NAME)


def find_secrets(text: str, least_cost: float = LEAST_COST) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each finding in code points, by start and then kind.

    Findings of kind ``guess`` may overlap those of known shapes, but none lies within one.
    """
    known = [("hex", *m.span()) for m in _HEX.finditer(text)]
    known += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        known += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    known.sort(key=lambda s: s[1])
    starts = [start for _, start, _ in known]
    # The furthest end among the known findings before each one.
    taken = [0, *accumulate((end for _, _, end in known), max)]
    hinted = [
        ("guess", start, end)
        for start, end in _costly_values(text, least_cost)
        if taken[bisect_right(starts, start)] < end
    ]
    return sorted(known + hinted, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_secrets(text: str, mask: str = "[secret]") -> str:
    """``text`` with each finding, or each run of overlapping ones, replaced."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(text: Column) -> Column:
    """Findings of each text: an array of ``kind``, ``start`` and ``end``.

    Offsets are code points, the end exclusive. Null and empty texts have none.
    """

    def find(texts: pa.Array) -> pa.Array:
        found = (find_secrets(t.as_py() or "") for t in texts)
        fields = ("kind", "start", "end")
        return pa.array([[dict(zip(fields, s, strict=True)) for s in x] for x in found], _SPANS)

    kind = "array<struct<kind:string,start:int,end:int>>"
    return F.arrow_udf(find, kind).asNondeterministic()(text.cast("string"))


def without_secrets(text: Column) -> Column:
    """Each text with its findings replaced by ``[secret]``; a null stays null."""

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([t and mask_secrets(t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(mask, "string")(text.cast("string"))
