"""Finding secrets in texts: fixed forms, and values that would be hard to guess.

Three forms are always reported: a value assigned to a credential name, an
access key id and a long run of hexadecimal digits.  Many secrets have another
form (``passphrase: "correct-Horse!9"``, ``Authorization: Bearer ...``), and many
values after such a name are none (``password: required``).  Those are told
apart by the number of guesses an attacker would need: the cheapest way to
write the value as a row of common words, dates, repeats, keyboard walks and
single characters.  Guesses are given as their decimal logarithm.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from math import log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from harrow.llm.arrow import with_text_columns

KINDS = ("assign", "access", "hex", "strong")
FORMS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
SHORTEST_ASSIGNED = 8
# Names that announce a credential, in English, French, Spanish and German.
NAMES = (
    r"pass(?:word|wd|phrase|code|wort)?|pwd|kennwort|mot de passe|contraseña|clave|secret|credentials?|token"
    r"|authorization|(?:api|access|private|auth)[ _-]?key"
)
CONTEXT = re.compile(
    rf"""(?:{NAMES})["']?\s{{0,4}}(?::=|=>|[:=])\s{{0,4}}(?:(?:bearer|basic)\x20+)?"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""",
    re.IGNORECASE,
)
# Any text with a finding matches this; the others are passed over quickly.
ANY_FINDING = rf"{NAMES}|api_?key|passwd|AKIA[A-Z0-9]{{12}}|[0-9a-f]{{32}}"
HARD_TO_GUESS = 10.0  # decimal logarithm of the guesses from which a value counts as a secret

KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
LOOKALIKES = str.maketrans("4301$@7", "aeolsat")
DAY, MONTH, YEAR = r"(?:0[1-9]|[12]\d|3[01]|[1-9])", r"(?:0[1-9]|1[0-2]|[1-9])", r"(?:19|20)\d\d"
# Forms of a date with the logarithm of how many there are: a century of days, or of years.
DATES = (
    (re.compile(rf"{YEAR}([-/. ]?){MONTH}\1{DAY}|{DAY}([-/. ]?){MONTH}\2{YEAR}|{MONTH}([-/. ]?){DAY}\3{YEAR}"), log10(36_500 * 5)),
    (re.compile(YEAR), log10(120)),
)
LONGEST_UNIT = 8  # characters of a repeated unit


def neighbours() -> set[tuple[str, str]]:
    """Pairs of keys that touch, in either order; rows are shifted by half a key."""
    at = {key: (row, place) for row, keys in enumerate(KEYBOARD) for place, key in enumerate(keys)}
    near = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
    return {(a, b) for a, (r, p) in at.items() for b, (s, q) in at.items() if (s - r, q - p) in near}


def character_guesses(c: str) -> float:
    """Logarithm of the size of the set a single character is tried from."""
    if c in "0123456789":
        return 1.0
    return log10(26) if c.isascii() and c.isalpha() else log10(33) if c.isascii() else 2.0


class GuessCost:
    """Cheapest segmentation of a value; ``words`` are ordered from the commonest on."""

    def __init__(self, words: Sequence[str]):
        self.ranks, self.beginnings = {}, set()
        for rank, word in enumerate(words, 2):
            self.ranks.setdefault(word, log10(rank))
            self.beginnings.update(word[:i] for i in range(1, len(word) + 1))
        self.touching = neighbours()

    def words_from(self, start: int, value: str, lower: str, letters: str):
        """(end, guesses) of every word that starts here; capitals and characters in place of letters double the guesses."""
        for end in range(start + 1, len(value) + 1):
            if letters[start:end] not in self.beginnings:
                return
            guesses = self.ranks.get(letters[start:end])
            if guesses is not None:
                written = (lower[start:end] != value[start:end]) + (letters[start:end] != lower[start:end])
                yield end, guesses + written * log10(2)

    def __call__(self, value: str) -> float:
        """One pass from left to right: the cheapest way to reach each place, over all spans that end there.

        Time grows with the length; repeats and keyboard walks are tried from
        their first character, up to every possible end.
        """
        n = len(value)
        singles = [character_guesses(c) for c in value]
        best = [0.0] + [float("inf")] * n
        lower = "".join(c.lower() if c.isascii() else c for c in value)
        letters = lower.translate(LOOKALIKES)
        repeated = [0] * (LONGEST_UNIT + 1)  # up to where the text repeats itself at each distance
        walked = 0

        def reach(end: int, guesses: float) -> None:
            best[end] = min(best[end], guesses)

        for i in range(n):
            here = best[i]
            reach(i + 1, here + singles[i])
            words = dict(self.words_from(i, value, lower, letters))
            for end, guesses in words.items():
                reach(end, here + guesses)
            if value[i].isdigit():
                for form, guesses in DATES:
                    if found := form.match(value, i):
                        reach(found.end(), here + guesses)
            for width in range(1, min(LONGEST_UNIT, (n - i) // 2) + 1):
                if repeated[width] > i:
                    continue
                end = i + width
                while end < n and value[end] == value[end - width]:
                    end += 1
                repeated[width] = max(end - width, i + 1)
                unit = min(sum(singles[i : i + width]), words.get(i + width, float("inf")))
                for times in range(2, (end - i) // width + 1):
                    reach(i + times * width, here + unit + log10(times))
            if walked <= i:
                walked, turns, step = i + 1, 0, None
                while walked < n and (lower[walked - 1], lower[walked]) in self.touching:
                    now = ord(lower[walked]) - ord(lower[walked - 1])
                    turns, step = turns + (now != step), now
                    walked += 1
                    if walked - i >= 3:
                        reach(walked, here + log10(len("".join(KEYBOARD))) + log10(walked - i) + 0.3 * turns)
        return best[n]


def find_in_text(text: str, cost: GuessCost, least: float) -> list[tuple[int, int, int, float]]:
    """(start, place of the kind in :data:`KINDS`, end, guesses) of every secret, in order."""
    found = []
    for place, (kind, form) in enumerate(FORMS.items()):
        for m in form.finditer(text):
            value = m[2] if kind == "assign" else m[0]
            if kind != "assign" or len(value) >= SHORTEST_ASSIGNED:
                found.append((m.start(), place, m.end(), cost(value)))
    taken = sorted((start, end) for start, _, end, _ in found)
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        end = start + len(text[start:end].rstrip(",.;:)]}"))
        if any(a < end and start < b for a, b in taken):
            continue
        guesses = cost(text[start:end])
        if guesses >= least:
            found.append((start, len(FORMS), end, guesses))
    return sorted(found)


def common_words(tokenizer_file: str) -> list[str]:
    """Words of three letters or more in a tokenizer's vocabulary, from the commonest on."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = (token.removesuffix("</w>") for token in sorted(vocabulary, key=vocabulary.get))
    return [w for w in words if len(w) >= 3 and w.isascii() and w.isalpha()]


def find_secrets(docs: DataFrame, words: Sequence[str], text: str = "text", least: float = HARD_TO_GUESS) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end, guesses), by start, then kind.

    Places count code points; the end is exclusive.  ``assign`` covers the name
    and its value, all other kinds the value alone.  ``strong`` marks a value in
    a credential context outside the fixed forms that takes at least
    ``10 ** least`` guesses.  A NULL or empty text has an empty array.  An
    existing column ``secrets`` is replaced, others pass through.
    """

    def make():
        cost = GuessCost(words)

        def compute(texts: pa.Array) -> list[pa.Array]:
            hits = pc.fill_null(pc.match_substring_regex(texts, ANY_FINDING, ignore_case=True), False)
            found = [find_in_text(t.as_py(), cost, least) if hit.as_py() else [] for t, hit in zip(texts, hits)]
            rows = [
                [{"kind": KINDS[k], "start": start, "end": end, "guesses": g} for start, k, end, g in spans] for spans in found
            ]
            span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())])
            return [pa.array(rows, pa.list_(span))]

        return compute

    return with_text_columns(docs, text, "secrets array<struct<kind: string, start: int, end: int, guesses: double>>", make)
