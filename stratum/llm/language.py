"""Language detection by cross-parsing.

Sample text of each language is held as a suffix automaton, which knows every string in it.  A
document is cut into the longest phrases that occur in the sample: the better the sample's language
fits, the longer the phrases.  The language that needs the fewest phrases per letter wins.

Texts are compared as lower-case letters with single spaces between words.  A text without a letter
(null or empty, too) is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Sample of a language: so many documents at most, cut to so many characters; all languages share
#: SAMPLE_TOTAL characters.
SAMPLE_DOCS = 100
SAMPLE_CHARS = 12_000
SAMPLE_TOTAL = 400_000

_DETECTED = "struct<lang:string,score:double>"
_DETECTED_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64())])


# Word characters that are neither letters nor digits, such as fractions and superscripts.  Those beyond the
# first 65,536 characters stand apart: a set that holds them is searched one by one for every letter.
_NUMBERS = "".join(chr(c) for c in range(0x20000) if chr(c).isalnum() and not chr(c).isalpha() and not chr(c).isdecimal())
_NO_LETTERS = re.compile(rf"[\W\d_{re.escape(''.join(c for c in _NUMBERS if c <= '\uffff'))}]+")
_RARE = re.compile("[\U00010000-\U0001ffff]")
_RARE_NUMBERS = re.compile(f"[{''.join(c for c in _NUMBERS if c > '\uffff')}]")


def letters(text: str | None) -> str:
    """Lower-case letters, with one space for whatever stands between them."""
    parsed = _NO_LETTERS.sub(" ", (text or "").lower())
    if _RARE.search(parsed):
        parsed = " ".join(_RARE_NUMBERS.sub(" ", parsed).split())
    return parsed.strip()


def automaton(text: str) -> dict:
    """The start state of the suffix automaton of ``text``.

    A state is a dictionary from a character to the next state; every string of ``text`` is a path.
    """
    start: dict = {}
    states, links, lengths = [start], [-1], [0]
    number = {id(start): 0}
    last = 0
    for char in text:
        new = len(states)
        states.append({})
        number[id(states[new])] = new
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at != -1 and char not in states[at]:
            states[at][char] = states[new]
            at = links[at]
        if at != -1:
            target = number[id(states[at][char])]
            if lengths[at] + 1 == lengths[target]:
                links[new] = target
            else:
                copy = len(states)
                states.append(dict(states[target]))
                number[id(states[copy])] = copy
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                while at != -1 and states[at].get(char) is states[target]:
                    states[at][char] = states[copy]
                    at = links[at]
                links[target] = links[new] = copy
        last = new
    return start


@lru_cache(maxsize=1)
def automata(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, float, dict]]:
    """Name, cost of a phrase (its place in the sample takes so many bits) and automaton of each
    language; a worker keeps those of one model."""
    return [(lang, log2(len(sample) + 2), automaton(sample)) for lang, sample in samples]


def phrases(text: str, start: dict) -> int:
    """How many longest phrases of the automaton ``text`` is cut into.

    A phrase may begin with a character that the sample lacks.
    """
    count, state = 1, start
    for char in text:
        if char in state:
            state = state[char]
        else:
            count += 1
            state = start.get(char, start)
    return count


def detect(text: str | None, samples: dict[str, str]) -> dict:
    """The language whose sample parses ``text`` into the fewest phrases, and by how much the next
    best needs more (0 to 1).  On a tie, the first language by name."""
    parsed = letters(text)
    if not parsed or not samples:
        return {"lang": UNDETERMINED, "score": 0.0}
    costs = sorted((phrases(parsed, start) * cost, lang) for lang, cost, start in automata(tuple(samples.items())))
    return {"lang": costs[0][1], "score": 1 - costs[0][0] / costs[1][0] if len(costs) > 1 else 1.0}


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict[str, str]:
    """Sample text by language, from documents chosen by a hash of their ids."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    slim = known.select(F.col(lang_col).alias("lang"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text"), F.xxhash64(id_col).alias("order"))
    by_hash = Window.partitionBy("lang").orderBy("order", "text")
    chosen = slim.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= SAMPLE_DOCS)
    texts: dict[str, list[str]] = {}
    for lang, text in chosen.orderBy("lang", "n").select("lang", "text").toLocalIterator():
        texts.setdefault(lang, []).append(letters(text))
    size = min(SAMPLE_CHARS, SAMPLE_TOTAL // max(1, len(texts)))
    share = lambda parts: " ".join(part[: max(1, 2 * size // len(parts))] for part in parts)[:size]
    return {lang: sample for lang, parts in texts.items() if (sample := share(parts).strip())}


def detector(samples: dict[str, str]):
    """A column function: ``lang`` and ``score`` of a text."""

    @F.arrow_udf(_DETECTED)
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([detect(text.as_py(), samples) for text in texts], _DETECTED_ARROW)

    return language
