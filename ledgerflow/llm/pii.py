"""Personal data in texts: fixed patterns, and a learned tagger for what has no fixed form.

Patterns find e-mail and network addresses, payment cards and international phone
numbers.  A conditional random field (see ``tagger``) adds names, other contact
details and official numbers, which only the words around them give away.  It learns
from made-up lines and from ordinary lines of the texts themselves.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import in_text_batches
from ledgerflow.llm.tagger import PUNCTUATION, WORD, Tagger, fit, read_marks

# Kinds in their order at equal starts.  The patterns never try a run of characters again from its middle, which
# could not match either, so long runs take no longer than others.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:(@)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LEARNED = ("name", "contact", "number")
KINDS = (*PATTERNS, *LEARNED)
NO_DIGIT = re.compile("[^0-9]")
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
# Texts whose ordinary sentences the tagger learns from, the most sentences taken, and their length.
ORDINARY_TEXTS = 500
ORDINARY_LINES = 1000
LINE_CHARS = 120
# A full stop behind these ends no sentence.
ABBREVIATIONS = frozenset("dr. mr. mrs. ms. no. nr. prof. st. tel. tél.".split())

# All names and numbers are made up.
GIVEN = "Anna Ben Carla David Elena Felix Grace Hugo Irene Jonas Klara Louis Maria Noah Olivia Pedro Rosa Simon Tara Victor".split()
FAMILY = "Keller Dubois Moreno Smith Ivanov Nguyen O'Brien Rossi Schmidt Lopez Martin Novak Petersen Weber Garcia Brown".split()
CONTACTS = ("(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd ddd dddd", "0ddd dddddd", "0ddd/ddddddd", "0d dd dd dd dd", "ddd.ddd.dddd")
NUMBERS = ("ddd-dd-dddd", "XXdddddddd", "XXdd dddd dddd dddd dddd dd", "Xddddddd", "ddddddddX", "dd.ddd.ddd-X")
LINES = """
My name is [name]. | Her name is [name], and she lives here. | Please ask for [name] at the desk. | Dear [name], thank you for your letter.
Signed by [name] | Contact: [name], phone [contact]. | Call me at [contact] after six. | You can reach [name] at [contact].
Tel. [contact] | Phone: [contact] | Mobile [contact], ask for [name]. | Fax: [contact] or write to us. | Patient: [name], insurance number [number].
Her social security number is [number]. | SSN: [number] | Passport no. [number] was issued to [name]. | Passport number: [number]
IBAN: [number] | Please pay to account [number] by Friday. | ID number [number], valid for ten years. | Tax number: [number]
Mein Name ist [name]. | Herr [name] wohnt nicht mehr hier. | Frau [name] ist unter [contact] zu erreichen. | Telefon: [contact] | Ausweisnummer: [number]
Je m'appelle [name]. | Madame [name] a pris rendez-vous. | Monsieur [name], tél. [contact] | Numéro de passeport : [number]
Me llamo [name]. | La señora [name] vive en el centro. | Teléfono: [contact] | Número de pasaporte: [number]
Mr. [name] called twice. | Mrs. [name] left a note. | Employee [name] starts on Monday. | Emergency contact: [name], [contact].
The order number is 4711 and ships on Monday. | Call the function with 3 arguments. | In 2019 the city had 120 000 people. | The name of the game is patience.
Version 2.10.3 was released on 12.03.2021. | Chapter 12, page 345-350 | The phone rang twice. | His passport is new. | Please pay by Friday.
It took 300 days, 12 hours and 7 minutes. | The number of users rose from 1,200 to 3,400. | Monday and Tuesday are free. | New York and Paris are cities.
Room 101-12 is on the first floor. | Der Name des Hauses ist alt. | Le nom de la ville est long. | El nombre de la calle es largo. | Total: 1 234 567 items
"""


def labelled_lines(copies: int = 12) -> list[str]:
    """Made-up lines with their personal data marked, such as ``My name is [name Anna Keller].``"""
    rng = random.Random(5)

    def fill(form: str) -> str:
        return "".join(str(rng.randrange(10)) if c == "d" else rng.choice("ABCDEFGHKLMNPRST") if c == "X" else c for c in form)

    def value(mark: re.Match) -> str:
        some = {"name": " ".join([rng.choice(GIVEN)] * (rng.random() < 0.8) + [rng.choice(FAMILY)]),
                "contact": fill(rng.choice(CONTACTS)), "number": fill(rng.choice(NUMBERS))}
        return f"[{mark[1]} {some[mark[1]]}]"

    lines = [line.strip() for row in LINES.strip().splitlines() for line in row.split("|")]
    return [re.sub(r"\[(\w+)\]", value, line) for line in lines for _ in range(copies)]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``start, rank, end, kind`` of all matches of the patterns that hold personal data, in order."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        if (kind == "email" and "@" not in text) or (kind == "phone" and "+" not in text):
            continue
        for match in pattern.finditer(text):
            value = match[0]
            if kind == "email":
                ok = match[1] is not None
            elif kind == "ip":
                ok = all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in value.split("."))
            elif kind == "card":
                digits = NO_DIGIT.sub("", value)
                ok = 14 <= len(digits) <= 19 and luhn(digits)
            else:
                ok = 10 <= len(NO_DIGIT.sub("", value)) <= 15
            if ok:
                found.append((match.start(), rank, match.end(), kind))
    return sorted(found)


def words_of(text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space, their starts and ends, and whether each begins a sentence."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    filled = ~((points == 32) | ((points >= 9) & (points <= 13)))
    steps = np.diff(np.concatenate([[0], filled.astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    if not len(starts):
        return [], starts, ends, starts == 0
    words = WORD.findall(text)
    begins = np.zeros(len(words) + 1, dtype=bool)
    begins[0] = True
    begins[np.searchsorted(starts, np.flatnonzero(points == 10))] = True
    last = points[ends - 1]
    for at in np.flatnonzero((last == 33) | (last == 46) | (last == 63)).tolist():
        begins[at + 1] |= words[at].lower() not in ABBREVIATIONS
    return words, starts, ends, begins[:-1]


def learned_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int, str]]]:
    """The tagger's spans in each text, without punctuation at their ends."""
    parts = [words_of(text) for text in texts]
    labels = tagger.labels([word for words, *_ in parts for word in words],
                           np.cumsum(np.concatenate([begins for *_, begins in parts] or [np.zeros(0, dtype=int)])) - 1)
    out, at = [], 0
    for text, (words, starts, ends, begins) in zip(texts, parts):
        own, found = labels[at:at + len(words)], []
        at += len(words)
        for first in np.flatnonzero(own % 2 == 1).tolist():
            last = first
            while last + 1 < len(own) and own[last + 1] == own[first] + 1 and not begins[last + 1]:
                last += 1
            value = text[starts[first]:ends[last]]
            start = int(starts[first]) + len(value) - len(value.lstrip(PUNCTUATION))
            end = start + len(value.strip(PUNCTUATION))
            if start < end:
                kind = tagger.kinds[int(own[first]) // 2]
                found.append((start, KINDS.index(kind), end, kind))
        out.append(found)
    return out


def train_tagger(docs: DataFrame, text: str = "text", lines: list[str] | None = None) -> Tagger:
    """Learn from labelled lines (default: the made-up ones) and a bounded sample of ordinary sentences.

    The sentences come from ``ORDINARY_TEXTS`` texts, chosen by hash, and have at most
    ``LINE_CHARS`` characters without digits, ``@`` or ``:``; they are taken as free of personal data.
    """
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("key")).dropna()
    chosen = texts.groupBy(F.pmod("key", F.lit(ORDINARY_TEXTS)).alias("part")).agg(F.min("key").alias("key"))
    sentences = (texts.join(F.broadcast(chosen.select("key")), "key")
                 .select(F.explode(F.split("text", r"(?<=[.!?])[\x20\n]+|\n")).alias("line"))
                 .where((F.char_length("line") <= LINE_CHARS) & ~F.rlike("line", F.lit("[0-9@:]|^$"))))
    ordinary = sentences.distinct().orderBy(F.xxhash64("line"), "line").limit(ORDINARY_LINES).collect()
    marked = [read_marks(line, LEARNED) for line in (labelled_lines() if lines is None else lines)]
    plain = [WORD.findall(row.line) for row in ordinary]
    return fit([*marked, *((words, [0] * len(words)) for words in plain)], LEARNED)


def find_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``pii``, the spans in every text by start and kind; a column of that name is replaced.

    Spans are counted in code points, ends exclusive.  What the tagger marks is
    left out where it overlaps a pattern's span.  Null and empty texts have none.
    """
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            out = []
            for text, learned in zip(texts, learned_spans(texts, tagger)):
                base = pattern_spans(text)
                new = [s for s in learned if not any(b[0] < s[2] and s[0] < b[2] for b in base)] if base else learned
                out.append(sorted(base + new))
            yield pd.Series(out, dtype=object)

    return in_text_batches(docs).withColumn("pii", F.pandas_udf(spans, SPANS)(F.col(text)))
