"""Find short licence notices in documents, misspelt and reworded ones included.

A notice that may hold k edits is cut into k+1 pieces, so every occurrence
holds one piece unchanged.  One Aho-Corasick automaton finds all pieces in a
single reading of each normalised text; only around them does a regular
expression with bounded errors check the whole notice and count its edits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritab.llm.decontamination import WORD, normalised
from veritab.llm.texts import slices

#: A piece has at least so many characters, which bounds the edits of a notice.
PIECE, MOST_EDITS = 12, 6


@dataclass(frozen=True)
class Notice:
    """A notice in lower-case words with single spaces, its label and how many edits it may hold."""

    label: str
    text: str
    edits: int = 0


def notice(label: str, text: str) -> Notice:
    """A notice that may hold one edit for every ``PIECE`` characters after the first, up to ``MOST_EDITS``."""
    return Notice(label, text, max(0, min(MOST_EDITS, (len(text) + 2) // PIECE - 1)))


#: Names that always count, in exactly these words.
NAMES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))
#: Sentences with which works state their licence.
NOTICES = (
    notice("mit", "released under the mit license"),
    notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    notice("apache", "licensed under the apache license version 2 0"),
    notice("gpl", "licensed under the gnu general public license"),
    notice("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    notice("lgpl", "under the terms of the gnu lesser general public license"),
    notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    notice("mpl", "subject to the terms of the mozilla public license"),
    notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    notice("unlicense", "this is free and unencumbered software released into the public domain"),
    notice("cc-by", "licensed under a creative commons attribution"),
    Notice("cc-by", "licensed under cc by"),
)
FOUND = ("struct<n_words:bigint,notices:array<struct<label:string,notice:string,edits:int,similarity:double,"
         "first_word:bigint,last_word:bigint,start:bigint,end:bigint>>>")
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(pa.struct([
    ("label", pa.string()), ("notice", pa.string()), ("edits", pa.int32()), ("similarity", pa.float64()),
    ("first_word", pa.int64()), ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])))])


class NoticeFinder:
    """The pieces of all notices in one automaton, and an expression for each notice."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices, self.checks = list(dict.fromkeys(notices)), []
        pieces = defaultdict(list)
        for i, n in enumerate(self.notices):
            line = f" {n.text} "
            cuts = [round(j * len(line) / (n.edits + 1)) for j in range(n.edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[line[a:b]].append((i, a, b - a))
            self.checks.append(regex.compile(f"(?b)(?:{regex.escape(line, literal_spaces=True)}){{e<={n.edits}}}"))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def places(self, line: str) -> list[tuple[int, int, int, int]]:
        """``(start, end, notice, edits)`` in a text of single-spaced words, by start.

        The places of one notice are found from left to right; a piece inside
        a place already found starts no further one.
        """
        found, done = [], {}
        for last, places in self.automaton.iter(line) if len(self.automaton) else ():
            for i, before, piece in places:
                at, free = last + 1 - piece, done.get(i, 0)
                if at < free:
                    continue
                size, edits = len(self.notices[i].text) + 2, self.notices[i].edits
                hit = self.checks[i].search(line, max(free, at - before - edits), at - before + size + edits)
                if hit:
                    found.append((*hit.span(), i, sum(hit.fuzzy_counts)))
                    done[i] = hit.end() - 1  # the closing space may open the next place
        return sorted(found)


def _described(finder: NoticeFinder, text: str, line: str, n_words: int) -> dict:
    places, rows = finder.places(line), []
    if places:
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        words = [m.span() for m in WORD.finditer(text)]
    for start, end, i, edits in places:
        held = line[start:end]
        first = int(np.searchsorted(spaces, start + len(held) - len(held.lstrip()))) - 1
        last = int(np.searchsorted(spaces, start + len(held.rstrip()) - 1)) - 1
        n = finder.notices[i]
        rows.append({"label": n.label, "notice": n.text, "edits": edits, "similarity": 1 - edits / len(n.text),
                     "first_word": first, "last_word": last, "start": words[first][0], "end": words[last][1]})
    return {"n_words": n_words, "notices": rows}


def with_notices(docs: DataFrame, notices: Sequence[Notice] = NAMES + NOTICES, text_column: str = "text",
                 column: str = "licenses") -> DataFrame:
    """``docs`` with a struct of their number of words and the licence notices in them.

    Words are runs of letters and digits, A-Z lower-cased, so line breaks and
    punctuation don't matter.  Each notice found has its ``label``, the
    ``notice`` text it resembles, its ``edits`` (inserted, missing and changed
    UTF-8 bytes), ``similarity`` (1 without edits), its first and last word,
    counted from 0, and the characters from ``start`` to ``end`` (exclusive) of
    the original text.  They are ordered by place; a place may resemble several
    notices.  Null and empty texts have no words.  All rows and columns stay,
    and ``column`` must be a new name.
    """
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(notices)
        for texts in batches:
            rows = []
            for some in slices(texts):
                lines, counts = normalised(some)
                rows += [_described(finder, text.as_py() or "", line, n) for text, line, n in zip(some, lines, counts.tolist())]
            yield pa.array(rows, FOUND_ARROW)

    return docs.withColumn(column, F.arrow_udf(scan, FOUND)(F.col(text_column)))
