"""Find credentials in text with Spark SQL expressions alone.

Known forms (assignments to password-like names, cloud access keys, long
hexadecimal strings) are matched by pattern.  Other candidates are long runs
of key characters; Shannon entropy slides over each with a window whose
character counts are updated by the one character that enters and the one that
leaves.  A candidate that an allow-list pattern matches is suppressed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string>"

#: Kind -> (pattern, group that holds the value, least length of it).
KNOWN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Character class -> (candidates, alphabet, least bits per character in a window).
CLASSES = {
    "key": (r"[A-Za-z0-9+/_=-]{20,}", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=", 3.8),
    "HEX": (r"[0-9A-F]{20,}", "0123456789ABCDEF", 3.1),
}
#: Letter case within a word as prose doesn't have it: aB or ABc.
MIXED = "[a-z][A-Z]|[A-Z]{2}[a-z]"
#: Long strings that are no secrets: UUIDs, words joined by dashes or slashes, integrity hashes, samples.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    rf"^(?!.*(?:{MIXED}))[A-Za-z_/=+-]*$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxx",
)
WINDOW = 20


def _spans(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """Places of all matches whose text ``keep`` accepts; offsets count code points, end exclusive.

    The gaps between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(seen: Column, x: Column) -> Column:
        begin = seen["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(keep(x["match"]), F.concat(seen["spans"], F.array(span)))
                        .otherwise(seen["spans"]).alias("spans"))

    found = F.aggregate(both, start, step, lambda seen: seen["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _high_entropy(candidate: Column, alphabet: str, least_bits: float) -> Column:
    """Whether any window of the candidate has ``least_bits`` of entropy per character."""
    letters = F.split(candidate, "")
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("n"), F.lit(0.0).alias("sum"), F.lit(False).alias("high"))

    def weight(n: Column) -> Column:  # n * log2(n), and 0 for 0
        return n * F.log2(F.greatest(n, F.lit(1)))

    def step(seen: Column, i: Column) -> Column:
        enters = F.instr(F.lit(alphabet), F.element_at(letters, i))
        leaves = F.when(i > WINDOW, F.instr(F.lit(alphabet), F.element_at(letters, F.greatest(i - WINDOW, F.lit(1))))).otherwise(0)
        more, less = F.get(seen["n"], enters - 1), F.get(seen["n"], leaves - 1)
        total = seen["sum"] + F.when(enters == leaves, 0.0).otherwise(
            weight(more + 1) - weight(more) + F.coalesce(weight(less - 1) - weight(less), F.lit(0.0)))
        counts = F.when(enters == leaves, seen["n"]).otherwise(F.transform(
            seen["n"], lambda n, k: n + (k == enters - 1).cast("int") - (k == leaves - 1).cast("int")))
        high = seen["high"] | ((i >= WINDOW) & (math.log2(WINDOW) - total / WINDOW >= least_bits))
        return F.struct(counts.alias("n"), total.alias("sum"), high.alias("high"))

    return F.aggregate(F.sequence(F.lit(1), F.length(candidate)), start, step, lambda seen: seen["high"])


def _entropy_kept(alphabet: str, least_bits: float, allowed: tuple[str, ...]):
    def keep(candidate: Column) -> Column:
        plain = F.lit(False)
        for pattern in allowed:
            plain = plain | F.regexp_like(candidate, F.lit(pattern))
        # Words without a digit or mixed letter case are prose; the window only runs over the rest.
        return F.when(F.regexp_like(candidate, F.lit(f"[0-9]|{MIXED}")) & ~plain, _high_entropy(candidate, alphabet, least_bits)).otherwise(False)
    return keep


def with_secrets(docs: DataFrame, text_column: str = "text", column: str = "secrets",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with an array of spans (start, rank, end, kind), ordered by start and kind.

    Kinds are ``assign``, ``access`` and ``hex``, then ``key`` and ``HEX`` for
    strings found by entropy, which are left out where known forms cover all of
    them.  Matches of one kind never overlap: the leftmost comes first.  Null and
    empty texts have no spans.  ``column`` must be a new name.
    """
    text = F.coalesce(text_column, F.lit(""))
    known = [_spans(text, pattern, kind, rank, lambda m, p=pattern, g=group, n=least: F.length(F.regexp_extract(m, p, g)) >= n)
             for rank, (kind, (pattern, group, least)) in enumerate(KNOWN.items())]
    likely = [_spans(text, pattern, kind, len(KNOWN) + rank, _entropy_kept(alphabet, bits, allowed))
              for rank, (kind, (pattern, alphabet, bits)) in enumerate(CLASSES.items())]

    def covered_to(x: Column) -> Column:  # how far known spans reach from its start without a gap
        return F.aggregate(F.array_sort(column), x["start"], lambda at, y: F.when(y["start"] <= at, F.greatest(at, y["end"])).otherwise(at))

    new = F.filter(F.col(f"{column}_likely"), lambda x: covered_to(x) < x["end"])
    return (docs.withColumns({column: F.concat(*known), f"{column}_likely": F.concat(*likely)})
            .withColumn(column, F.when((F.size(column) > 0) | (F.size(f"{column}_likely") > 0), F.array_sort(F.concat(F.col(column), new)))
                        .otherwise(F.col(column)))
            .drop(f"{column}_likely"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(seen: Column, x: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, F.greatest(x["start"] - seen["at"], F.lit(0)))
        out = F.when((x["start"] < seen["at"]) & (seen["at"] > 0), seen["out"]).otherwise(F.concat(seen["out"], gap, F.lit(mark)))
        return F.struct(F.greatest(seen["at"], x["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(spans, start, step, lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
