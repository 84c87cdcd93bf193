"""Answer extraction from model responses.

The text is cut at every three-backtick fence; the 2nd, 4th, 6th … pieces
are fenced blocks (an unclosed last fence still makes its piece a block).
Each block is stripped of white space and of a leading ``sql``/``csv`` tag
(any case) or ``json`` tag, then stripped again; the first block left
non-empty is the answer.  Without one, the answer is the whole stripped
text, or null when that is empty.  Only those tags are removed, so a
``python`` tag stays part of the answer.  All of it is built-in array and
string functions, evaluated row by row inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritab.functions.text import WHITESPACE_CHARS, strip

FENCE = "```"
_TAG = r"^(?i:sql|csv|json)"


def code_block(c) -> Column:
    """The answer payload of a response text column."""
    text = F.col(c) if isinstance(c, str) else c
    pieces = F.split(text, FENCE, -1)
    blocks = F.filter(pieces, lambda _, i: i % 2 == 1)
    cleaned = F.transform(blocks, lambda b: strip(F.regexp_replace(strip(b), _TAG, "")))
    first = F.try_element_at(F.filter(cleaned, lambda b: b != ""), F.lit(1))
    return F.coalesce(first, F.nullif(strip(text), F.lit("")))


def extract_code_block(df: DataFrame, col: str = "response", out: str = "payload") -> DataFrame:
    """Add the answer payload of ``col`` as ``out``."""
    return df.withColumn(out, code_block(col))


def response_payloads(responses: DataFrame) -> DataFrame:
    """One row per response: response_id, session_id, seq and payload."""
    return responses.select("response_id", "session_id", "seq",
                            code_block("response").alias("payload"))


def _trim_sql(x: str) -> str:
    return f"trim({x}, '{WHITESPACE_CHARS}')"


# The payload of every response in plain SQL (DuckDB) over a view named
# responses.
RESPONSE_PAYLOADS_SQL = f"""
SELECT response_id, session_id, seq,
  COALESCE(
    list_filter(
      list_transform(
        list_filter(string_split(response, '```'), lambda x, i: i % 2 = 0),
        lambda b: {_trim_sql("regexp_replace(" + _trim_sql("b") + ", '^(?i)(sql|csv|json)', '')")}),
      lambda b: b <> '')[1],
    NULLIF({_trim_sql("response")}, ''))
  AS payload
FROM responses
"""
