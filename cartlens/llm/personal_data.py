"""Detect and redact personal data (PII) using four rule-based patterns supplemented by a semi-Markov tagger."""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.span_tagger import Span, SpanTagger, luhn_sums
from cartlens.llm.text import make_temp_column_name, with_text_columns

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain and extending left over the local part.

    Matching the local part first would take quadratic time on long words.
    """
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART)
        )
        lower_bound = domain.start()
        if start < lower_bound:
            yield "email", start, (lower_bound := domain.end())


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each base kind that pass validation, ordered by kind and then start offset."""
    spans = list(_find_email_spans(text))
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if (
            16 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19
            and luhn_sums(digits)[0] % 10 == 0
        ):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def _merge_tagged_spans(
    base_spans: list[Span], tagged_spans: Sequence[Span]
) -> list[Span]:
    """Return the base spans, followed by tagged spans not contained in any base span, sorted by kind and start."""
    intervals = sorted(span[1:] for span in base_spans)
    starts = [start for start, _ in intervals]
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    return base_spans + sorted(
        span
        for span in tagged_spans
        if span[2] > max_ends[bisect_right(starts, span[1])]
    )


def find_spans(texts: pa.Array, tagger: SpanTagger) -> list[list[Span]]:
    """Return all PII spans for each text.

    The tagger processes every text in full. The base patterns skip texts without a digit or @, which cannot match.
    """
    text_list = [text or "" for text in texts.to_pylist()]
    spans = tagger.tag(text_list)
    for row, may_match in enumerate(
        pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    ):
        spans[row] = _merge_tagged_spans(
            find_base_spans(text_list[row]) if may_match else [], spans[row]
        )
    return spans


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    """Replace each group of overlapping spans with one placeholder named after the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of each PII match in ``text``.

    Offsets are in code points. ``BASE_KINDS`` spans come first, in that order, and may overlap; tagger spans follow,
    sorted by kind. An entity whose score ties with non-entity text is not reported. Rows are processed independently
    and without truncation, so duplicates get identical results. Null or empty text has no spans. An existing ``spans``
    column is overwritten and other columns are preserved. Empty input produces empty output.
    """
    output_schema = "spans array<struct<kind string, start bigint, end bigint>>"
    return with_text_columns(
        documents, lambda texts: [find_spans(texts, tagger)], output_schema
    )


def redact_personal_data(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    All other content, including nulls, is preserved.
    """

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        spans_by_row = find_spans(texts, tagger)
        return [
            [
                _redact_text(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(spans_by_row)
            ]
        ]

    temp_column = make_temp_column_name()
    redacted_df = with_text_columns(documents, redact_batch, f"{temp_column} string")
    return redacted_df.withColumn("text", F.coalesce(temp_column, "text")).drop(
        temp_column
    )
