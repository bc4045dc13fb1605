"""Column expressions to detect, serialize and redact PII spans in text.

A span is a struct of ``kind``, ``start`` and ``end`` (exclusive), with zero-based code point offsets.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexloom.llm.frames import let, prefix_scan, total

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"


class PiiFormat(NamedTuple):
    """Detection rules for a PII kind: a cheap prefilter regex, the full regex and a validator."""

    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    )
    return F.when(F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear and
# avoid stack overflows on very long runs of letters or digits.
FORMATS = {
    "email": PiiFormat(
        "@",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHARS})){EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": PiiFormat(
        r"[0-9]\.", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    "card": PiiFormat("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiFormat(
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches with their ``value``, ``start`` and ``end``.

    The ``before`` and ``after`` fields hold the surrounding text, up to the adjacent matches.
    """

    def locate_matches(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        return F.transform(prefix_scan(offset_deltas, operator.add), build_match)

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(values.alias("values"), F.split(text, pattern).alias("gaps")),
        locate_matches,
    )


def format_spans(text: Column) -> Column:
    """Return the valid PII spans in non-null text, ordered by kind as in ``FORMATS``, then start."""

    def find_spans(kind: str, pii_format: PiiFormat) -> Column:
        valid_matches = F.filter(
            find_matches(text, pii_format.pattern),
            lambda match: pii_format.is_valid(match["value"]),
        )
        spans = F.transform(
            valid_matches, lambda match: span(F.lit(kind), match["start"], match["end"])
        )
        return F.when(text.rlike(pii_format.clue), spans).otherwise(empty_spans())

    all_spans = F.concat(
        *(find_spans(kind, pii_format) for kind, pii_format in FORMATS.items())
    )
    return F.when(text.rlike("[0-9@]"), all_spans).otherwise(empty_spans())


def detect_format(value: Column) -> Column:
    """Return the first PII kind for which ``value`` is a valid full match, or null."""
    return F.coalesce(
        *(
            F.when(
                value.rlike(rf"\A{pii_format.pattern}\z"),
                F.when(pii_format.is_valid(value), kind),
            )
            for kind, pii_format in FORMATS.items()
        )
    )


def span(kind: Column, start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def sort_spans(spans: Column) -> Column:
    """Sort spans by kind, then start. Kinds in ``FORMATS`` come first, in declaration order."""

    def with_rank(s: Column) -> Column:
        reverse_position = F.array_position(F.lit(list(reversed(FORMATS))), s["kind"])
        return F.struct((-reverse_position).alias("rank"), s.alias("span"))

    return F.sort_array(F.transform(spans, with_rank))["span"]


def serialize_spans(spans: Column) -> Column:
    """Serialize spans as comma-separated ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Overlapping spans share the first span's placeholder."""

    def redact(inputs: Column) -> Column:
        characters = inputs["characters"]
        sorted_spans = inputs["ordered"]

        def join_segments(running_max_ends: Column) -> Column:
            def build_segment(s: Column, i: Column) -> Column:
                prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
                prefix = F.array_join(
                    F.slice(characters, prev_end + 1, s["start"] - prev_end), ""
                )
                placeholder = F.format_string("<%s>", F.upper(s["kind"]))
                return F.when(s["start"] >= prev_end, F.concat(prefix, placeholder))

            suffix = F.substr(text, F.element_at(running_max_ends, -1) + 1)
            return F.concat(
                F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), join_segments)

    # Taking a substring scans from the start of the string, whereas an array allows random access.
    characters = F.split(text, "").alias("characters")
    sortable_spans = F.transform(
        spans,
        lambda s: F.struct(*(s[name].alias(name) for name in ("start", "end", "kind"))),
    )
    inputs = F.struct(characters, F.sort_array(sortable_spans).alias("ordered"))
    return F.when(F.size(spans) > 0, let(inputs, redact)).otherwise(text)
