"""Finding personal data of fixed formats, and redacting spans, with built-in functions only.

A span is a struct of ``start``, ``end`` (code points, end excluded) and ``kind``. The patterns never
backtrack over a long run, so a text of a million digits neither overflows the stack nor takes
quadratic time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    forall,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tillwise.llm.expressions import (
    index_range,
    let,
    find_matches,
    prefix_scan,
    prefix_sum,
)

_CONTEXT_CHARS = 80


@dataclass(frozen=True)
class PiiFormat:
    """A kind of data: the matches of ``pattern`` that pass ``is_valid``.

    Texts without a match of the cheap pattern ``clue`` are not searched.
    """

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)

    def find(self, text: Column, rank: int) -> Column:
        """The spans, each with its ``value`` and the text just ``before`` and ``after`` it.

        ``rank`` orders spans of different formats that start together.
        """

        def locate(found: Column) -> Column:
            values, gaps = found["values"], found["gaps"]

            def span(end: Column, i: Column) -> Column:
                return struct(
                    (end - length(values[i])).alias("start"),
                    lit(rank).alias("rank"),
                    end.alias("end"),
                    lit(self.kind).alias("kind"),
                    values[i].alias("value"),
                    right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                )

            strides = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            spans = transform(prefix_sum(strides), span)
            return F.filter(spans, lambda span: self.is_valid(span["value"]))

        def with_gaps(values: Column) -> Column:
            gaps = when(size(values) > 0, split(text, self.pattern))
            return struct(values.alias("values"), gaps.alias("gaps"))

        spans = let(let(find_matches(text, self.pattern), with_gaps), locate)
        return when(text.rlike(self.clue), spans).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        term = digit.cast("int") * (1 + place % 2)
        return when(term > 9, term - 9).otherwise(term)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda so_far, term: so_far + term)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"

PII_FORMATS = (
    PiiFormat(
        "email", "@", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++"
    ),
    PiiFormat(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    PiiFormat("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", _is_card),
    PiiFormat("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)


def find_format_spans(text: Column) -> Column:
    """The spans of all ``FORMATS``, by start and then format. A null text has none.

    Within a format, matches are leftmost and do not overlap; one that fails its test is dropped
    without trying its parts. Spans of different formats may overlap.
    """
    spans = concat(
        *(format.find(text, rank) for rank, format in enumerate(PII_FORMATS))
    )
    return when(text.rlike("[0-9@]"), sort_array(spans)).otherwise(array())


def with_covered_end(spans: Column) -> Column:
    """Give each of the sorted spans the furthest end, ``covered``, of those before it."""

    def add(ordered: Column) -> Column:
        def extend(ends: Column) -> Column:
            return transform(
                ordered,
                lambda span, i: span.withField(
                    "covered", coalesce(get(ends, i - 1), lit(0))
                ),
            )

        return let(prefix_scan(ordered["end"], greatest), extend)

    return let(spans, add)


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with a tag such as ``[EMAIL]`` for each sorted span. Overlapping spans get one tag."""

    def rewrite(characters: Column) -> Column:
        def excerpt(start: Column, stop: Column) -> Column:
            return array_join(
                transform(index_range(start, stop), lambda i: characters[i]), ""
            )

        def up_to(span: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            lead = concat(excerpt(span["covered"], span["start"]), tag)
            return when(span["start"] >= span["covered"], lead)

        tail = excerpt(array_max(spans["end"]), size(characters))
        return concat(array_join(transform(with_covered_end(spans), up_to), ""), tail)

    return when(size(spans) > 0, let(split(text, ""), rewrite)).otherwise(text)
