"""Quality rules: a table of thresholds compiled into a single projection of built-in functions.

No shuffle or UDF is involved, and only the measures that the rules require are computed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.llm.corpus import with_struct_fields
from tillwise.llm.expressions import (
    NON_SPACE,
    SPACE,
    index_range,
    let,
    null_to_empty,
    words,
)

# Common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are at from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur au
    el y los del se las por una con no su para al
    """.split())

_BULLET_LINE = f"^{SPACE}*+[-*•‣◦]"
_WINDOW_WORDS = 3

# Maps each ratio to its (numerator, denominator) counts.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "mark_ratio": ("n_marks", "word_chars"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "echo_word_ratio": ("n_echo_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count or ratio from ``text_measures``."""

    measure: str
    lowest: float = float("-inf")
    highest: float = float("inf")

    def holds(self, measures: Column) -> Column:
        return measures[self.measure].between(self.lowest, self.highest)


STANDARD_RULES = (
    Rule("n_words", lowest=50),
    Rule("mean_word_length", 3, 12),
    Rule("symbol_ratio", highest=0.1),
    Rule("stop_word_ratio", lowest=0.02),
    Rule("repeat_word_ratio", highest=0.5),
    Rule("dup_line_ratio", highest=0.5),
    Rule("bullet_line_ratio", highest=0.9),
    Rule("ellipsis_line_ratio", highest=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the required ``text_measures``, the ``failed_rules`` in rule order, and a ``kept`` flag.

    Each row is evaluated on its own text, so null ids and duplicate rows pass through. All measures
    are 0 for null or empty text. Bounds are inclusive.
    """

    def evaluate_rules(measures: Column) -> Column:
        violations = (when(~rule.holds(measures), rule.measure) for rule in rules)
        failed = array_compact(array(*violations).cast("array<string>"))
        return measures.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(
        docs, let(_measures_for(rules, stop_words), evaluate_rules)
    )


def filter_passing_docs(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as ``kept``, preserving the input schema."""

    def passes_all_rules(measures: Column) -> Column:
        return array_min(array(lit(True), *(rule.holds(measures) for rule in rules)))

    return docs.filter(let(_measures_for(rules, stop_words), passes_all_rules))


def text_measures(
    text: ColumnOrName, names: Sequence[str], stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the requested counts and ratios, plus the counts those ratios depend on.

    A ratio with a zero denominator is 0. ``word_chars`` counts code points, marks are ASCII
    punctuation, and blank lines are ignored. ``n_dup_lines`` counts duplicates of an earlier line,
    ``n_repeat_words`` counts words in a trigram that occurs more than once, and ``n_echo_words``
    counts words equal to the previous word. Stop words match in lower case or capitalised.
    """
    stop_words = case_variants(stop_words)
    required = dict.fromkeys(
        count for name in names for count in _RATIOS.get(name, [name])
    )
    text = null_to_empty(text)

    def compute_counts(parsed: Column) -> Column:
        tokens, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_marks": regexp_count(text, lit(r"\p{Punct}")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(F.filter(tokens, lambda word: word.isin(stop_words))),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_echo_words": size(
                F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        if unknown := [name for name in required if name not in counts]:
            raise ValueError(
                f"Unknown measures {unknown}; there are {[*counts, *_RATIOS]}"
            )
        return struct(*(counts[name].cast("long").alias(name) for name in required))

    def add_ratios(counts: Column) -> Column:
        ratios = (
            (counts[numerator] / greatest(counts[denominator], lit(1))).alias(name)
            for name, (numerator, denominator) in _RATIOS.items()
            if name in names
        )
        return struct(*(counts[name].alias(name) for name in required), *ratios)

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return let(
        let(struct(words(text).alias("words"), lines.alias("lines")), compute_counts),
        add_ratios,
    )


def case_variants(lowercase_words: Sequence[str]) -> list[str]:
    """Return the original and capitalised form of each word, deduplicated and sorted."""
    return sorted({*lowercase_words, *(word.capitalize() for word in lowercase_words)})


def _measures_for(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    return text_measures(
        "text", ["n_words", *(rule.measure for rule in rules)], stop_words
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram, sorting to make equal n-grams adjacent.

    Integers sort much faster than strings, so each n-gram is first packed into a long with its hash
    in the high bits and its start index in the low bits. Only n-grams with a duplicate hash are
    compared word by word.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            tokens[start + offset if offset else start]
            for offset in range(_WINDOW_WORDS)
        ]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    packed_ngrams = transform(
        index_range(lit(0), size(tokens) - _WINDOW_WORDS + 1), pack_ngram
    )
    candidates = _find_duplicates_by_key(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    starts = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )["start"]
    positions = transform(
        starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(positions)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)
