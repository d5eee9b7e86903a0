"""Format pairs of chosen and rejected conversations for preference training.

Formatting is a single projection using built-in functions. A conversation is an array of turns, each
a struct of ``role`` and ``text``. Long conversations may be split into parts that share one summary.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillwise.functions.columns import first_match, is_true
from tillwise.llm.corpus import (
    left_join_as_struct,
    stored,
    stores_result,
    with_struct_fields,
)
from tillwise.llm.expressions import let, null_to_empty, prefix_sum

_UNKNOWN_ROLE = "unknown"
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Render each turn as ``start``, role, ``after_role``, text, ``end``, ``after_turn``.

    Loss is computed on the text and ``end`` marker of turns whose role is in ``trained_roles``.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        return array_join(transform(turns, lambda turn: self._render_turn(turn)), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of ``render(turns)`` as spans of code point offsets, end exclusive."""

        def build_loss_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.after_turn)
            start = end - len(self.end) - length(turn["text"])
            span = struct(start.alias("start"), end.alias("end"))
            return when(turn["role"].isin(*self.trained_roles), span)

        turn_ends = prefix_sum(
            transform(turns, lambda turn: length(self._render_turn(turn)))
        )
        return array_compact(zip_with(turns, turn_ends, build_loss_span))

    def is_trained_on(self, turns: Column) -> Column:
        """Return whether any turn has one of the ``trained_roles``."""
        return exists(turns, lambda turn: turn["role"].isin(*self.trained_roles))

    def is_forged_in(self, turns: Column) -> Column:
        """Return whether any role or text contains a template marker that could inject a turn."""

        def has_marker(turn: Column) -> Column:
            markers = lit([marker for marker in (self.start, self.end) if marker])
            return exists(
                markers, lambda m: turn["role"].contains(m) | turn["text"].contains(m)
            )

        return exists(turns, has_marker)

    def _render_turn(self, turn: Column) -> Column:
        header = concat(lit(self.start), turn["role"], lit(self.after_role))
        return concat(header, turn["text"], lit(self.end + self.after_turn))


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split the ``chosen`` and ``rejected`` conversations at their first differing turn.

    The ``n_prompt_turns`` shared turns are rendered once, as the ``prompt``. The rest of each side
    becomes its ``*_completion``, with its loss spans in ``*_mask``. Concatenating the prompt and a
    completion gives the full rendered conversation.

    All rows are preserved, including duplicates. ``status`` indicates whether a row is usable for
    training: ``ok``, ``identical`` if the conversations are equal, ``nothing_to_learn`` if a mask is
    empty, or ``forged_marker`` for template injection. A null conversation has no turns, null text is
    treated as empty, and a null role becomes "unknown".
    """
    split_turns = let(
        _pair_struct(), lambda pair: _split_prompt(pair, _count_shared_turns(pair))
    )
    rendered = let(split_turns, lambda turns: _render_pair(turns, template))
    return with_struct_fields(pairs, rendered).drop(*_SIDES)


def format_preference_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format pairs stored as one row per ``conv_id`` and ``part``, as in ``format_preferences``.

    Both sides of a pair must be split at the same turns. Concatenating its ``n_parts`` rows in
    ``part`` order gives the full prompt and completions. ``n_prompt_turns`` and ``status`` describe
    the whole pair on every row, while mask offsets are relative to the row's own completion.
    """
    df, summary_col = left_join_as_struct(
        parts, _summarise_multipart_pairs(parts, template), {"conv_id": col("conv_id")}
    )
    summary, part = col(summary_col), col("part")

    def split_part(pair: Column) -> Column:
        return _split_prompt(
            pair, when(part > summary["fork"], 0).otherwise(_count_shared_turns(pair))
        )

    rendered = with_struct_fields(
        df,
        let(
            let(_pair_struct(), split_part), lambda turns: _render_pair(turns, template)
        ),
    )
    pair_level_cols = {
        field: coalesce(summary[field], field) for field in ("n_prompt_turns", "status")
    }
    pair_level_cols["n_parts"] = coalesce(summary["n_parts"], lit(1))
    return rendered.withColumns(pair_level_cols).drop(summary_col, *_SIDES)


def group_conversations(turns: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Group (``conv_id``, ``turn``, ``role``, ``text``) rows into (``conv_id``, ``part``, ``turns``).

    Conversations longer than ``turns_per_part`` are split into multiple parts, which bounds the group
    size per task without dropping turns. Rows are deduplicated by id and turn number, keeping the one
    whose role and text sort last. A null id forms its own group, and a null turn number sorts first.

    Parts are not standalone conversations, so format pairs of parts with ``format_preference_parts``.
    """
    part = coalesce(floor(col("turn") / turns_per_part), lit(0))
    turns_with_part = turns.select(
        "conv_id", part.alias("part"), "turn", "role", "text"
    )
    deduplicated = turns_with_part.groupBy("conv_id", "part", "turn").agg(
        F.max(struct("role", "text")).alias("said")
    )
    sorted_turns = sort_array(collect_list(struct("turn", "said")))["said"]
    return deduplicated.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))


@stores_result
def _summarise_multipart_pairs(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each multipart pair's first differing part (``fork``) and its pair-level aggregates."""
    multipart_ids = stored(
        parts.groupBy(col("conv_id").alias("long_id")).count().filter("count > 1")
    )
    df = parts.select("conv_id", "part", *_SIDES)
    df = df.join(multipart_ids, col("conv_id").eqNullSafe(col("long_id")), "left_semi")

    def summarise_part(turns: Column) -> Column:
        return struct(
            size(turns["prompt"]).alias("shared"),
            _sides_differ(turns).alias("differs"),
            _has_template_injection(turns, template).alias("forged"),
            *(
                template.is_trained_on(turns[x]).alias(f"{x}_trains")
                for x in ("prompt", *_SIDES)
            ),
        )

    summary = let(
        let(
            _pair_struct(), lambda pair: _split_prompt(pair, _count_shared_turns(pair))
        ),
        summarise_part,
    )
    first_differing_part = F.min(when(col("differs"), col("part"))).over(
        Window.partitionBy("conv_id")
    )
    part_summaries = (
        with_struct_fields(df, summary)
        .drop(*_SIDES)
        .withColumn("fork", first_differing_part)
    )
    # Once the sides have diverged, even matching turns belong to the completions.
    is_after_divergence = is_true(col("part") > col("fork"))
    chosen_trainable, rejected_trainable = (
        bool_or(col(f"{side}_trains") | (is_after_divergence & col("prompt_trains")))
        for side in _SIDES
    )
    return part_summaries.groupBy("conv_id", "fork").agg(
        count("*").alias("n_parts"),
        F.sum(when(~is_after_divergence, col("shared")))
        .cast("int")
        .alias("n_prompt_turns"),
        _status(
            bool_or("differs"), chosen_trainable & rejected_trainable, bool_or("forged")
        ).alias("status"),
    )


def _pair_struct() -> Column:
    return struct(*(_fill_null_turns(col(side)).alias(side) for side in _SIDES))


def _count_shared_turns(pair: Column) -> Column:
    turn_matches = zip_with(
        pair["chosen"], pair["rejected"], lambda a, b: a.eqNullSafe(b)
    )
    return array_position(array_append(turn_matches, False), False).cast("int") - 1


def _split_prompt(pair: Column, n_shared: Column) -> Column:
    completions = (
        F.slice(pair[side], n_shared + 1, size(pair[side])).alias(side)
        for side in _SIDES
    )
    return struct(F.slice(pair["chosen"], 1, n_shared).alias("prompt"), *completions)


def _render_pair(turns: Column, template: ChatTemplate) -> Column:
    prompt = turns["prompt"]
    chosen = turns["chosen"]
    rejected = turns["rejected"]
    is_trainable = template.is_trained_on(chosen) & template.is_trained_on(rejected)
    return struct(
        size(prompt).alias("n_prompt_turns"),
        template.render(prompt).alias("prompt"),
        template.render(chosen).alias("chosen_completion"),
        template.mask(chosen).alias("chosen_mask"),
        template.render(rejected).alias("rejected_completion"),
        template.mask(rejected).alias("rejected_mask"),
        _status(
            _sides_differ(turns), is_trainable, _has_template_injection(turns, template)
        ).alias("status"),
    )


def _sides_differ(turns: Column) -> Column:
    return size(turns["chosen"]) + size(turns["rejected"]) > 0


def _has_template_injection(turns: Column, template: ChatTemplate) -> Column:
    return template.is_forged_in(
        concat(turns["prompt"], turns["chosen"], turns["rejected"])
    )


def _status(differs: Column, is_trainable: Column, has_injection: Column) -> Column:
    failure_cases = [
        (~differs, "identical"),
        (~is_trainable, "nothing_to_learn"),
        (has_injection, "forged_marker"),
    ]
    return first_match(failure_cases, default="ok")


def _fill_null_turns(turns: Column) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(_UNKNOWN_ROLE))
        return struct(role.alias("role"), null_to_empty(turn["text"]).alias("text"))

    return coalesce(transform(turns, fill_nulls), array())
