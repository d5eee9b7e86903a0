"""Mix sources to target weights by truncating a shuffled order at each source's exact word budget.

Documents get pseudo-random hash keys and are range-sorted by source and key. Distributed prefix sums
of their sizes locate the cutoff where a source's budget is exhausted in its final epoch. The cutoff
is one row per source, and each document is selected by comparing its key against it. This spreads a
source of any size across many range partitions and avoids sorting the text itself.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    format_string,
    least,
    lit,
    regexp_substr,
    when,
    xxhash64,
)

from tillwise.functions.columns import first_match, total
from tillwise.llm.corpus import (
    left_join_as_struct,
    stored,
    unique_column_name,
    with_text,
)
from tillwise.llm.expressions import NON_SPACE, SPACE, index_range, word_count
from tillwise.operators.ranking import with_running_total
from tillwise.sources.literals import create_literal_df

Weights = Mapping[str | None, float] | Sequence[float]


class Mixture:
    """Compute how many words to sample from each document to match the source weights.

    ``docs`` has ``doc_id``, ``text`` and ``source``; sizes are in words. ``weights`` maps sources to
    weights, defaulting to 0 for omitted sources. A sequence of weights is assigned round-robin to
    the sources in code point order. Null is treated as a separate source and sorts last.

    A total of ``scale`` times the corpus size is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources. A
    source's budget is its target rounded to the nearest word. It is filled with full epochs followed
    by a partial epoch, in which one document may be truncated.

    Sampling depends only on ids, sizes and ``seed``. Rows are not deduplicated. Rows with the same
    source, id (including null) and size are treated identically; if the cutoff falls among them, the
    remaining words are split equally, rounded down. Documents without words are never sampled.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        scale: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(*weight_values, scale, max_epochs) < 0:
            raise ValueError(
                "Give at least one weight, and no negative weight, scale or epochs"
            )
        self._docs = docs
        self._key = xxhash64(lit(seed), "doc_id")
        self._sizes = stored(
            docs.select("doc_id", "source", word_count("text").alias("size"))
        )
        sources = _with_targets(
            _compute_source_weights(self._sizes, weights), scale, max_epochs
        )
        self._cuts = stored(
            _find_cutoffs(self._sizes.withColumn("key", self._key), sources)
        )

    def ledger(self) -> DataFrame:
        """Return each row's ``size``, ``source_size``, ``target`` and sampled word count (``taken``)."""
        df, cutoff_col = left_join_as_struct(
            self._sizes, self._cuts, {"source": col("source")}
        )
        cutoff, size = col(cutoff_col), col("size")
        partial_epoch_words = self._by_side(
            cutoff, size, before=size, at=cutoff["words"], after=0
        )
        return df.select(
            "doc_id",
            "size",
            cutoff["source_size"].alias("source_size"),
            cutoff["target"].alias("target"),
            (cutoff["epochs"] * size + partial_epoch_words).alias("taken"),
            "source",
        )

    def documents(self, epoch_column: str | None = "epoch") -> DataFrame:
        """Return the mixed corpus, with one copy of a row per zero-based epoch that samples it."""
        non_empty_docs = self._docs.filter(col("text").rlike(NON_SPACE))
        df, cutoff_col = left_join_as_struct(
            non_empty_docs, self._cuts, {"source": col("source")}
        )
        cutoff = col(cutoff_col)
        size = word_count("text")
        epoch = unique_column_name(df, "epoch")
        extra_epoch = self._by_side(
            cutoff, size, before=1, at=least(cutoff["words"], lit(1)), after=0
        )
        df = df.withColumn(
            epoch, explode(index_range(lit(0), cutoff["epochs"] + extra_epoch))
        )

        is_truncated = self._by_side(
            cutoff, size, before=False, at=col(epoch) == cutoff["epochs"], after=False
        )
        prefix_pattern = format_string(
            f"^(?:{SPACE}*+{NON_SPACE}++){{%d}}+", cutoff["words"]
        )
        text = when(is_truncated, regexp_substr("text", prefix_pattern)).otherwise(
            col("text")
        )
        df = with_text(df, text)
        if epoch_column:
            df = df.withColumn(epoch_column, col(epoch))
        return df.drop(cutoff_col, epoch)

    def _by_side(self, cutoff: Column, size: Column, *, before, at, after) -> Column:
        """Select a value by the row's position relative to the cutoff; ``size`` only breaks key ties."""
        cases = [
            (self._key < cutoff["key"], before),
            (cutoff["key"].isNull() | (self._key > cutoff["key"]), after),
            (size < cutoff["size"], before),
            (size == cutoff["size"], at),
        ]
        return first_match(cases, default=after)


def _compute_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's size, weight and the cumulative word count of preceding sources."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_running_total(sources, [asc_nulls_last("source")], "source_size")
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_literal_df(
            sizes.sparkSession, weight_rows, "source string, weight double"
        )
        sources, lookup_col = left_join_as_struct(
            sources, weights_df, {"source": col("source")}
        )
        weight = coalesce(col(lookup_col)["weight"], lit(0.0))
    else:
        weight_array = lit([float(weight) for weight in weights])
        weight = weight_array[((col("position") - 1) % len(weights)).cast("int")]
    first_word = (col("running_total") - col("source_size")).alias("first_word")
    return stored(
        sources.select("source", "source_size", weight.alias("weight"), first_word)
    )


def _with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until uncapped sources absorb the rest."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight, capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        stats = sources.agg(
            count_if(is_capped).alias("full_sources"),
            total("source_size").alias("size"),
            total(when(is_capped, col("source_size"))).alias("full_size"),
            # Sum as decimal so the result is deterministic regardless of the order of addition.
            F.sum(when(~is_capped, weight).cast("decimal(38,18)")).alias("open_weight"),
        ).first()
        if stats["full_sources"] == capped_count or not stats["open_weight"]:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        capped_count = stats["full_sources"]
        remaining_words = scale * stats["size"] - max_epochs * stats["full_size"]
        words_per_weight = max(
            words_per_weight, remaining_words / float(stats["open_weight"])
        )


def _find_cutoffs(keyed_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and the cutoff of its partial epoch, if any.

    The cutoff falls among the rows with this ``key`` and ``size``; each contributes ``words`` words.
    """
    sources = sources.withColumn("budget", F.round("target").cast("long")).withColumns(
        {
            "epochs": expr("budget div greatest(source_size, 1)"),
            "cut_word": expr("first_word + budget % greatest(source_size, 1)"),
        }
    )
    groups = keyed_sizes.filter("size > 0").groupBy("source", "key", "size").count()
    groups = groups.withColumn("unit_size", col("size") * col("count"))
    groups = with_running_total(
        groups, [asc_nulls_last("source"), "key", "size"], "unit_size"
    )

    groups, cutoff_col = left_join_as_struct(
        groups, sources.select("source", "cut_word"), {"source": col("source")}
    )
    remaining_words = col(cutoff_col)["cut_word"] - (
        col("running_total") - col("unit_size")
    )
    cutoffs = groups.filter(
        (remaining_words >= 0) & (remaining_words < col("unit_size"))
    ).select(
        "source",
        "key",
        "size",
        call_function("div", remaining_words, col("count")).alias("words"),
    )
    sources, cutoff_col = left_join_as_struct(
        sources, cutoffs, {"source": col("source")}
    )
    cutoff_fields = (
        col(cutoff_col)[field].alias(field) for field in ("key", "size", "words")
    )
    return sources.select("source", "source_size", "target", "epochs", *cutoff_fields)
