"""Detect PII by bootstrapping: learn context patterns from known PII and use them to find more.

Seeds are the email addresses, IP addresses, card and phone numbers from ``pii_spans``, plus access
keys with an issuer prefix. Candidates are all other tokens that look like an identifier. A pattern
is a cue word at a given distance from one of these instances, such as "account" two words before.
Patterns and instances form a bipartite graph that is scored iteratively: patterns from their
instances, and instances from their trusted patterns (based on Agichtein and Gravano, "Snowball",
2000). A high-confidence candidate is treated as PII wherever it appears, regardless of context.

Every step is a DataFrame join or aggregation using built-in functions. Aggregations combine map-side
before the shuffle, and joins run between materialised tables, whose skewed keys Spark splits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    inline,
    inline_outer,
    lit,
    lower,
    reverse,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.columns import total
from tillwise.llm.corpus import (
    left_join_as_struct,
    stored,
    stores_result,
    unique_column_name,
    with_text,
)
from tillwise.llm.expressions import find_matches
from tillwise.llm.pii_spans import (
    PII_FORMATS,
    PiiFormat,
    find_format_spans,
    redact_spans,
    with_covered_end,
)

# The documented formats of AWS, Google and GitHub keys, which often appear without a cue word.
_ACCESS_KEY_FORMAT = PiiFormat(
    "access_key",
    "A[IKS]|gh[opsur]_",
    r"\b(?:A[KS]IA[0-9A-Z]{16}|AIza[\w-]{35}|gh[opsur]_[A-Za-z0-9]{36})(?!\w)",
)

# Six or more letters, digits and inner separators, with at least one digit.
_CANDIDATE_FORMAT = PiiFormat(
    "identifier",
    "[0-9]",
    r"(?<![\w./-])(?=[A-Za-z_./-]*+[0-9])[A-Za-z0-9][\w./-]{4,}[A-Za-z0-9]",
)
_CUE_WORD = r"\p{L}+"
_CUES_BEFORE, _CUES_AFTER = 3, 1

# Keep pattern trust below 1 so that confidence decays with distance from the seeds.
_MAX_TRUST = 0.95


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting patterns and accepting instances.

    A pattern is trusted if the confidences of its distinct instances sum to at least ``min_support``
    and average at least ``min_confidence``. In addition, at least a ``min_specificity`` fraction of
    its cue's occurrences in the corpus must be next to an instance, which excludes words like "the".
    An instance is accepted at ``min_confidence`` or above. The ``seed_cues`` are trusted from the
    start when they directly precede an instance. Scoring stops when no new instances are found, or
    after ``max_steps`` iterations to limit semantic drift.
    """

    min_support: float = 3.0
    min_confidence: float = 0.6
    min_specificity: float = 0.1
    max_steps: int = 5
    seed_cues: tuple[str, ...] = (
        "password",
        "passwd",
        "secret",
        "token",
        "ssn",
        "iban",
        "passport",
    )


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig(), name: str = "spans"
) -> DataFrame:
    """Add an array column of PII spans (``kind``, ``start``, ``end``), sorted by start, then format.

    Bootstrapped matches have the kind ``identifier``; seeds are always included. Null or empty text
    has no spans. Rows with null or duplicate ids are searched like any other, and duplicate texts do
    not increase a pattern's support.
    """
    keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    df, pii_col = left_join_as_struct(
        docs, _find_pii_spans(docs, keys, bootstrap), keys
    )
    return df.withColumn(name, coalesce(col(pii_col)["spans"], array())).drop(pii_col)


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace ``find_personal_data`` spans with tags. All rows are preserved; null text stays null."""
    spans_col = unique_column_name(docs, "spans")
    annotated = find_personal_data(docs, bootstrap, spans_col)
    return with_text(annotated, redact_spans(col("text"), col(spans_col))).drop(
        spans_col
    )


def discover_identifiers(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Score the pattern-instance graph and return each accepted ``value`` with its ``confidence``."""
    edges = _build_candidate_edges(docs, mentions, bootstrap)
    seeds = stored(
        edges.filter("is_seed").select("value", lit(1.0).alias("confidence")).distinct()
    )
    accepted, count = seeds, seeds.count()
    for _ in range(bootstrap.max_steps):
        trusted_patterns = stored(_find_trusted_patterns(edges, accepted, bootstrap))
        evidence = edges.filter("not is_seed").join(
            trusted_patterns, ["cue", "distance"]
        )
        scored = evidence.groupBy("value").agg(F.max("trust").alias("confidence"))
        accepted = stored(
            seeds.unionByName(
                scored.filter(col("confidence") >= bootstrap.min_confidence)
            )
        )
        count, previous_count = accepted.count(), count
        if count == previous_count:
            break
    return accepted


@stores_result
def _find_pii_spans(
    docs: DataFrame, keys: dict[str, Column], bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the join ``keys`` and ``spans`` of the texts that contain PII."""
    mentions = docs.select(
        *(key.alias(field) for field, key in keys.items()), _extract_mentions("text")
    )
    mentions = stored(
        mentions.select(*keys, inline_outer("mentions")).filter("kind is not null")
    )

    matched = mentions.join(
        discover_identifiers(docs, mentions, bootstrap), "value", "left_semi"
    )
    accepted = mentions.filter("is_seed").unionByName(matched.filter("not is_seed"))
    sorted_spans = sort_array(collect_set(struct("start", "rank", "end", "kind")))
    output_spans = transform(
        sorted_spans,
        lambda span: struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return accepted.groupBy(*keys).agg(output_spans.alias("spans"))


def _extract_mentions(text_column: str) -> Column:
    """Extract the seeds and any candidates not contained in a seed, each with its context patterns."""
    text = col(text_column)

    def extract_patterns(span: Column) -> Column:
        before = reverse(find_matches(lower(span["before"]), _CUE_WORD))
        after = find_matches(lower(span["after"]), _CUE_WORD)

        def with_distances(cues: Column, count: int, sign: int) -> Column:
            return transform(
                F.slice(cues, 1, count),
                lambda cue, i: struct(
                    cue.alias("cue"), (sign * (i + 1)).alias("distance")
                ),
            )

        return concat(
            with_distances(before, _CUES_BEFORE, -1),
            with_distances(after, _CUES_AFTER, 1),
        )

    def is_seed(span: Column) -> Column:
        return span["kind"] != _CANDIDATE_FORMAT.kind

    def to_mention(span: Column) -> Column:
        span = span.withField("is_seed", is_seed(span)).withField(
            "patterns", extract_patterns(span)
        )
        return span.dropFields("before", "after", "covered")

    extra_spans = (
        fmt.find(text, rank)
        for rank, fmt in enumerate(
            (_ACCESS_KEY_FORMAT, _CANDIDATE_FORMAT), len(PII_FORMATS)
        )
    )
    spans = sort_array(concat(find_format_spans(text), *extra_spans))
    spans = F.filter(
        with_covered_end(spans), lambda s: is_seed(s) | (s["end"] > s["covered"])
    )
    return transform(spans, to_mention).alias("mentions")


def _is_seed_pattern(bootstrap: BootstrapConfig) -> Column:
    return (col("distance") == -1) & col("cue").isin(*bootstrap.seed_cues)


def _build_candidate_edges(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the distinct (pattern, instance) pairs for patterns that could become trusted."""
    edges = stored(
        mentions.select("value", "is_seed", inline("patterns"))
        .groupBy("cue", "distance", "value")
        .agg(F.max("is_seed").alias("is_seed"), F.count("*").alias("uses"))
    )
    patterns = edges.groupBy("cue", "distance").agg(
        F.sum("uses").alias("uses"), F.count("*").alias("instances")
    )
    vocabulary = docs.select(
        explode_outer(find_matches(col("text"), _CUE_WORD)).alias("word")
    )
    vocabulary = vocabulary.groupBy("word").count()
    vocabulary = vocabulary.groupBy(lower("word").alias("cue")).agg(
        F.sum("count").alias("count")
    )
    is_specific = (col("instances") >= bootstrap.min_support) & (
        col("uses") >= bootstrap.min_specificity * col("count")
    )
    eligible_patterns = patterns.join(vocabulary, "cue").filter(
        is_specific | _is_seed_pattern(bootstrap)
    )
    return stored(
        edges.join(stored(eligible_patterns), ["cue", "distance"], "left_semi").drop(
            "uses"
        )
    )


def _find_trusted_patterns(
    edges: DataFrame, accepted: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    # Decimal sums are order-independent, so the result is deterministic for patterns at a threshold.
    support = total(col("confidence").cast("decimal(7,6)")).cast("double")
    scored = (
        edges.join(accepted, "value", "left")
        .groupBy("cue", "distance")
        .agg(support.alias("support"), (support / F.count("*")).alias("mean"))
    )
    meets_thresholds = (col("support") >= bootstrap.min_support) & (
        col("mean") >= bootstrap.min_confidence
    )
    trust = (
        when(_is_seed_pattern(bootstrap), 1.0).when(meets_thresholds, col("mean"))
        * _MAX_TRUST
    )
    return scored.select("cue", "distance", trust.alias("trust")).filter(
        "trust is not null"
    )
