"""Quality rules whose thresholds adapt to each language and source. Built-in functions only.

A fixed cutoff that suits English prose rejects German compounds or a source full of code. Here each
signal is sketched per language and source, and a document fails when it lies far outside the
quartiles of its own group. Unlike a cut at a percentile, that rejects nothing in a clean group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm import quantiles
from tillhouse.llm.shuffles import ROW_KEY, wrap_rows_with_key, row_key, materialize
from tillhouse.operators.relational import join_null_safe
from tillhouse.operators.skew import join_lookup

GROUP_COLUMNS = ["lang", "source"]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_QUARTILES = {"q1": 0.25, "q3": 0.75}


@dataclass(frozen=True)
class QualityRule:
    """Bounds on the ratio of two counts of ``measure``."""

    name: str
    numerator: str
    denominator: str
    bounded_below: bool = False
    bounded_above: bool = True

    @property
    def value(self) -> Column:
        """The ratio, which is null for a document that has nothing to divide by."""
        return try_divide(self.numerator, self.denominator)

    def slack(self, usual: Column, reach: Column) -> Column:
        """How far chance may move a document's ratio from the ``usual`` one.

        A count varies by the root of what is expected, and by one at least. So one stray symbol
        doesn't fail a document among others that have none, and a longer text has less slack.
        """
        deviation = sqrt(greatest(usual * col(self.denominator), lit(1)))
        return try_divide(reach * deviation, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", bounded_below=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityRule(
        "letters", "n_letters", "word_chars", bounded_below=True, bounded_above=False
    ),
    QualityRule("capitals", "n_capitals", "n_letters"),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 3.0,
    min_group: int = 30,
) -> DataFrame:
    """Measure all documents, learn thresholds from them, and give each row its verdict.

    The result has the columns of ``measure`` and ``apply_thresholds``. A null or empty text has no
    words and fails the base rules. A null language or source is a group of its own. Every row is
    judged, also with a null or repeated id, and equal rows get equal verdicts. Texts are read
    whole, and an empty table gives an empty result.
    """
    measured = materialize(measure(docs))
    thresholds = learn_thresholds(
        build_metric_sketches(measured, rules), rules, reach, min_group
    )
    return apply_thresholds(measured, thresholds, rules)


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """The rows that ``judge_quality`` keeps under ``options``, with all their columns unchanged."""
    kept = evaluate_quality(docs, **options).filter("kept")
    kept = kept.select(struct(*ROW_KEY, *GROUP_COLUMNS).alias("key"))
    return (
        wrap_rows_with_key(docs, *GROUP_COLUMNS)
        .join(kept, "key", "left_semi")
        .select("row.*")
    )


def measure(docs: DataFrame) -> DataFrame:
    """The counts behind the rules, per row and without a shuffle.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts
    the words inside any eight-word window that the text has twice. ``base_failed`` marks texts that
    are too short or too repetitive in any language.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    spaced = regexp_replace(text, r"[\x09-\x0D]", " ")
    split = docs.select(
        "doc_id",
        *GROUP_COLUMNS,
        *row_key(),
        array_remove(F.split(spaced, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("packed", concat_ws("", "words"))
    # Character classes are slow to match, so they only see what isn't a space or one of a to z.
    others = regexp_extract_all("packed", lit("[^a-z]+"), 0)
    split = split.withColumn("others", concat_ws("", others))
    counts = {
        "n_words": size("words"),
        "word_chars": length("packed"),
        "n_symbols": regexp_count("others", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _bind(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_letters": length("packed") - regexp_count("others", lit(r"[^\p{L}\p{M}]")),
        "n_capitals": regexp_count("others", lit(r"\p{Lu}")),
    }
    measured = split.select(
        "doc_id",
        *GROUP_COLUMNS,
        *ROW_KEY,
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return measured.withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)


def build_metric_sketches(
    measured: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """A quantile sketch per group and ``rule``, over all documents that pass the base rules.

    The union of such tables, say of several crawls, is again a valid input of ``learn_thresholds``.
    """
    signals = (struct(lit(r.name).alias("rule"), r.value.alias("value")) for r in rules)
    values = measured.filter("NOT base_failed").select(
        *GROUP_COLUMNS, inline(array(*signals))
    )
    return quantiles.build_sketch(values, [*GROUP_COLUMNS, "rule"], "value")


def learn_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 3.0,
    min_group: int = 30,
) -> DataFrame:
    """Per group and rule, the ``low`` and ``high`` bound, ``reach`` spreads beyond the quartiles.

    A group of fewer than ``min_group`` documents takes the merged sketches of its language, or else
    of the corpus. A bound that a rule doesn't have is null. The spread is the range from ``q1`` to
    ``q3``, which are given with the ``reach`` to work out each document's slack.
    """
    sketches = materialize(sketches)

    def quartiles(keys: list[str], name: str) -> DataFrame:
        found = quantiles.estimate_quantiles(sketches, keys, _QUARTILES)
        trusted = lit(keys == ["rule"]) | (col("n") >= min_group)
        return found.select(*keys, when(trusted, struct(*_QUARTILES)).alias(name))

    groups = quartiles([*GROUP_COLUMNS, "rule"], "own")
    for keys, name in ((["lang", "rule"], "language"), (["rule"], "corpus")):
        groups = join_null_safe(groups, quartiles(keys, name), keys, "inner")

    chosen = coalesce("own", "language", "corpus")
    rule = col("rule")
    margin = reach * (chosen["q3"] - chosen["q1"])
    has_low = rule.isin([r.name for r in rules if r.bounded_below])
    has_high = rule.isin([r.name for r in rules if r.bounded_above])
    return groups.select(
        *GROUP_COLUMNS,
        "rule",
        when(has_low, chosen["q1"] - margin).alias("low"),
        when(has_high, chosen["q3"] + margin).alias("high"),
        *(chosen[name].alias(name) for name in _QUARTILES),
        lit(reach).alias("reach"),
    )


def apply_thresholds(
    measured: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``, with the bounds widened by each document's ``Rule.slack``.

    A value on a bound passes, as does one without bounds.
    """
    learnt = struct("low", "high", *_QUARTILES, "reach")
    bounds = map_from_entries(collect_list(struct("rule", learnt)))
    by_group = materialize(
        thresholds.groupBy(*GROUP_COLUMNS).agg(bounds.alias("bounds"))
    )
    joined = join_lookup(measured, by_group, GROUP_COLUMNS, "row_id", "left")

    def failure(rule: QualityRule) -> Column:
        own = try_element_at("bounds", lit(rule.name))
        low = own["low"] - rule.slack(own["q1"], own["reach"])
        high = own["high"] + rule.slack(own["q3"], own["reach"])
        return when((rule.value < low) | (rule.value > high), rule.name)

    failed = array_compact(array(*map(failure, rules)))
    return joined.select(*measured.columns, failed.alias("failed_rules")).withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _count_repeated_words(words: Column) -> Column:
    hashes = _window_hashes(words)

    def covered(windows: Column) -> Column:
        placed = transform(
            windows, lambda h, at: struct(h.alias("hash"), at.alias("at"))
        )
        repeated = _bind(sort_array(placed), _duplicate_window_starts)
        all_different = size(array_distinct(windows)) == size(windows)
        return when(all_different, 0).otherwise(_bind(repeated, _count_covered_words))

    return when(size(words) > REPEAT_WINDOW, _bind(hashes, covered)).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """A hash of each whole window of ``words``, built from parts of doubling length."""

    def widened(parts: Column, step: int) -> Column:
        later = F.slice(parts, step + 1, size(parts))
        return zip_with(parts, later, lambda left, right: xxhash64(left, right))

    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes = _bind(hashes, partial(widened, step=step))
        width += step
    return F.slice(hashes, 1, size(words) - REPEAT_WINDOW + 1)


def _duplicate_window_starts(ordered: Column) -> Column:
    def has_twin(window: Column, index: Column) -> Column:
        before, after = (get(ordered, index + step)["hash"] for step in (-1, 1))
        return (window["hash"] == before) | (window["hash"] == after)

    return sort_array(F.filter(ordered, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    def newly_covered(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

    return aggregate(
        transform(starts, newly_covered), lit(0), lambda total, n: total + n
    )


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
