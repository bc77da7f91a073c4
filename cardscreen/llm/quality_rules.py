"""Document quality by weak supervision: rules vote or abstain, none has a veto.

Each rule looks at one measure of the text, such as the share of symbols or of
repeated phrases. How far a rule can be trusted is estimated from how the rules
agree over all documents; the verdict is the resulting probability of good
quality. Only texts that are too short or mostly repetition are rejected outright.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.llm.arrays import bind
from cardscreen.llm.weak_labels import Reliability, fit, probability, vote_patterns
from cardscreen.plans.store import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

#: Measure, and the bounds up to which a rule votes good and from which it votes bad.
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "other_than_letters": (0.1, 0.2),
    "repeated_share": (0.2, 0.4),
    "repeated_lines_share": (0.1, 0.5),
    "capitals_share": (0.2, 0.5),
    "word_length_off": (3.0, 6.0),
}
#: A bad text fails only some of the rules.
BELIEF = Reliability(0.8, tuple((0.995, 0.75) for _ in RULES))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    def marked(windows: Column) -> Column:
        # Sorted by hash, then place: a window is repeated if a neighbour has its hash.
        return bind(F.size(windows), lambda n: F.array_sort(F.transform(
            F.filter(F.sequence(F.lit(0), n - 1), lambda i:
                     ((i > 0) & (windows[F.greatest(i - 1, F.lit(0))]["h"] == windows[i]["h"]))
                     | ((i < n - 1) & (windows[F.least(i + 1, n - 1)]["h"] == windows[i]["h"]))),
            lambda i: windows[i]["at"])))

    def covered(places: Column) -> Column:
        # Each window covers three words, or fewer up to where the next one starts.
        return F.when(F.size(places) == 0, 0).otherwise(3 + F.aggregate(
            F.sequence(F.lit(1), F.greatest(F.size(places) - 1, F.lit(1))), F.lit(0),
            lambda sum_, i: sum_ + F.when(i < F.size(places), F.least(
                F.lit(3), places[F.least(i, F.size(places) - 1)] - places[i - 1])).otherwise(0)))

    windows = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("at"))))
    return F.when(F.size(words) < 3, 0).otherwise(bind(windows, lambda w: bind(marked(w), covered)))


def measures(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, the columns ``more`` and the counts that the rules use. A null text has no words.

    Marks count as letters: many scripts write vowels as marks.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))

    def count(words: Column) -> Column:
        return bind(F.array_join(words, ""), lambda solid: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(solid).cast("long").alias("word_chars"),
            (F.length(solid) - F.length(F.regexp_replace(solid, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(solid, r"[^\p{L}\p{M}]+", "")).cast("long").alias("n_letters"),
            F.length(F.regexp_replace(solid, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
            _repeated_words(words).cast("long").alias("n_repeat_words")))

    return (docs.select(
        "doc_id", *more, bind(F.array_remove(F.split(text, SPACE), ""), count).alias("m"),
        bind(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"))
        .select("doc_id", *more, "m.*", "l.*"))


def _votes() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    value = {
        "symbols_per_word": F.col("n_symbols") / n,
        "other_than_letters": 1 - F.col("n_letters") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeated_share": F.col("n_repeat_words") / n,
        "repeated_lines_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "capitals_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "word_length_off": F.abs(F.col("word_chars") / n - 5.5),
    }
    return {name: F.when(value[name] <= good, 1).when(value[name] >= bad, -1).otherwise(0)
            for name, (good, bad) in RULES.items()}


def judge(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """Per document: the measures, ``base_failed``, ``p_good`` and ``kept``.

    ``with_rows`` adds the whole input row as the struct ``row``, so that a filter needs
    no join to get its texts back.

    Each row is judged, repeated ones too. ``base_failed`` marks texts of under
    50 words and texts of which over half the words are in repeated phrases; they
    are never kept. All others are kept if they are more likely good than bad.
    """
    measured = measures(docs.withColumn("row", F.struct("*")), "row") if with_rows else measures(docs)
    votes = materialize(measured.withColumns(_votes()), "votes")
    rules = list(RULES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    reliability = fit(vote_patterns(votes.filter(~failed), rules), BELIEF)
    return (votes.withColumn("p_good", probability(rules, reliability)).drop(*rules)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))
