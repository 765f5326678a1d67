"""Quality rules for texts, applied as a cascade that stops at the first rule that rejects.

Each rule is run on a sample first. The rules are then ordered by how many texts they reject for
the time they take, so most bad texts never reach the slow rules. The order changes the cost only:
a text is kept if no rule rejects it.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that rules are timed on, about, and how often; the shortest time counts.
SAMPLE_TEXTS, TIMINGS = 2000, 3
SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Rule:
    """Rejects a text where the SQL condition holds; it may use `text` and the measures."""

    name: str
    rejects: str


#: Fewest words, and the most of them, in per cent, that may lie in repeated three-word windows.
BASE = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
RULES = (
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > size(split(text, '\\n'))"),
    Rule("mostly_capitals", r"2 * length(regexp_replace(text, '[^\\p{Lu}]+', '')) > word_chars"),
    Rule("few_letters", r"2 * length(regexp_replace(text, '[^\\p{L}]+', '')) < word_chars"),
    Rule("shouting", "5 * (length(text) - length(replace(text, '!', ''))) > n_words"),
)


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measured(docs: DataFrame, text: str) -> DataFrame:
    """`docs` with the measures that rules use; white space is blank and the characters 9 to 13."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(without(line, SPACES)) > 0)
    window = F.transform(
        F.sequence(F.lit(0), F.col("n_words") - 3),
        lambda i: F.xxhash64(F.get("__words", i), F.get("__words", i + 1), F.get("__words", i + 2)),
    )
    places = F.array_sort(F.transform("__keys", lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

    def key(i: Column) -> Column:
        return F.get("__places", i)["key"]

    # In key order, a window is repeated if a neighbour has the same key.
    starts = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("__places") - 1), lambda i: key(i).eqNullSafe(key(i + 1)) | key(i).eqNullSafe(key(i - 1))),
        lambda i: F.get("__places", i)["at"],
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))
    some = F.size(F.array_distinct("__keys")) < F.size("__keys")
    return (
        docs.withColumn("__words", F.filter(F.split(whole, SPACE), lambda w: w != ""))
        .withColumns(
            {
                "n_words": F.size("__words"),
                "word_chars": F.length(without(whole, SPACES)).cast("long"),
                "n_symbols": (F.length(whole) - F.length(without(whole, "#*$%&|<>"))).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            }
        )
        .withColumn("__keys", F.when(F.col("n_words") >= 3, window))
        .withColumn("__places", F.when(some, places))
        .withColumn("n_repeat_words", F.when(F.col("__places").isNotNull(), covered).otherwise(0).cast("long"))
        .withColumn("n_words", F.col("n_words").cast("long"))
        .drop("__words", "__keys", "__places")
    )


def ordered(sample: DataFrame, rules: tuple[Rule, ...]) -> list[Rule]:
    """The rules by rejected texts for the time they take on a sample, best first.

    Times are compared as powers of two, so that small differences do not change the order.
    """
    sample = sample.persist()

    def run(condition: str) -> tuple[int, float]:
        times = []
        for _ in range(TIMINGS):
            began = time.perf_counter()
            count = sample.agg(F.count_if(F.expr(condition))).first()[0]
            times.append(time.perf_counter() - began)
        return count, min(times)

    try:
        idle = min(run("text is null")[1] for _ in range(2))
        found = {rule: run(rule.rejects) for rule in rules}
    finally:
        sample.unpersist()
    gain = {rule: rejected / 2 ** round(math.log2(max(seconds - idle, 0.01))) for rule, (rejected, seconds) in found.items()}
    return sorted(rules, key=gain.get, reverse=True)


def with_verdicts(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with the measures, `base_failed` and `kept`, which do not depend on the order of the rules.

    Null and empty texts have no words and fail. Columns of `docs` that are named like a result are
    replaced; repeated rows are judged one by one.
    """
    results = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"}
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in results])
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))
    sample = measured(docs.select(F.col(text).alias("text")).sample(share, seed=1), "text")
    failed = F.expr(BASE)
    kept = F.when(failed, False)
    for rule in ordered(sample, rules):
        kept = kept.when(F.expr(rule.rejects.replace("text", f"`{text}`") if text != "text" else rule.rejects), False)
    return measured(docs, text).withColumns({"base_failed": failed, "kept": kept.otherwise(True)})
