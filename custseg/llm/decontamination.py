"""Find documents that hold benchmark questions, also with other numbers, units or names in them.

Texts become templates: numbers, units behind numbers and capitalised names inside sentences turn
into typed placeholders, letter case and punctuation go. Windows of template words are hashed and
joined with those of the benchmark. A window that matches is a copy only if its slots are
consistent: the same original value is replaced by the same value everywhere in it. One changed
value thus clears the windows that it contradicts, and no others.

Whether a word looks like a name or a unit depends on letter case and on what stands before it, so
windows are also compared with placeholders for numbers only. A copy that is the same word for word is
then always found. Windows of little else than values must agree in the values.

Each window of a copy holds a shorter one that starts at a multiple of a few words. Only documents
that share such a shorter window with the benchmark are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custseg.llm.scratch import Scratch

#: Template words in a window; an item with fewer words is one window.
WINDOW = 10
#: Words of a window that must not be placeholders, or its values count.
LITERAL = 5
#: Bytes of benchmark windows that may be sent to every executor; beyond it, Spark shuffles both sides.
BROADCAST_BYTES = 32 << 20
KEY_BYTES = 64

#: White space between words, with signs that stand alone.
SPACE = r"(?:^|[\s\x0B]++)(?:[\p{P}\p{S}]++(?:[\s\x0B]++|$))*+"
NUMBER, UNIT, NAME = "⟨n⟩", "⟨u⟩", "⟨p⟩"
UNITS = (
    "km m cm mm miles? feet foot ft inch(?:es)? kg g mg lbs? pounds? ounces? tons? l ml lit(?:er|re)s? gallons? "
    "seconds? minutes? hours? days? weeks? months? years? dollars? euros? cents? percent degrees?"
)


def spaced(text: Column) -> Column:
    """The words of a text with one space between them; signs that stand alone are no words."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "))


def exact_words(text: Column) -> Column:
    """Words in lower case with their values; of all signs, only those inside numbers stay."""
    return F.split(F.lower(F.regexp_replace(spaced(text), r"(?<!\d)[\p{P}\p{S}]+|[\p{P}\p{S}]+(?!\d)", "")), " ")


def number_words(text: Column) -> Column:
    """Words in lower case with a placeholder for each number."""
    return plain_words(F.regexp_replace(spaced(text), r"\d+(?:[.,:]\d+)*", NUMBER))


def template_words(text: Column) -> Column:
    """Words in lower case with placeholders for numbers, units behind them, and names."""
    text = F.regexp_replace(spaced(text), r"\d+(?:[.,:]\d+)*", NUMBER)
    text = F.regexp_replace(text, f"(?<={NUMBER}) (?i:{'|'.join(UNITS.split())})(?![^ .,;:!?])", f" {UNIT}")
    return plain_words(F.regexp_replace(text, r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}+", NAME))


def plain_words(text: Column) -> Column:
    """Words between single spaces, without letter case and signs other than those of placeholders."""
    return F.split(F.lower(F.regexp_replace(text, r"[\p{P}\p{S}&&[^⟨⟩]]+", "")), " ")


#: The forms in which windows are compared.
FORMS = {"named": template_words, "plain": number_words, "exact": exact_words}


def literals(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: ~w.contains("⟨")))


def starts(words: Column, size: Column, step: Column) -> Column:
    """Places from 0 on, `step` apart, where a window of `size` words fits."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size, step)).otherwise(F.expr("cast(array() as array<int>)"))


def window_keys(words: Column, size: Column, step: Column) -> Column:
    return F.transform(starts(words, size, step), lambda at: F.xxhash64(F.slice(words, at + 1, size)))


def part_size(size: Column) -> Column:
    """Words of the shorter windows. They start `size - part_size(size) + 1` words apart, so each
    window of `size` words holds one of them."""
    return F.floor(size * 2 / 3).cast("int") + 1


def benchmark_items(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """`item`, the words in each form, the window `size`, `pattern` and `mark`.

    `pattern` has a number for each word: 0, or for a slot the place where its value comes first.
    Items with the same `mark` have the same copies.
    """
    rows = benchmark.select(F.col(item).alias("item"), *(form(F.col(text)).alias(name) for name, form in FORMS.items()))
    rows = rows.where("exact[0] <> ''").withColumn("size", F.least(F.lit(WINDOW), F.size("exact")))
    first = F.transform("exact", lambda word: F.array_position("exact", word))
    pattern = F.zip_with("named", first, lambda word, place: F.when(word.contains("⟨"), place).otherwise(0))
    vague = F.exists(
        starts(F.col("named"), F.col("size"), F.lit(1)),
        lambda at: literals(F.slice("named", at + 1, F.col("size"))) < F.least(F.lit(LITERAL), "size"),
    )
    words = F.when(vague, F.col("exact")).otherwise(F.col("named"))
    return rows.withColumn("pattern", pattern).withColumn("mark", F.xxhash64(words, "pattern"))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """`form`, `window`, `size`, `mark`, `item_at`: the different windows of all items."""
    rows = items.withColumn("item_at", F.explode(starts(F.col("exact"), F.col("size"), F.lit(1))))
    cut = {name: F.slice(name, F.col("item_at") + 1, F.col("size")) for name in FORMS}
    as_form = {name: F.struct(F.lit(name).alias("form"), window.alias("window")) for name, window in cut.items()}
    enough = {name: literals(window) >= F.least(F.lit(LITERAL), "size") for name, window in cut.items()}
    wanted = F.array(
        F.when(enough["named"], as_form["named"]),
        F.when(enough["plain"], as_form["plain"]).otherwise(as_form["exact"]),
    )
    rows = rows.select(F.explode(F.array_compact(wanted)).alias("wanted"), "size", "mark", "item_at")
    return rows.select("wanted.*", "size", "mark", "item_at").distinct()


def sent_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() * KEY_BYTES <= BROADCAST_BYTES else rows


def contaminated(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """One row per document that holds a benchmark passage: `key`, `items` (ids), `n_windows`.

    Null and empty texts match nothing, and an empty benchmark gives an empty result. `items` are all
    that the passages can be copies of. Rows without an id are not reported; rows with the same id
    count as one document. Other columns are not used.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = scratch.keep(benchmark_items(benchmark, item, "text"))
    asked = scratch.keep(benchmark_windows(items))
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    kinds = [(row["form"], F.lit(row["size"])) for row in asked.select("form", "size").distinct().collect()]
    if not kinds:
        return docs.select(F.col("id").alias(key), F.array(F.lit(0)).alias("items"), F.lit(0).cast("long").alias("n_windows")).limit(0)

    part = part_size(F.col("size"))
    parts = scratch.keep(asked.select(F.explode(window_keys(F.col("window"), part, F.lit(1))).alias("key")).distinct())
    keys = F.concat(*(window_keys(F.col(form), part_size(size), size - part_size(size) + 1) for form, size in kinds))
    forms = [FORMS[form](F.col("text")).alias(form) for form in sorted({form for form, _ in kinds})]
    # An inner explode would work out all words once more, to leave out empty arrays beforehand.
    near = docs.select("id", *forms).select("id", F.explode_outer(keys).alias("key"))
    near = scratch.keep(near.join(sent_if_small(parts), "key", "left_semi").select("id").distinct())
    texts = docs.join(near, "id").select("id", *(form(F.col("text")).alias(name) for name, form in FORMS.items()))
    texts = scratch.keep(texts)

    wanted = sent_if_small(asked.select(F.xxhash64("window").alias("key"), "size", "mark", "item_at"))
    found = None
    for form, size in kinds:
        own = texts.select("id", F.posexplode(window_keys(F.col(form), size, F.lit(1))).alias("at", "key"))
        found = own if found is None else found.union(own)
    matches = found.join(wanted, "key").groupBy("id", "mark", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.first("size").alias("size"), F.collect_set("at").alias("windows")
    )
    alike = items.groupBy("mark").agg(F.collect_set("item").alias("items"), F.first("pattern").alias("pattern"))

    def consistent(at: Column) -> Column:
        was, now = F.slice("pattern", at - F.col("shift") + 1, F.col("size")), F.slice("exact", at + 1, F.col("size"))
        filled = F.filter(F.arrays_zip(was.alias("was"), now.alias("now")), lambda slot: slot["was"] > 0)
        return F.size(F.array_distinct(filled)) == F.size(F.array_distinct(F.transform(filled, lambda slot: slot["was"])))

    return (
        matches.join(texts.select("id", "exact"), "id")
        .join(alike, "mark")
        .withColumn("windows", F.filter("windows", consistent))
        .where(F.size("windows") > 0)
        .groupBy(F.col("id").alias(key))
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).cast("long").alias("n_windows"),
        )
    )
