"""Turn records of differing layout into chat turns, and turns into training text.

Each record has a fingerprint: the hash of its nested field paths, as far as any layout knows them. A
layout is chosen once for each different fingerprint; the fingerprint of a record then selects the
declarative mapping that says where its turns are. Formatted texts mark turns with control strings;
the same strings inside a text are escaped, so every text can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<turn: bigint, role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """`paths` are the fields that make the layout; `turns` is SQL over the variant `record`."""

    name: str
    paths: tuple[str, ...]
    turns: str


def field(path: str, kind: str = "string") -> str:
    return f"try_variant_get(record, '$.{path}', '{kind}')"


def fixed(*turns: tuple[str, str]) -> str:
    """Turns at fixed places of a record."""
    return "array(" + ", ".join(f"struct({i}L, '{role}', {text})" for i, (role, text) in enumerate(turns)) + ")"


def listed(path: str, role: str, text: str) -> str:
    """Turns in a list of messages."""
    messages = field(path, f"array<struct<{role}: string, {text}: string>>").replace(f"<{role}", f"<`{role}`")
    return f"transform({messages}, (m, i) -> struct(cast(i as bigint), m.`{role}`, m.{text}))"


LAYOUTS = (
    Layout("turn", ("turn", "role", "text"), f"array(struct({field('turn', 'bigint')}, {field('role')}, {field('text')}))"),
    Layout("messages", ("messages[0].role", "messages[0].content"), listed("messages", "role", "content")),
    Layout("from_value", ("conversations[0].from", "conversations[0].value"), listed("conversations", "from", "value")),
    Layout("prompt", ("prompt", "completion"), fixed(("user", field("prompt")), ("assistant", field("completion")))),
    Layout("prompt_response", ("prompt", "response"), fixed(("user", field("prompt")), ("assistant", field("response")))),
    Layout("instruction", ("instruction", "output"), fixed(("user", field("instruction")), ("assistant", field("output")))),
    Layout(
        "instruction_input",
        ("instruction", "input", "output"),
        fixed(("user", f"concat_ws('\\n\\n', {field('instruction')}, {field('input')})"), ("assistant", field("output"))),
    ),
)
#: Roles that other layouts name differently.
ROLES = {"human": "user", "gpt": "assistant"}


def fingerprint(paths: Column) -> Column:
    """Hash of an array of field paths, whatever their order."""
    return F.xxhash64(F.array_sort(paths))


def present_paths(layouts: tuple[Layout, ...]) -> Column:
    """The field paths of a record that any layout knows; others do not matter, null values do count."""
    known = sorted({path for layout in layouts for path in layout.paths})
    has = [F.when(F.expr(f"try_variant_get(record, '$.{path}', 'variant') is not null"), F.lit(path)) for path in known]
    return F.array_compact(F.array(*has))


def best_layout(paths: list[str], layouts: tuple[Layout, ...]) -> Layout | None:
    """The layout with the most paths of those that are all there, the first of equals."""
    fitting = [layout for layout in layouts if set(layout.paths) <= set(paths)]
    return max(fitting, key=lambda layout: len(layout.paths), default=None)


def canonical_turns(records: DataFrame, key: str, record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`key`, `layout`, `turn`, `role`, `text` for every turn of the records (a variant each).

    A null text is empty, a null role too. A record of unknown layout gives one row with a null
    `layout`, so that it can be found; a known one with an empty list gives none. The records are read
    twice, first for their different fingerprints, of which the known paths allow a limited number.
    """
    rows = records.select(F.col(key), record.alias("record"))
    paths = present_paths(layouts)
    marks: dict[Layout | None, list[int]] = {}
    for mark, found in rows.select(fingerprint(paths), paths).distinct().collect():
        marks.setdefault(best_layout(found, layouts), []).append(mark)
    rows = rows.withColumn("mark", fingerprint(paths))
    name, turns = F.lit(None).cast("string"), F.expr(f"cast(array(null) as {TURNS})")
    for layout in layouts:
        fits = F.col("mark").isin(marks.get(layout, []))
        name = F.when(fits, layout.name).otherwise(name)
        turns = F.when(fits, F.expr(f"cast({layout.turns} as {TURNS})")).otherwise(turns)
    rows = rows.select(key, name.alias("layout"), F.explode(turns).alias("said"))
    role = F.coalesce("said.role", F.lit(""))
    for other, usual in ROLES.items():
        role = F.when(F.col("said.role") == other, usual).otherwise(role)
    return rows.select(key, "layout", "said.turn", role.alias("role"), F.coalesce("said.text", F.lit("")).alias("text"))


#: Marks of a turn in formatted text.
ROLE_MARK, TEXT_MARK, END_MARK = "<|role|>", "<|text|>", "<|end|>"
#: Control strings of these and other chat formats: an opening character and what follows it.
CONTROL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>)"


def escaped(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, more if there are some."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def formatted(turns: DataFrame, key: str) -> DataFrame:
    """One row per conversation: `segments`, its formatted text in order, cut where the loss begins
    or ends: `text` and `loss` (true for what the assistant says). Joined, they are the whole text.

    Turns follow their number, null first; equal numbers are ordered by role and text.
    """
    said = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    pieces = F.transform(
        "said",
        lambda t: F.array(
            F.struct(F.concat(F.lit(ROLE_MARK), escaped(t["role"]), F.lit(TEXT_MARK)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END_MARK).alias("text"), F.lit(False).alias("loss")),
        ),
    )
    return turns.groupBy(key).agg(said.alias("said")).select(key, F.flatten(pieces).alias("segments"))


def read_back(text: Column) -> Column:
    """The turns of a formatted text, as an array of `role` and `text`."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.substring_index(F.substring_index(t, TEXT_MARK, 1), ROLE_MARK, -1)).alias("role"),
            unescaped(F.substring_index(t, TEXT_MARK, -1)).alias("text"),
        ),
    )
