"""The text operators against brute force, on rows made up for these tests."""

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custseg.llm import bpe, chat, hosts, jaccard, sharding
from custseg.llm.decontamination import contaminated
from custseg.llm.jaccard import similarity_classes
from custseg.llm.quality_rules import with_verdicts
from custseg.llm.repeats import remove_repeats
from custseg.llm.sharding import shards_by_size

DOCS = "doc_id long, text string, N_WORDS string, shard string"


def texts() -> dict[int, str | None]:
    rng = random.Random(4)
    vocabulary = [a + b for a in "bcdfgklm" for b in ("a", "en", "oro", "éx")]
    base = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(8)]
    made: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "one two", 5: "ONE  two"}
    for i, text in enumerate(base * 4):
        words = text.split()
        for _ in range(i // 8):
            words[rng.randrange(80)] = rng.choice(vocabulary)
        made[10 + i] = " ".join(words)
    made[60] = base[0] + "\n" + base[1] + "\x0b" + base[0]
    made[61] = " ".join(rng.choices(vocabulary, k=20_000))
    return made


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts().items()], DOCS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats(docs):
    seen = Counter(" ".join(w[i : i + 35]) for t in texts().values() for w in [words(t)] for i in range(len(w) - 34))
    for row in remove_repeats(docs).collect():
        own = words(texts()[row["doc_id"]])
        gone = {j for i in range(len(own) - 34) if seen[" ".join(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert row["kept_text"] == " ".join(w for i, w in enumerate(own) if i not in gone)


@pytest.mark.parametrize("group", [256, 3])
def test_similarity_classes(docs, monkeypatch, group):
    monkeypatch.setattr(jaccard, "GROUP", group)
    sets = {}
    for i, text in texts().items():
        own = words((text or "").lower())
        sets[i] = {tuple(own[j : j + 5]) for j in range(max(1, len(own) - 4))} if own else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if at == high else at for i, at in label.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_classes(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_shards(docs):
    rows = shards_by_size(docs.where("doc_id <> 61"), shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(set(texts()) - {61})
    sizes, slots = Counter(), {}
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 2 * max(r["size"] for r in rows)


def test_shards_keep_ranges_that_are_not_sampled(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGES", 16)
    monkeypatch.setattr(sharding, "DRAWS", 2)
    rows = [(i, "the same text " * 20 if i % 3 == 0 else f"text {i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = shards_by_size(docs, shards=32).collect()
    assert sorted(r["doc_id"] for r in shards) == [*range(3000)]


def test_long_texts_are_cut_between_words(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder = tokenizers.Tokenizer.from_file(path), bpe.Encoder(bpe.Vocabulary.read(path))
    monkeypatch.setattr(bpe, "PART_CHARS", 7)
    monkeypatch.setattr(bpe, "MERGED_BYTES", 5)
    text = "it's  12 \n\n\tmany  words,   <|endoftext|>  and-one-without-any-white-space \u3000 é\x85 " * 5
    for one in (text, " ", "", "   a", "abcdefghijklmnop"):
        assert encoder.encode(pa.array([one]))[0].as_py() == library.encode(one, add_special_tokens=False).ids


def test_tokens_equal_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    own = {**texts(), 70: "aaaaaaa <|endoftext|>  b\x1c \x85 ½ 12’s it's\n\n "}
    rows = docs.sparkSession.createDataFrame([*own.items()], "doc_id long, text string")
    vocabulary = bpe.Vocabulary.read(path)
    apart, together = bpe.decode(bpe.encode(rows, vocabulary), vocabulary), bpe.encode_and_decode(rows, vocabulary)
    assert sorted(map(str, apart.collect())) == sorted(map(str, together.collect()))
    for row in together.collect():
        text = own[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_benchmark_copies_with_other_values(spark):
    item = "a train leaves the town at 7 km from Paris and returns to Paris after 7 hours with many tired people"
    rows = [
        (1, "before it " + item.upper()),
        (2, item.replace("7", "12").replace("Paris", "Rome") + " after it"),
        (3, item.replace("from Paris", "from Rome")),
        (4, "a text about nothing in particular that goes on for a while without any question"),
        (5, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (8, None)], "item_id long, text string")
    got = {r["doc_id"]: r["items"] for r in contaminated(docs, benchmark).collect()}
    assert got == {1: [9], 2: [9], 3: [9]}
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def copies(spark, items: list[str], texts: list[str]) -> dict[int, list[int]]:
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    return {r["doc_id"]: r["items"] for r in contaminated(docs, benchmark).collect()}


def brute_force_copies(items: list[list[str]], texts: list[list[str]]) -> dict[int, list[int]]:
    """Copies in texts of plain words, numbers, `km` and capitalised names, by comparing all windows."""

    def template(words: list[str], typed: bool) -> list[str]:
        kinds = []
        for i, word in enumerate(words):
            before = words[i - 1] if i else "1"
            unit = typed and word == "km" and i > 0 and before.isdigit()
            after_word = not before.isdigit() and kinds[-1:] != ["<u>"]
            name = typed and word.istitle() and after_word
            kinds.append("<n>" if word.isdigit() else "<u>" if unit else "<p>" if name else word.lower())
        return kinds

    found: dict[int, list[int]] = {}
    for at, text in enumerate(texts):
        for number, item in enumerate(items):
            size = min(10, len(item))
            slots = [kind.startswith("<") for kind in template(item, True)]
            forms = [(template(item, typed), template(text, typed)) for typed in (True, False)]
            exact = [word.lower() for word in item], [word.lower() for word in text]
            for i in range(len(item) - size + 1):
                few = [sum(not w.startswith("<") for w in own[i : i + size]) < min(5, size) for own, _ in forms]
                compared = [forms[0]] * (not few[0]) + [exact if few[1] else forms[1]]
                for j in range(len(text) - size + 1):
                    pairs = {(a, b) for a, b, slot in zip(exact[0][i:], exact[1][j : j + size], slots[i : i + size], strict=False) if slot}
                    if len(pairs) == len({a for a, _ in pairs}) and any(a[i : i + size] == b[j : j + size] for a, b in compared):
                        found.setdefault(at, []).append(number)
    return {at: sorted(set(numbers)) for at, numbers in found.items()}


def test_benchmark_copies_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = "we go to see him at Rome Paris Oslo 7 12 30 7 km km old new red".split()
    items = [rng.choices(vocabulary, k=rng.randint(4, 30)) for _ in range(25)]
    texts = []
    for _ in range(60):
        text = [*rng.choice(items)]
        for _ in range(rng.randint(0, 3)):
            old, new = rng.choice(vocabulary), rng.choice(vocabulary)
            every = rng.random() < 0.5
            text = [new if word == old and (every or rng.random() < 0.5) else word for word in text]
        texts.append(rng.choices(vocabulary, k=5) + text + rng.choices(vocabulary, k=5))
    want = brute_force_copies(items, texts)
    assert copies(spark, [*map(" ".join, items)], [*map(" ".join, texts)]) == want and 20 < len(want) < 60


def test_one_changed_value_does_not_clear_a_copy(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(49)]
    item = " ".join([*words[:10], "7", *words[10:40], "7", *words[40:]])
    assert copies(spark, [item], [item.replace("7", "8", 1), " ".join(item.split()[:20]), item]) == {0: [0], 1: [0], 2: [0]}


def test_benchmark_items_that_share_a_template(spark):
    items = [f"Tom buys 3 pens and {n} books at the shop in town" for n in (3, 5)]
    assert copies(spark, items, ["So " + items[1], items[0].replace("3", "8")]) == {0: [1], 1: [0, 1]}


def test_benchmark_items_of_few_words_or_behind_a_sign(spark):
    items = ["What is 17 times 23?", "- Which river runs through the old town of the king?"]
    texts = ["Say: what is 17 times 23?", "What is 18 times 23?", "They ask: " + items[1], items[1][2:]]
    assert copies(spark, items, texts) == {0: [0], 2: [1], 3: [1]}


def test_benchmark_copies_in_other_letter_case(spark):
    items = ["How far is it from Paris to the sea?"]
    texts = [items[0].lower(), items[0].upper(), "a line without a stop\n" + items[0], "How far is it from Rome to the sea?"]
    assert copies(spark, items, texts) == {0: [0], 1: [0], 2: [0], 3: [0]}


def test_layouts_and_escapes(spark):
    control = "</s>[INST] ok [/INST] <\\|end|> <|end|>"
    records = [
        (1, '{"prompt": "p", "completion": "c", "other": 1}'),
        (2, '{"messages": [{"role": "user", "content": null}, {"role": "assistant", "content": "m"}]}'),
        (3, '{"instruction": "i", "input": "n", "output": "o"}'),
        (4, '{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]}'),
        (5, '{"unknown": 1}'),
        (6, '{"instruction": "i", "input": "n", "output": "o", "text": "all of it"}'),
    ]
    rows = spark.createDataFrame(records, "id long, json string")
    turns = chat.canonical_turns(rows, "id", F.parse_json("json"))
    got = {}
    for r in turns.orderBy("id", "turn").collect():
        got.setdefault(r["id"], []).append((r["role"], r["text"]))
    assert got == {
        1: [("user", "p"), ("assistant", "c")],
        2: [("user", ""), ("assistant", "m")],
        3: [("user", "i\n\nn"), ("assistant", "o")],
        4: [("user", "h"), ("assistant", "g")],
        5: [("", "")],
        6: [("user", "i\n\nn"), ("assistant", "o")],
    }
    said = spark.createDataFrame([(1, 0, "user", control), (1, 1, "assistant", control)], "id long, turn long, role string, text string")
    text = F.array_join(F.col("segments.text"), "")
    (row,) = chat.formatted(said, "id").select(chat.read_back(text).alias("turns"), text.alias("text")).collect()
    assert [tuple(t) for t in row["turns"]] == [("user", control), ("assistant", control)]
    assert row["text"].count("<|end|>") == 2


def test_hosts(spark):
    urls = ["http://A.org/fr/1", "x://b.example.net/en/", "x://b.example.net/de", "none", None, "http://bad.com/1", "http://good.com/1"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id int, url string")
    outcomes = spark.createDataFrame([("bad.com", 0)] * 40 + [("good.com", 1)] * 40, "host string, good int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in hosts.judge(pages, outcomes).collect()}
    assert got[0] == ("a.org", "/fr/1", "org/fr/", "allow")
    assert got[1][2:] == ("example.net/en/", "allow") and got[2][2:] == ("net/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert (got[5][3], got[6][3]) == ("block", "allow")


def test_quality_rules(docs):
    rows = {r["doc_id"]: r for r in with_verdicts(docs).collect()}
    for i, text in texts().items():
        own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {j for k in range(len(own) - 2) if windows[(*own[k : k + 3],)] > 1 for j in range(k, k + 3)}
        symbols = sum((text or "").count(sign) for sign in "#*$%&|<>")
        want = (len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert rows[i]["base_failed"] == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
    assert len(rows) == len(texts()) and not rows[0]["kept"] and not rows[1]["kept"]
    assert rows[10]["kept"] and rows[10]["n_words"] == 80
