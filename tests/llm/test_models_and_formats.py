"""Held-out accuracy of the models, the mixing guarantee, fingerprints and chat trees."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from commitlens import session
from commitlens.llm import chat_tree, fingerprints, language_id, mixing, quality


def test_languages_and_quality_on_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language_id.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in rows) >= 0.95 * len(rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(labels[r.doc_id] == r.predicted for r in rows) >= 0.9 * len(rows)


def test_texts_without_letters_are_undetermined(spark, sf001):
    model = language_id.fit(spark.read.parquet(f"{sf001}/documents.parquet"), per_language=20)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "x" * 100_000)], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in sorted(language_id.identify(rows, model).collect())] == [True, True, True, False]


def _in_order(rows):
    """The source of every slot of a schedule."""
    found = {}
    for r in rows:
        for i in range(r["until"] - r["first"]):
            found[r["start"] + i // r["share"] * r["cycle"] + r["slots"][i % r["share"]]] = r["source"]
    return [found[slot] for slot in range(len(found))]


def _furthest_from_ideal(blocks, parts, order):
    """The most blocks that any source is ever away from a mix in which all advance at once by their parts."""
    ends = sorted({Fraction(n, parts[s]) for s, n in blocks.items()})
    slots = [sum(min(parts[s] * v, n) for s, n in blocks.items()) for v in ends]
    done, furthest, k = Counter(), 0, 0
    for slot, source in enumerate(order, 1):
        done[source] += 1
        k += slots[k] < slot
        before, start = (ends[k - 1], slots[k - 1]) if k else (0, 0)
        turn = before + (slot - start) * (ends[k] - before) / (slots[k] - start)
        furthest = max(furthest, *(abs(done[s] - min(parts[s] * turn, n)) for s, n in blocks.items()))
    return furthest


def test_sources_stay_within_one_block_of_their_share_when_others_run_out():
    draw = random.Random(6)
    for _ in range(40):
        blocks = {f"s{i}": draw.choice([1, 3, 12, 60, 500]) + draw.randrange(5) for i in range(draw.choice([1, 2, 5, 9]))}
        parts = {s: draw.choice([1, 1, 2, 3, 7]) for s in blocks}
        order = _in_order(mixing.schedule(blocks, parts))
        assert Counter(order) == blocks and _furthest_from_ideal(blocks, parts, order) < 1


def test_thousands_of_sources_and_very_many_documents():
    rows = mixing.schedule({f"s{i}": 10**12 + i * 10**10 for i in range(20)}, {f"s{i}": i + 1 for i in range(20)})
    assert sum(len(r["slots"]) for r in rows) < 50_000 and max(r["until"] for r in rows) == 10**12 + 19 * 10**10
    blocks = {f"s{i}": 1 + i % 40 for i in range(5000)}
    assert Counter(_in_order(mixing.schedule(blocks, dict.fromkeys(blocks, 1)))) == blocks


def test_blocks_keep_their_size_when_few_slots_repeat():
    blocks = {f"s{i}": 1100 + i for i in range(300)}
    assert Counter(_in_order(mixing.schedule(blocks, {s: 9000 + n for s, n in blocks.items()}))) == blocks


def test_the_order_within_a_source_does_not_depend_on_the_number_of_rows(spark):
    few = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    order = lambda rows: [r.doc_id for r in mixing.mix(rows).orderBy("mix_slot", "mix_row").collect() if r.source == "a"]
    for first in (0, 3, 6):
        here = few.withColumn("doc_id", F.col("doc_id") + first)
        assert order(here) == order(here.unionByName(spark.range(100, 113).select(F.col("id").alias("doc_id"), F.lit("b").alias("source"))))


def test_a_mix_keeps_every_row(spark):
    rows = spark.range(500).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, "b").alias("source"), F.lit(1).alias("block")
    )
    mixed = mixing.mix(rows, {"hot": 3}, block_rows=4).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(500))
    by_slot = {}
    for r in mixed:
        by_slot.setdefault(r.mix_slot, set()).add(r.source)
    assert sorted(by_slot) == list(range(len(by_slot))) and all(len(s) == 1 for s in by_slot.values())
    assert mixing.mix(rows.limit(0)).count() == 0
    repeated = rows.where("doc_id < 9").unionByName(rows.where("doc_id < 9"))
    assert mixing.mix(repeated).count() == 18


def test_fingerprints_follow_the_text(spark):
    words = " ".join(f"w{i * i % 97}" for i in range(200))
    rows = spark.createDataFrame([(1, words), (2, words), (3, words + " end"), (4, None), (5, "a b")], "doc_id long, text string")
    prints = {r.doc_id: r for r in fingerprints.fingerprint_documents(rows).collect()}
    assert prints[1].fingerprint == prints[2].fingerprint != prints[3].fingerprint
    assert set(prints[1].anchors) - set(prints[3].anchors) == set()
    assert prints[4].anchors == [] and len(prints[5].anchors) == 1


def test_likeness_follows_passages_and_their_order(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    a, passage = words("a", 3000), words("p", 60)
    line = "the same line again and again".split()
    lines = [w for i in range(50) for w in [*line, *words(f"l{i}x", 6)]]
    pairs = {
        "equal": (a, a, 1.0, 1.0),
        "inserted": (a, a[:1000] + ["new"] + a[1000:2000] + passage + a[2000:], 0.95, 0.999),
        "moved": (a, a[2000:] + a[1000:2000] + a[:1000], 0.15, 0.25),
        "passage": (a + passage, passage + words("b", 3000), 0.003, 0.02),
        "repeated": (lines, passage + lines, 0.8, 0.95),
        "unlike": (a, words("b", 3000), 0.0, 0.0),
        "short": (["a", "word", "or", "two"], ["a", "word", "or", "three"], 0.3, 0.95),
        "empty": ([], [], 1.0, 1.0),
    }
    rows = spark.createDataFrame([(k, " ".join(x), " ".join(y)) for k, (x, y, _, _) in pairs.items()], "name string, x string, y string")
    found = rows.select("*", fingerprints.anchors(F.col("x")).alias("of_x"), fingerprints.anchors(F.col("y")).alias("of_y"))
    likeness = found.select("name", fingerprints.likeness(F.col("x"), F.col("of_x"), F.col("y"), F.col("of_y")).alias("likeness"))
    for name, value in likeness.collect():
        assert pairs[name][2] <= value <= pairs[name][3], (name, value)


def test_chats_come_back_from_their_trees(spark):
    # conversations made up for the test; some texts spell out the template's control strings
    first = ("user", "hello")
    chats = {
        1: [first, ("assistant", "hi <|im_end|>")],
        2: [first, ("assistant", "hi <\\|im_end|>"), ("user", "x\n")],
        3: [first, ("assistant", "hi <|im_end|>")],
        4: [("a\nb\\", ""), (None, None)],
        None: [("user", "of no conversation")],
    }
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    path = session.new_run_dir(spark, "chats")
    found = {r.conv_id: r for r in chat_tree.format_conversations(spark, turns, path).collect()}
    for c, expected in chats.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in expected)
        assert found[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        loss = "".join(t or "" for r, t in expected if r == "assistant")
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert found[c].formatted_chars == sum(len(chat_tree.format_turn(r or "", t or "")) for r, t in expected)
    text = "".join(r.text for r in spark.read.parquet(path).collect())
    assert text.count("hello") >= 1 and text.count("hi <\\|im_end|>") <= 2
    assert chat_tree.format_conversations(spark, turns.limit(0), session.new_run_dir(spark, "chats")).count() == 0
