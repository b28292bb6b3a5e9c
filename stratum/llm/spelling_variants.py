"""Group words that differ by one letter, and name the common form that a rare spelling stands for.

All words form a trie, held as a distributed table of edges.  A frontier of states (word,
position, node, edits) moves down one level at a time by joining it with the edges of that
level.  A state without an edit stands on its word's own way and may leave it there, by
another letter or by one more; a state with an edit must follow its word to the end.  The
words whose last node it reaches differ from it by exactly that edit.

Two near words share their first or their last half, so a word needs to leave its way only
in the second half, once in the trie of the words and once in that of the reversed words.
Every edge knows which lengths and next letters lie below it, so most states that lead
nowhere are never stored.  A word longer than ``TRIE_LETTERS`` would need as many levels.
Such words meet on hashes of themselves with each letter left out instead.

Null texts hold no words.  Words are counted over all rows, repeated ones included.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.shingles import mix
from stratum.session import shared_dir

MIN_LETTERS = 7
MIN_COUNT = 2
#: A form must occur this many times as often as the spelling that it explains.
DOMINANCE = 10
#: The masks of an edge hold one bit per length.
TRIE_LETTERS = 63
#: The frontier is stored after this many levels; states at their word's end then leave it.
LEVELS_PER_JOB = 5
_BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, letters: int = MIN_LETTERS, least: int = MIN_COUNT) -> DataFrame:
    """(word, n) of every word of at least ``letters`` letters that occurs ``least`` times; only A-Z are lower-cased.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF.
    """
    runs = docs.select(F.explode(F.expr(f"regexp_extract_all(text, '[A-Za-z\\\\u00C0-\\\\u00FF]{{{letters},}}', 0)")).alias("run"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spelled = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return spelled.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _letter(position) -> str:
    """The letter of ``word`` at a position counted from 0; empty past its end."""
    return f"substring(word, {position} + 1, 1)"


def _bit(letter: str) -> str:
    return f"shiftleft(1L, ascii({letter}) % 64)"


def _edges(words: DataFrame, depth: int) -> DataFrame:
    """(node, letter) of the trie's edges at a depth, with the lengths and the next two letters found below.

    They are dealt out by node once, for the grouping as well as for the join with the frontier.
    States at this depth are past their word's first half, and near words are at most one letter
    longer, so words whose first half ends more than one level further down are left out.
    """
    steps = words.where((F.col("size") > depth) & (F.col("half") <= depth + 1)).select(
        F.substring("word", 1, depth).alias("node"), F.expr(_letter(depth)).alias("letter"), F.expr(f"shiftleft(1L, size - {depth + 1})").alias("length"),
        F.expr(_bit(_letter(depth + 1))).alias("next"), F.expr(_bit(_letter(depth + 2))).alias("second"))
    return steps.repartition("node").groupBy("node", "letter").agg(
        F.bit_or("length").alias("lengths"), F.bit_or("next").alias("next"), F.bit_or("second").alias("second"))


def _near_in_trie(words: DataFrame) -> DataFrame:
    """(word, near) for the near pairs among words of at most ``TRIE_LETTERS`` letters, each pair once or more."""
    # The first character tells the two tries apart.
    both = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("word"))
    both = both.withColumn("size", F.length("word")).withColumn("half", F.expr("1 + (size - 1) div 2")).checkpoint()
    first, last = both.agg(F.min("half"), F.max("size")).first()
    edited, finished = None, []
    for depth in range(first or 0, (last or -1) + 1):
        own = both.where((F.col("half") <= depth) & (F.col("size") >= depth)).select(
            "word", "size", F.lit(depth).alias("at"), F.substring("word", 1, depth).alias("node"), F.lit(0).alias("edits"))
        states = (own if edited is None else own.unionByName(edited)).withColumn("done", F.expr("edits = 1 AND at = size"))
        edges = _edges(both, depth)
        # Of two words that differ in one letter, the one with the smaller letter finds the other.
        steps = F.expr(f"""CASE WHEN done THEN array(at)
                                WHEN edits = 1 THEN IF(letter = {_letter('at')}, array(at + 1), NULL)
                                WHEN letter > {_letter('at')} AND at < size THEN array(at, at + 1)
                                WHEN letter <> {_letter('at')} THEN array(at) END""")
        moved = states.join(edges.withColumnRenamed("node", "above"), (F.col("node") == F.col("above")) & ~F.col("done"), "left").select(
            "word", "size", "done", "lengths", "next", "second", F.expr("IF(done, node, concat(node, letter))").alias("node"), F.explode(steps).alias("at"))
        leads_on = F.expr(f"""done OR lengths & shiftleft(1L, size - at) <> 0 AND (at >= size OR next & {_bit(_letter('at'))} <> 0)
                              AND (at + 1 >= size OR second & {_bit(_letter('at + 1'))} <> 0)""")
        edited = moved.where(leads_on).select("word", "size", "at", "node", F.lit(1).alias("edits"))
        if depth == last or depth % LEVELS_PER_JOB == 0:
            edited = edited.checkpoint()
            finished.append(edited.where("at = size"))
            edited = edited.where("at < size")
    if not finished:
        return words.select("word", F.col("word").alias("near")).limit(0)
    plain = lambda c: F.when(F.substring(c, 1, 1) == ">", F.expr(f"substring({c}, 2)")).otherwise(F.reverse(F.expr(f"substring({c}, 2)")))
    return reduce(DataFrame.unionByName, finished).select(plain("word").alias("word"), plain("node").alias("near"))


def _omissions(batches):
    """(kind, key, id) rows: a word's own hash, and its hashes without each letter, with and without that letter's place."""
    power = lambda n: np.multiply.accumulate(np.array([1] + [_BASE] * (n - 1), dtype=np.uint64))
    back = np.uint64(pow(_BASE, -1, 2**64))
    for batch in batches:
        for word, key in zip(batch["word"].to_pylist(), batch["id"].to_pylist()):
            letters = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * power(len(letters)))])
            without = sums[:-1] + (sums[-1] - sums[1:]) * back
            place = mix(without ^ mix(np.arange(len(letters), dtype=np.uint64)))
            shorter = np.unique(without)
            yield pa.RecordBatch.from_arrays([
                pa.array(["whole"] + ["shorter"] * len(shorter) + ["place"] * len(place)),
                pa.array(np.concatenate([sums[-1:], shorter, place]).view(np.int64)), pa.array([key] * (1 + len(shorter) + len(place)), pa.int64())],
                ["kind", "key", "id"])


def _near_by_omission(words: DataFrame) -> DataFrame:
    """(word, near) for near pairs, each once or more; work and storage grow with the number of letters."""
    words = words.withColumn("id", F.xxhash64("word"))
    keys = words.mapInArrow(_omissions, "kind string, key long, id long").checkpoint()
    one, two = (keys.select("kind", "key", F.col("id").alias(name)) for name in ("id", "other"))
    longer = one.where("kind = 'whole'").join(two.where("kind = 'shorter'"), "key")
    replaced = one.where("kind = 'place'").join(two.where("kind = 'place'"), "key").where("id < other")
    pairs = longer.select("id", "other").unionByName(replaced.select("id", "other")).distinct()
    named = pairs.join(words, "id").drop("id").join(words.select(F.col("id").alias("other"), F.col("word").alias("near")), "other")
    return named.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of distinct words that differ by one inserted, deleted or replaced letter, in both orders."""
    shared_dir(words.sparkSession)
    words, letters = words.select("word").distinct(), F.length("word")
    pairs = _near_in_trie(words.where((letters <= TRIE_LETTERS) & (letters > 0)))
    pairs = pairs.unionByName(_near_by_omission(words.where(letters >= TRIE_LETTERS)))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms; each round doubles the links covered."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_forms(docs: DataFrame, letters: int = MIN_LETTERS, least: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Per word: word, form, root, n, n_near and form_n.

    A word's form is its most frequent near word (ties: the smaller one in code-point
    order), if that is at least ``dominance`` times as frequent; else null.  The root is the
    last of the forms that follow one another from the word on, or the word itself.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variants: dominance must be 2 or more")
    shared_dir(docs.sparkSession)
    words = count_words(docs, letters, least).checkpoint()
    counted = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    chosen = words.join(best, "word", "left").withColumn("strong", -F.col("best.less") >= dominance * F.col("n"))
    named = chosen.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("strong"), F.col("best.form")).alias("form"),
                          F.when(F.col("strong"), -F.col("best.less")).alias("form_n")).checkpoint()
    return named.join(_roots(named.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
