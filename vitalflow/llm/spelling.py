"""Spelling variants by permuterm rotations.

A word gets an end mark, and its letters are seen as a ring. Every rotation that starts
behind a letter and stops before it is the word without that letter, with the mark telling
where it was. Words that differ in one letter share such a rotation, and so does the word
that simply lacks the letter: its own full rotation is a prefix of the other's. Rotations
are sorted, and each group of equal ones is scanned once: members learn how many others
there are and which of them is most frequent, so no pairs are formed. A group holds at most
one word for each letter and one without.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.session import checkpointed

END = "$"
# Distinct words that a task counts before it hands them on; a few tens of megabytes.
WORDS_HELD = 1 << 18
# Latin-1 letters (with the two signs among them) keep their byte, A-Z become a-z, and all
# else becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 1) -> DataFrame:
    """(word, n): how often each run of letters of ``shortest`` or more occurs in all texts.

    Only A-Z are lower-cased. Null texts hold no words; other columns are not read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= shortest}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(letter_runs(value.as_py()))
                if len(counts) > WORDS_HELD:
                    yield counted()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """(rotation, gap, opens, word, n): every rotation of each word, whole and without its
    last letter.

    ``gap`` tells that a letter is missing. Taking any of several equal neighbouring letters
    out gives the same word, so only the first of them ``opens`` a gap for a missing letter.
    """
    size = F.char_length("word")
    ring = F.concat("word", F.lit(END), "word")
    cuts = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(i.alias("at"), F.lit(False).alias("gap")))
    gaps = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(i.alias("at"), F.lit(True).alias("gap")))
    at = F.col("cut.at")
    return words.withColumn("ring", ring).withColumn("cut", F.explode(F.concat(cuts, gaps))).select(
        F.when(F.col("cut.gap"), F.substring("ring", at + 2, size)).otherwise(F.substring("ring", at + 1, size + 1)).alias("rotation"),
        F.col("cut.gap").alias("gap"), ((at == 0) | (F.substring("word", at, F.lit(1)) != F.substring("word", at + 1, F.lit(1)))).alias("opens"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): how many of the distinct words differ from each by exactly one
    inserted, deleted or replaced letter, and (-n, word) of the most frequent of them, ties
    to the smallest word. Words without any are left out."""
    scan = Window.partitionBy("rotation").orderBy(F.desc("gap"), "rank")
    group = scan.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.struct((-F.col("n")).alias("less"), F.col("word"))
    found = rotations(words).select("rotation", "gap", "opens", rank.alias("rank"), F.col("word")).withColumn("size", F.count(F.lit(1)).over(group)).filter("size > 1")
    whole = F.last(F.when(~F.col("gap"), F.col("rank"))).over(group)  # sorted last
    opened = F.when(F.col("gap") & F.col("opens"), F.col("rank"))
    following = F.lead(F.when(F.col("gap"), F.col("rank"))).over(scan)
    # The best other word with a letter in the gap is the first, or the second for the first.
    others = F.when(F.row_number().over(scan) == 1, following).otherwise(F.first("rank").over(group))
    scanned = found.select(
        "word", "gap", "opens", whole.alias("whole"), others.alias("others"), F.count_if("gap").over(group).alias("gaps"),
        F.count(opened).over(group).alias("n_opened"), F.min(opened).over(group).alias("opened"))
    shorter = F.when(F.col("opens"), F.col("whole"))
    members = scanned.select(
        "word", F.when(F.col("gap"), F.col("gaps") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("n_opened")).alias("n_near"),
        F.when(F.col("gap"), F.least("others", shorter)).otherwise(F.col("opened")).alias("best"))
    return members.filter("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    Words must be distinct; null, empty ones and those with the end mark take no part. A
    word's form is its most frequent near word, if that occurs at least ``times`` as often
    (``times`` over 1, so that forms never lead back); its root is where following forms
    ends, the word itself if it has none.
    """
    words = checkpointed(words.select("word", "n").filter((F.col("word") != "") & ~F.contains("word", F.lit(END))))
    form = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    near = checkpointed(words.join(near_words(words), "word", "left").withColumn("form", form).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("form.word").alias("form"), (-F.col("form.less")).alias("form_n")))
    steps = near.filter("form is not null").select("word", "form")
    ahead = steps.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = checkpointed(steps.withColumnRenamed("form", "root").join(ahead, "root", "left"))
    # Counts rise at least ``times``-fold with each step, so there are few.
    while roots.filter("next is not null").limit(1).count():
        roots = checkpointed(roots.select("word", F.coalesce("next", "root").alias("root")).join(ahead, "root", "left"))
    return near.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
