"""Licence notices in texts by the Dice coefficient of word bigrams.

Lines, or windows of words anywhere in a text, are compared with the notices of
known licences. Two sets of bigrams can only be similar if their sizes are, so a
line meets few notices and most lines none. A text has windows like a notice
only if it holds most of the notice's bigrams, which few texts do. Their windows
need to be tried only from one stretch of the notice's bigrams to another.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.licence_texts import TEXTS

#: Notices by SPDX identifier, or ``None`` for a notice that grants no licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This work is licensed under the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    (None, "All rights reserved"),
)


def once(value: Column) -> Column:
    """``value`` as a generated column, so that later filters use it and do not repeat it."""
    return F.explode(F.array(value))


def words(text: Column) -> Column:
    """Lower-case letters and digits between any other characters."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams(words: str, join: Callable[[Column, Column], Column] = partial(F.concat_ws, " ")) -> Column:
    """Distinct pairs of neighbouring words."""
    pairs = F.size(words) - 1
    first, second = F.slice(words, 1, pairs), F.slice(words, 2, pairs)
    return F.array_distinct(F.zip_with(first, second, lambda a, b: join(a, b)))


def _number(first: Column, second: Column) -> Column:
    """Two neighbouring words as a number, which compares faster than text."""
    return F.xxhash64(first, second)


def _with_pairs(
    docs: DataFrame, notices: tuple[tuple[str | None, str], ...], numbered: bool = False
) -> tuple[list, Column]:
    """The notices with their bigrams, as rows and as a constant array."""
    named = F.array(
        *(
            F.struct(F.lit(name).cast("string").alias("licence"), F.lit(t).alias("notice"))
            for name, t in notices
        )
    )
    known = (
        docs.sparkSession.range(1)
        .select(F.inline(named))
        .withColumn("words", words(F.col("notice")))
        .select("licence", "notice", (bigrams("words", _number) if numbered else bigrams("words")).alias("pairs"))
        .collect()
    )
    constant = F.array(
        *(
            F.struct(
                F.lit(n["licence"]).cast("string").alias("licence"),
                F.lit(n["notice"]).alias("notice"),
                F.lit(n["pairs"]).alias("pairs"),
            )
            for n in known
        )
    )
    return known, constant


def licence_notices(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    notices: tuple[tuple[str | None, str], ...] = NOTICES,
    least: float = 0.8,
) -> DataFrame:
    """One row for each line that resembles a notice: its most similar one.

    Columns: ``doc_id``, ``line`` (from 0), ``licence``, ``notice`` and
    ``similarity`` (``least`` to 1). Ties go to the notice that sorts first.
    Null and empty texts have no notices; repeated rows are reported each.
    """
    known, constant = _with_pairs(docs, notices)
    lines = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.posexplode(F.split(F.col(text).cast("string"), "\n")).alias("line", "content"),
    )
    # Even if all of the smaller set is shared, sizes a and b allow 2 * min(a, b) / (a + b).
    ratio = least / (2 - least)
    size = F.size("pairs")

    def fits(notice: Column) -> Column:
        other = F.size(notice["pairs"])
        return 2 * F.least(size, other) >= least * (size + other)

    def compared(notice: Column) -> Column:
        shared = F.size(F.array_intersect("pairs", notice["pairs"]))
        dice = 2 * shared / (size + F.size(notice["pairs"]))
        return F.struct(
            (-dice).alias("distance"), notice["notice"].alias("notice"), notice["licence"].alias("licence")
        )

    best = F.array_min(F.transform(F.filter(constant, fits), compared))
    sizes = [len(n["pairs"]) for n in known]
    smallest, largest = min(sizes) * ratio - 1e-9, max(sizes) / ratio + 1e-9
    return (
        lines.withColumn("words", once(words(F.col("content"))))
        # A new word makes a new pair, so distinct words bound the pairs from below.
        .where((F.size("words") > smallest) & (F.size(F.array_distinct("words")) <= largest + 1))
        .withColumn("pairs", once(bigrams("words")))
        .where(size.between(smallest, largest))
        .withColumn("best", once(best))
        .where(F.col("best.distance") <= -least)
        .select(
            "doc_id",
            "line",
            F.col("best.licence").alias("licence"),
            F.col("best.notice").alias("notice"),
            (-F.col("best.distance")).alias("similarity"),
        )
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _stretches(shared: Column) -> Column:
    """First and last positions of the stretches in which all are shared."""

    def at(i: Column) -> Column:
        return F.coalesce(F.get(shared, i), F.lit(False))

    places = F.sequence(F.lit(0), F.size(shared) - 1)
    begins = F.filter(places, lambda i: at(i) & ~at(i - 1))
    ends = F.filter(places, lambda i: at(i) & ~at(i + 1))
    return F.struct(begins.alias("begins"), ends.alias("ends"))


def _passages(pairs: Column, notice: Column, least: float) -> Column:
    """From each stretch on, the window most like the notice, if it is like it enough.

    A window stays as similar, or gets more so, when it takes in more of the pairs
    that the notice has. So it is enough to try those that begin and end with whole
    stretches, and each window as similar as ``least`` lies within one of them.
    """
    size, ratio = F.size(notice["pairs"]), least / (2 - least)
    shortest, longest = F.ceil(size * ratio - 1e-9).cast("int"), 3 * size

    def compared(begin: Column, end: Column) -> Column:
        def passage(window: Column) -> Column:
            common = F.size(F.array_intersect(window, notice["pairs"]))
            return F.struct(
                (-2 * common / (F.size(window) + size)).alias("distance"),
                (end + 2).alias("end"),
                begin.alias("start"),
                common.alias("shared"),
                notice["notice"].alias("notice"),
                notice["licence"].alias("licence"),
            )

        return _let(F.array_distinct(F.slice(pairs, begin + 1, end - begin + 1)), passage)

    def best_from(found: Column) -> Column:
        def best(begin: Column, i: Column) -> Column:
            # A first stretch counts at any length; others end within reach.
            near = F.filter(
                F.slice(found["ends"], i + 1, longest),
                lambda end, k: (end - begin + 1 >= shortest) & ((k == 0) | (end - begin < longest)),
            )
            return F.array_min(F.transform(near, lambda end: compared(begin, end)))

        return F.filter(F.transform(found["begins"], best), lambda p: p["distance"] <= -least)

    shared = F.transform(pairs, lambda p: F.array_contains(notice["pairs"], p))
    return _let(_let(shared, _stretches), best_from)


def _without_overlaps(found: Column) -> Column:
    """Of passages that overlap, the one that shares most with its notice.

    Passages come by their ends. Those that begin before the first end all share a
    word, so one of them stays, and every passage left out overlaps one that stays.
    """

    def rank(passage: Column) -> Column:
        return F.struct(-passage["shared"], passage["distance"], passage["notice"], passage["start"])

    def opened(passage: Column, first_end: Column) -> Column:
        return F.array(F.struct(first_end.alias("first_end"), passage.alias("passage")))

    def add(kept: Column, passage: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        before = F.coalesce(F.get(kept, F.size(kept) - 2)["passage"]["end"], F.lit(0))
        better = (
            (passage["start"] < last["first_end"])
            & (passage["start"] >= before)
            & (rank(passage) < rank(last["passage"]))
        )
        return (
            F.when(
                (F.size(kept) == 0) | (last["passage"]["end"] <= passage["start"]),
                F.concat(kept, opened(passage, passage["end"])),
            )
            .when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), opened(passage, last["first_end"])))
            .otherwise(kept)
        )

    by_end = F.array_sort(F.transform(found, lambda p: F.struct(p["end"], p.alias("passage"))))
    ordered = F.transform(by_end, lambda p: p["passage"])
    none = F.slice(F.transform(ordered, lambda p: F.get(opened(p, p["end"]), F.lit(0))), 1, 0)
    return F.transform(F.aggregate(ordered, none, add), lambda k: k["passage"])


def licence_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    notices: tuple[tuple[str | None, str], ...] = NOTICES + TEXTS,
    least: float = 0.8,
) -> DataFrame:
    """One row for each passage that resembles a notice, wherever it begins and ends.

    Columns as for :func:`licence_notices`, ``line`` being where the passage begins,
    and its place in the text's words: ``first_word`` (from 0) and ``n_words``.
    Of overlapping passages the one that shares most with its notice counts, and
    every run of words as similar as ``least`` overlaps a passage in the result.
    Null and empty texts have none; repeated rows are reported each.
    """
    known, constant = _with_pairs(docs, notices, numbered=True)
    every = F.array(*map(F.lit, sorted({p for n in known for p in n["pairs"]})))
    ratio = least / (2 - least)

    def held(notice: Column) -> Column:
        return F.size(F.array_intersect("seen", notice["pairs"])) >= ratio * F.size(notice["pairs"]) - 1e-9

    found = F.flatten(F.transform("near", lambda notice: _passages(F.col("pairs"), notice, least)))
    size = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", 1, size), F.slice("words", 2, size), _number)
    line_of_word = F.flatten(
        F.transform(
            F.split("text", "\n"),
            lambda content, i: F.array_repeat(i, F.size(F.filter(words(content), lambda w: w != ""))),
        )
    )
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
        .withColumn("words", once(words(F.col("text"))))
        .where(F.size("words") > 1)
        .withColumn("pairs", once(pairs))
        .withColumn("seen", once(F.array_intersect("pairs", every)))
        .where(F.size("seen") > 0)
        .withColumn("near", once(F.filter(constant, held)))
        .where(F.size("near") > 0)
        .withColumn("found", once(found))
        .where(F.size("found") > 0)
        .withColumn("lines", once(line_of_word))
        .withColumn("best", F.explode(_without_overlaps(F.col("found"))))
        .select(
            "doc_id",
            F.get("lines", F.col("best.start")).alias("line"),
            F.col("best.start").alias("first_word"),
            (F.col("best.end") - F.col("best.start")).alias("n_words"),
            F.col("best.licence").alias("licence"),
            F.col("best.notice").alias("notice"),
            (-F.col("best.distance")).alias("similarity"),
        )
    )
