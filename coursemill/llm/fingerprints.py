"""Document fingerprints: bottom-k sketches of word shingles, in DataFrame functions only.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's five-word shingles.
Sketches of parts merge into the sketch of the whole, and estimate how much two texts resemble or
contain each other and how many distinct shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
WORD_BREAK = r"[\x20\x09-\x0D]+"
_HASH_RANGE = 2.0**63


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """Bottom-k sketch of a text, letter case aside.

    A text of fewer than five words has its whole word sequence as one shingle; a text without words,
    an empty or a null text has an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashes), lambda h: _smallest(_shingles(h), k))[0]


def _shingles(h: Column) -> Column:
    count = F.size(h) - (SHINGLE_WORDS - 1)
    run = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: F.shiftrightunsigned(
        F.xxhash64(*[F.try_element_at(h, i + place) for place in range(SHINGLE_WORDS)]), 1))
    return F.when(F.size(h) > 0, run).otherwise(F.array().cast("array<bigint>"))


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the two shingle sets, 0 to 1; exact if their union has at most k.

    Two empty sketches are equal (1), an empty and another one share nothing (0).
    """
    union = merged(a, b, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * _HASH_RANGE / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated part of the first set that the second one holds, 0 to 1 (1 if the first is empty)."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_string(a: Column) -> Column:
    """A sketch as decimal numbers with blanks between them."""
    return F.array_join(a.cast("array<string>"), " ")


def from_string(fingerprint: Column) -> Column:
    """The sketch that ``as_string`` wrote."""
    return F.filter(F.split(fingerprint, " "), lambda x: x != "").cast("array<bigint>")


def with_successors(docs: DataFrame, key: str, parts: int) -> tuple[DataFrame, Window]:
    """Deal rows by ranges of an integer key so that each row's successor is in its own range.

    The first row of every range also closes the range before it, and the very first one the last, as
    a copy marked ``is_copy``.  Returns the rows and the window in which ``lead`` finds successors.
    ``parts`` is the number of ranges; their borders are about equally far apart in rows.
    """
    points = [i / parts for i in range(1, parts)]
    found = docs.agg(F.min(key).alias("low"), F.percentile_approx(key, points or [0.5], 10 * parts).alias("borders")).first()
    borders = sorted({found.low, *(found.borders or [])[:len(points)]} - {None}) or [0]
    width = int(len(borders) ** 0.5) + 1
    groups = [borders[i:i + width] for i in range(0, len(borders), width)]

    def below(values: list[int]) -> Column:
        return F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in values]), lambda b: b <= F.col(key)))

    group = below([g[0] for g in groups])
    within = F.element_at(F.array(*[F.array(*[F.lit(v).cast("long") for v in g]) for g in groups]), group)
    part = (group - 1) * width + F.size(F.filter(within, lambda b: b <= F.col(key))) - 1
    first = F.element_at(within, (F.col("part") - (group - 1) * width + 1).cast("int")) == F.col(key)
    before = F.pmod(F.col("part") - 1, F.lit(len(borders)))
    places = F.when(first, F.array(F.struct(F.col("part"), F.lit(False).alias("is_copy")),
                                   F.struct(before.alias("part"), F.lit(True).alias("is_copy")))
                    ).otherwise(F.array(F.struct(F.col("part"), F.lit(False).alias("is_copy"))))
    dealt = docs.withColumn("part", part).withColumn("place", F.explode(places)).drop("part").select("*", "place.*").drop("place")
    return dealt, Window.partitionBy("part").orderBy("is_copy", key)


def edited_fingerprints(docs: DataFrame, parts: int, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint each text and an edited version of it that ends like the next document begins.

    The edit replaces the last half of the code points (rounded down) by as many from the start of the
    document with the next larger ``doc_id``, or by all of it if it is shorter; the first document
    follows the last.  Null texts count as empty.  ``doc_id`` is a unique integer; rows without one are left out.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dealt, window = with_successors(texts, "doc_id", parts)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, n_chars - half)"), F.expr("substring(next_text, 1, half)"))
    return (dealt.withColumn("next_text", F.lead("text").over(window))
            .withColumn("n_chars", F.length("text")).withColumn("half", half)
            .withColumn("edited", edited)
            .select("part", "is_copy", "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    sketch(F.col("text"), k).alias("own"), F.when(~F.col("is_copy"), sketch(F.col("edited"), k)).alias("changed"))
            .withColumn("next", F.lead("own").over(window))
            .filter(~F.col("is_copy"))
            .select("doc_id", "n_chars", "edited_sha256", as_string(F.col("own")).alias("fingerprint"),
                    as_string(F.col("changed")).alias("edited_fingerprint"),
                    resemblance(F.col("own"), F.col("changed"), k).alias("near_edited"),
                    resemblance(F.col("own"), F.col("next"), k).alias("near_next")))
