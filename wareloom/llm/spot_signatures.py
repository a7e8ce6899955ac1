"""Document fingerprints from spot signatures.

A signature is a chain of content words that follows a common word.  Running text
is full of such places, while menus and captions have few.  A document's
fingerprint stands for its set of signatures, and two documents are as alike as
their sets (Jaccard).  Sets are compared only if their lengths allow the likeness
asked for.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.llm.storage import stored

# Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are be by for in is it of on that the this to was with "
    "au dans de des du elle est et la le les pas pour qui sur un une "
    "auf das dem den der die ein eine im ist mit nicht sich und von zu "
    "con del el en las lo los no para por que se su y"
).split()
CHAIN_WORDS = 3
MARK = "\x01"


def signatures(text: Column, chain_words: int = CHAIN_WORDS) -> Column:
    """Sorted array of the distinct signature hashes of a text.

    A text without a full chain has one signature, all of its words; a null text
    and one without words have none.
    """
    words = F.concat(
        F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), F.lit(" ")
    )
    marked = F.regexp_replace(words, f"(?<= )(?:{'|'.join(ANCHORS)})(?= )", MARK)
    word = f"[^{MARK} ]+"
    chain = f"{MARK} (?=({word}" + f"(?: {MARK})* {word}" * (chain_words - 1) + ") )"
    chains = F.regexp_extract_all(marked, F.lit(chain), F.lit(1))
    hashes = F.transform(chains, lambda c: F.xxhash64(F.replace(c, F.lit(" " + MARK), F.lit(""))))
    whole = F.when(F.length(words) > 2, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    return F.array_sort(F.array_distinct(F.when(F.size(hashes) > 0, hashes).otherwise(whole)))


def fingerprint(signature_set: Column) -> Column:
    """32 hexadecimal digits that stand for a sorted set of signatures."""
    return F.lower(F.concat(*[
        F.lpad(F.hex(F.xxhash64(signature_set, F.lit(seed))), 16, "0") for seed in (0, 1)
    ]))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets; two empty sets are alike.

    0 without a comparison if the sets' lengths rule ``at_least`` out.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(longer == 0, 1.0)
        .when((shorter == 0) | (shorter < at_least * longer), 0.0)
        .otherwise(shared / (shorter + longer - shared))
    )


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id, signatures and fingerprint of every whole text."""
    sets = documents.select("doc_id", signatures(F.col("text")).alias("signatures"))
    return sets.withColumn("fingerprint", fingerprint(F.col("signatures")))


def alike_fingerprints(fingerprints: DataFrame, at_least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different fingerprints that are at least so alike.

    Sets are partitioned by length so that an alike pair lies in one partition or
    in two neighbours.  A pair must share one of each set's rarest signatures, as
    many as the threshold leaves room to differ, plus one.  Documents of the same
    fingerprint are one class; their rows in ``fingerprints`` are the membership.
    """
    sets = stored(
        fingerprints.where(F.size("signatures") > 0).groupBy("fingerprint")
        .agg(F.first("signatures").alias("signatures")), "signature-sets",
    )
    counts = sets.select(F.explode("signatures").alias("signature")).groupBy("signature").count()
    ranked = (
        sets.select("fingerprint", F.explode("signatures").alias("signature")).join(counts, "signature")
        .groupBy("fingerprint").agg(F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("ranked"))
    )
    length = F.size("ranked")
    partition = F.floor(F.log(length) / math.log(1 / at_least) + 1e-9)
    prefix = F.slice("ranked", F.lit(1), length - F.ceil(length * at_least - 1e-9).cast("int") + 1)
    rare = stored(
        ranked.select("fingerprint", partition.alias("part"), F.explode(prefix.signature).alias("signature")),
        "rare-signatures",
    )
    nearby = rare.select(
        F.col("fingerprint").alias("other"), "signature",
        F.explode(F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1)).alias("part"),
    )
    candidates = (
        rare.join(nearby, ["signature", "part"]).where("fingerprint < other")
        .select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).distinct()
    )
    first = sets.select(F.col("fingerprint").alias("a"), F.col("signatures").alias("of_a"))
    second = sets.select(F.col("fingerprint").alias("b"), F.col("signatures").alias("of_b"))
    return (
        candidates.join(first, "a").join(second, "b")
        .select("a", "b", likeness(F.col("of_a"), F.col("of_b"), at_least).alias("likeness"))
        .where(F.col("likeness") >= at_least)
    )
