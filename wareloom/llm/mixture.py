"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight.  Within a source, longer
documents are preferred, as they hold more connected text: the expected number of
copies grows with each doubling of the length, and all of them together meet the
source's target.  The whole part of that number is certain, and the rest is an
inclusion probability p.  Pareto sampling ranks documents by the odds of a random
number u over the odds of p and takes the lowest until the source's remaining words
are reached, so the size of the sample is fixed in words.

Only DataFrame functions are used.  The cut in each source is found from sums
per rank bucket and then inside the one bucket where the target is crossed, so
a source with most of the rows is never sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareloom.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_class(text: Column) -> Column:
    """How often the text's length in bytes has doubled; 0 for null and empty texts."""
    return F.floor(F.log2(1 + F.coalesce(F.octet_length(text), F.lit(0)))).cast("int")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, max_repeats: int = 3
) -> DataFrame:
    """One row per source: source, source_size, target.

    ``sizes`` has source and size.  Weights go round the sources in code point
    order, null last.  No target exceeds ``max_repeats`` times its source; what
    is cut off is shared again by weight.  The shares follow one water level:
    sources are ordered by how soon they fill up, and the level is the highest
    one that any number of full sources leaves for the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * max_repeats
    by_filling = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_filling.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(Window.partitionBy())
        - F.sum(full).over(by_filling.rowsBetween(Window.unboundedPreceding, 0)) + full
    ) / F.sum("weight").over(rest)
    return (
        totals.withColumn("weight", weight.cast("double"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .select(
            "source", "source_size",
            F.least(full.cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """Pareto rank r / (1 + r) in 0..1, where r is odds(u) / odds(chance).

    Null if there is no chance.
    """
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    ratio = F.try_divide(uniform * (1 - chance), (1 - uniform) * chance)
    return ratio / (1 + ratio)


def expected_copies(sizes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """The targets' rows for each length class: class, class_size and copies.

    Copies are in proportion to the class plus one, but at most ``max_repeats``;
    what that cuts off goes to the source's shorter documents.
    """
    classes = sizes.groupBy(F.col("source").alias("name"), F.col("class")).agg(F.sum("size").alias("class_size"))
    share = (F.col("class") + 1) * F.col("class_size")
    longest_first = Window.partitionBy("source").orderBy(F.desc("class"))
    longer = F.sum("class_size").over(longest_first) - F.col("class_size")
    rest = F.sum(share).over(longest_first.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.col("target") - max_repeats * longer, rest)
    return (
        targets.join(classes, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("level", level)
        .withColumn("level", F.coalesce(F.max("level").over(Window.partitionBy("source")), F.lit(0.0)))
        .withColumn("copies", F.least(F.lit(float(max_repeats)), F.col("level") * (F.col("class") + 1)))
        .drop("level")
    )


def sampling_plan(
    sizes: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """What each source takes by length class: certain copies, chance, and the rank to stop at.

    ``sizes`` has doc_id, source, size and class.  Columns source, class, source_size,
    target, whole, chance, bucket, buckets, cut; the last three hold for the source.  A
    document gets one more copy if its rank bucket is below ``bucket``, or is
    equal and its rank is at most ``cut``.
    """
    certain = F.sum(F.col("whole") * F.col("class_size")).over(Window.partitionBy("source"))
    sources = stored(
        expected_copies(sizes, source_targets(sizes, weights, max_repeats), max_repeats)
        .withColumn("whole", F.floor("copies"))
        .withColumn("chance", F.col("copies") - F.col("whole"))
        .withColumn("wanted", F.col("target") - certain),
        "source-targets",
    )
    documents = sizes.count()
    buckets = 1 << max(4, (max(documents, 1).bit_length() + 1) // 2)
    drawn = (
        _planned(sizes, sources)
        .where("chance > 0")
        .withColumn("rank", _rank(F.col("doc_id"), F.col("chance"), seed))
        .withColumn("bucket", F.floor(F.col("rank") * buckets))
        .select("name", "wanted", "size", "rank", "bucket")
    )
    upto = Window.partitionBy("name").orderBy("bucket")
    crossed = stored(
        drawn.groupBy("name", "wanted", "bucket").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .where("before <= wanted and wanted < before + words")
        .select(F.col("name").alias("crossed_name"), F.col("bucket").alias("crossed_bucket"), "before"),
        "crossed-buckets",
    )
    inside = Window.partitionBy("name").orderBy("rank")
    same = F.col("name").eqNullSafe(F.col("crossed_name")) & (F.col("bucket") == F.col("crossed_bucket"))
    cuts = (
        drawn.join(crossed, same)
        .withColumn("off", F.abs(F.col("before") + F.sum("size").over(inside) - F.col("wanted")))
        .groupBy("name", "crossed_bucket")
        .agg(
            F.min_by("rank", F.struct("off", "rank")).alias("rank"),
            F.min("off").alias("off"),
            F.first(F.col("wanted") - F.col("before")).alias("off_without"),
        )
        .select(
            "name", F.col("crossed_bucket").alias("bucket"),
            F.when(F.col("off") < F.col("off_without"), F.col("rank")).otherwise(-1.0).alias("cut"),
        )
    )
    return stored(
        sources.join(cuts, sources.source.eqNullSafe(cuts.name), "left").select(
            "source", "class", "source_size", "target", "whole", "chance",
            F.coalesce("bucket", F.when(F.col("chance") > 0, buckets).otherwise(0)).alias("bucket"),
            F.lit(buckets).alias("buckets"), F.coalesce("cut", F.lit(-1.0)).alias("cut"),
        ),
        "sampling-plan",
    )


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with the plan's columns for their source and length class."""
    plan = plan.withColumnsRenamed({"source": "name", "class": "planned_class"})
    return rows.join(plan, rows.source.eqNullSafe(plan.name) & (rows["class"] == plan.planned_class))


def with_copies(rows: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add source_size, target and copies to rows that have doc_id, source and class."""
    rank = _rank(F.col("doc_id"), F.col("chance"), seed)
    bucket = F.floor(rank * F.col("buckets"))
    more = (F.col("chance") > 0) & (
        (bucket < F.col("bucket")) | ((bucket == F.col("bucket")) & (rank <= F.col("cut")))
    )
    return _planned(rows, plan).select(
        *rows.columns, "source_size", "target",
        (F.col("whole") + F.when(more, 1).otherwise(0)).cast("int").alias("copies"),
    )


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source, length class and size in words, stored, as each later step reads them."""
    size, length = word_count(F.col("text")).alias("size"), length_class(F.col("text")).alias("class")
    return stored(documents.select("doc_id", "source", length, size), "document-sizes")


def mix_documents(documents: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """The mix as documents: each row as often as the mix takes it.

    Columns stay as they are.  Empty and null texts have size 0 and are taken or
    left by the same ranks.  Rows that repeat a doc_id share its random number, so
    equal rows are taken equally often.
    """
    plan = sampling_plan(document_sizes(documents), weights)
    rows = documents.select(
        "doc_id", "source", length_class(F.col("text")).alias("class"), F.struct("*").alias("document")
    )
    mixed = with_copies(rows, plan)
    return (
        mixed.where("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), "copies")))
        .select("document.*")
    )


def source_mixture(spark, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    sizes = document_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return with_copies(sizes, sampling_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
