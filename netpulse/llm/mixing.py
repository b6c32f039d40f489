"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  It is spent on complete passes over the
source first.  What is left goes to a sample: each document draws an
exponential key divided by its quality weight, and documents are taken in
ascending order of their keys until the budget is used up, so better documents
come sooner.

The order within a source is never sorted as a whole.  Keys fall into narrow
slices, 256 to a doubling; summing the slices tells which one the budget ends
in, and only that slice, at most about a thousandth of the source, is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.session import checkpoint_root
from netpulse.sources.tables import read_table

#: Source weights by order of name, repeating.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SLICES_PER_DOUBLING = 256
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column | str) -> Column:
    """Share of characters that aren't symbols, at least 0.01; 1 for empty texts."""
    symbols = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'-]")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.01), 1 - F.coalesce(symbols, F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in order of name, NULL last, take the weights in turn and share the
    sum of all sizes.  No target exceeds ``most_copies`` times its source; what
    is cut off is shared by the others, by weight.  With sources sorted by the
    share at which they are full, that share is the highest that any prefix of
    full sources leaves to the rest.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    full = F.col("source_size") * most_copies
    by_share = Window.orderBy(full / F.col("weight"), F.col("source"))
    rest = by_share.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - (F.sum(full).over(by_share) - full)
    return (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("share", left / F.sum("weight").over(rest))
            .withColumn("target", F.least(full.cast("double"), F.max("share").over(everything) * F.col("weight")))
            .drop("weight", "share"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
                quality: Column | None = None, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
                seed: int = SEED) -> DataFrame:
    """What the mix takes of each row: ``copies`` and ``taken`` (words, repeats counted).

    Also returns ``id_col``, ``size``, ``source_size`` and the source's
    ``target``.  ``size`` and ``quality`` are expressions over ``docs``; by
    default the words of ``text`` and the share of it that isn't symbols.
    After the sample, one more document may be taken: the one whose size comes
    nearest to what is left of the budget.  Draws depend on the seed, the id and
    the size only, so reruns agree; repeated rows count as documents of their
    own.  NULL sources are one source, NULL texts have no words, and empty
    documents are taken with the complete passes only.
    """
    checkpoint_root(docs.sparkSession)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 11) + F.lit(0.5)) * 2.0 ** -53
    rows = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        (word_count("text") if size is None else size).alias("size"),
                        (text_quality("text") if quality is None else quality).alias("quality"))
            .withColumn("key", -F.log(uniform) / F.col("quality"))
            .withColumn("slice", F.floor(F.log2("key") * SLICES_PER_DOUBLING))
            .withColumn("row", F.monotonically_increasing_id()).drop("quality").checkpoint())

    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    sizes = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = (source_targets(sizes, weights, most_copies)
               .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).checkpoint())
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    ends = (slices.withColumn("end", so_far).alias("a").join(budgets.alias("b"), same).where("end > rest")
            .groupBy("a.source").agg(F.min(F.struct("slice", (F.col("end") - F.col("size")).alias("before"))).alias("last")))
    budgets = (budgets.alias("a").join(ends.alias("b"), same, "left")
               .select("a.*", F.col("last.slice").alias("last_slice"), "last.before").checkpoint())

    rows = (rows.alias("a").join(budgets.alias("b"), same)
            .select("a.*", "source_size", "target", "passes", "rest", "last_slice", "before").checkpoint())
    in_last = F.col("slice").eqNullSafe(F.col("last_slice"))
    used = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key", "row"))
    rows = (rows.where(in_last).withColumn("sampled", used <= F.col("rest"))
            .union(rows.where(~in_last).withColumn("sampled", F.coalesce(F.col("slice") < F.col("last_slice"), F.lit(False))))
            .withColumn("sampled", F.col("sampled") & (F.col("size") > 0)).checkpoint())
    gaps = (rows.groupBy("source").agg((F.max("rest") - F.sum(F.when(F.col("sampled"), F.col("size")).otherwise(0))).alias("gap"))
            .where("gap > 0").checkpoint())
    miss = F.abs(F.col("size") - F.col("gap"))
    last = (rows.alias("a").join(gaps.alias("b"), same).where(~F.col("sampled") & (miss < F.col("gap")))
            .groupBy("a.source").agg(F.min(F.struct(miss.alias("miss"), "key", "row")).alias("best"))
            .select(F.col("best.row").alias("row"), F.lit(1).alias("extra")))
    copies = F.col("passes") + F.when(F.col("sampled") | F.col("extra").isNotNull(), 1).otherwise(0)
    return (rows.join(last, "row", "left").withColumn("copies", copies.cast("int"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def repeat_mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.  Rows that share an id are taken alike."""
    copies = mix_sources(docs, id_col, **options).groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies"))
    return (docs.join(copies, F.col(id_col).eqNullSafe(F.col("_id"))).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source, with weights 5, 2, 1 in order of name."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
