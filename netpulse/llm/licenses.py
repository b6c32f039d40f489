"""Licences of crawled pages and files, by what they state or inherit.

Lines, paragraphs and a file's licence text as a whole are compared with
template texts by the cosine of TF-IDF weights, where a term weighs less the
more passages and templates have it.  Names and versions must agree, so that a
licence without a template isn't taken for another.  A page without a known
statement takes the licence of the nearest directory above it; a directory has
the licence that its licence file or index page states.  All of it is column
expressions and joins.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.license_texts import TEMPLATES
from netpulse.session import checkpoint_root
from netpulse.sources.tables import read_table

#: Least cosine of a passage with a template.
LEAST_COSINE = 0.5
#: Shares of passages far below this one make terms equally telling.
RARE_SHARE = 0.05
#: Markup that ends a line; comments are read as text, and other tags don't part words from their line.
BREAKS = (r"(?i)<!--|-->|</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|head|header|hr|html"
          r"|li|main|nav|ol|option|p|pre|script|section|style|table|tbody|td|tfoot|th|thead|title|tr|ul)(?=[\s/>])[^<>]*>")
TAGS = r"<[^<>]*>"
TERMS = r"\*?(?:[^\W\d_]+|[0-9]+(?:\.[0-9]+)*)"
DIRECTORY_FILE = r"(?i)^((un)?licen[cs]e|copying|copyright|notice|index)?(\.\w+)?$"


def template_terms() -> list[tuple[int, str, str, bool]]:
    """Template number, licence, term, and whether a statement must have the term."""
    found = {}
    for number, (name, text) in enumerate((name, text) for name, texts in TEMPLATES.items() for text in texts):
        for word in re.findall(TERMS, text.lower()):
            key = number, name, re.sub(r"(\.0)+$", "", word.lstrip("*"))
            found[key] = found.get(key, False) or word.startswith("*")
    return [(*key, must) for key, must in found.items()]


TEMPLATE_TERMS = template_terms()
VOCABULARY = sorted({term for _, _, term, _ in TEMPLATE_TERMS})


def terms(text: Column) -> Column:
    """Distinct lower-case words and version numbers."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+|[0-9]+(?:\.[0-9]+)*)"), F.lit(1))
    return F.array_distinct(F.transform(found, lambda t: F.regexp_replace(t, r"(\.0)+$", "")))


def passages(text: Column) -> Column:
    """The passages of a text that may state a licence, as sorted terms.

    These are its lines, its paragraphs, and all lines together that are mostly
    in the templates' words.  Passages with less than a quarter of their terms
    in the templates are too unlike any of them.
    """
    def with_share(part: Column) -> Column:
        return F.transform(F.transform(part, terms), lambda t: F.struct(
            t.alias("terms"), F.try_divide(F.size(F.filter(t, lambda x: x.isin(VOCABULARY))), F.size(t)).alias("share")))

    text = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), BREAKS, "\n\n"), TAGS, " ")
    lines, paragraphs = F.split(text, r"[\r\n]+"), F.split(text, r"\n[^\p{L}\p{N}\n]*\n")
    parts = F.filter(with_share(F.array_distinct(F.concat(lines, paragraphs))), lambda p: p["share"] >= 0.25)
    whole = F.array_distinct(F.flatten(F.transform(F.filter(parts, lambda p: p["share"] >= 0.5), lambda p: p["terms"])))
    return F.array_distinct(F.transform(F.array_append(F.transform(parts, lambda p: p["terms"]), whole), lambda t: F.array_sort(t)))


def match_passages(found: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """The best template for each distinct ``passage``: ``license``, ``cosine``, and the ``weight`` of what they share.

    ``n`` is how often the passage occurs.
    """
    spark = found.sparkSession
    # Templates are a constant, so their terms fit into every task.
    templates = spark.createDataFrame(TEMPLATE_TERMS, "template int, license string, term string, must boolean")
    number = TEMPLATE_TERMS[-1][0] + 1
    words = found.select("passage", "n", F.explode("passage").alias("term"))
    often = (words.where(F.col("term").isin(VOCABULARY)).groupBy("term").agg(F.sum("n").alias("n"))
             .union(templates.groupBy("term").agg(F.count("*"))).groupBy("term").agg(F.sum("n").alias("n")))
    total = found.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + number
    idf = F.log(1 + 1 / (F.col("n") / total + RARE_SHARE)).alias("idf")
    templates = templates.join(often.select("term", idf), "term").checkpoint()
    norms = templates.groupBy("template").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("norm"), F.sum(F.col("must").cast("int")).alias("musts"))
    known = F.broadcast(templates.select("term", "idf").distinct())
    squares = F.coalesce("idf", F.lit(math.log(1 + 1 / RARE_SHARE))) ** 2
    # What a passage has in the templates' terms bounds its cosine with any of them.
    close = (words.join(known, "term", "left").groupBy("passage")
             .agg(F.sqrt(F.sum(squares)).alias("length"), F.sqrt(F.sum(F.col("idf") ** 2)).alias("inside"))
             .where(F.col("inside") >= least * F.col("length")).select("passage", "length", F.explode("passage").alias("term")))
    dots = (close.join(F.broadcast(templates), "term").groupBy("passage", "length", "template", "license")
            .agg(F.sum(F.col("idf") ** 2).alias("dot"), F.sum(F.col("must").cast("int")).alias("musts"))
            .join(F.broadcast(norms), ["template", "musts"]))
    return (dots.withColumn("cosine", F.col("dot") / F.col("length") / F.col("norm")).where(F.col("cosine") >= least)
            .groupBy("passage").agg(F.max(F.struct("cosine", "license", "dot")).alias("best"))
            .select("passage", "best.license", "best.cosine", F.col("best.dot").alias("weight")))


def scan_licenses(files: DataFrame, id_col: str, path_col: str, text_col: str) -> DataFrame:
    """One row for each row of ``files``: ``license``, ``cosine`` and the ``stated_in`` directory or path.

    ``path_col`` is a path or URL; scheme, query and fragment don't count.  A
    file's longest statement wins over what it inherits, and among the directories
    above it the nearest.  Files without either have NULLs.  NULL paths inherit
    nothing; repeated rows have the same licence each.
    """
    checkpoint_root(files.sparkSession)
    path = F.regexp_replace(F.regexp_replace(F.col(path_col), r"[?#].*$", ""), r"^[a-zA-Z][\w+.-]*://", "")
    files = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("given"), path.alias("path"),
                         passages(F.col(text_col)).alias("passages")).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    stated = files.select("row", F.explode("passages").alias("passage"))
    matches = match_passages(stated.groupBy("passage").agg(F.count("*").alias("n"))).checkpoint()
    own = stated.join(matches, "passage").groupBy("row").agg(F.max(F.struct("weight", "cosine", "license")).alias("own"))
    files = files.drop("passages").join(own, "row", "left").checkpoint()

    folder, name = F.regexp_extract("path", r"^(.*)/[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    folders = (files.where(F.col("own").isNotNull() & F.col("path").contains("/") & name.rlike(DIRECTORY_FILE))
               .groupBy(folder.alias("folder")).agg(F.max("own").alias("inherited")).checkpoint())
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    inherited = (files.where(F.col("own").isNull() & F.col("path").contains("/")).select("row", F.explode(above).alias("folder"))
                 .join(folders, "folder").groupBy("row").agg(F.max(F.struct(F.length("folder"), "folder", "inherited")).alias("from")))
    best = F.coalesce("own", "from.inherited")
    return files.join(inherited, "row", "left").select(
        F.col("id").alias(id_col), F.col("given").alias(path_col), best["license"].alias("license"), best["cosine"].alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("from.folder")).alias("stated_in"))


def page_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all crawled pages."""
    return scan_licenses(read_table(spark, tables_dir, "pages"), "page_id", "url", "html")
