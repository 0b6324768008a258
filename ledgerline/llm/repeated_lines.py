"""Lines that many documents share, such as menus and notices: hashed, counted over documents and dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..tables import read_table

# Shorter lines are too common in ordinary prose to be taken for boilerplate.
MIN_CHARS = 40
MIN_DOCUMENTS = 5

# A line found in very many documents is looked up in this many independent parts.
PARTS = 16

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def without_positions(lines: Column, positions: Column) -> Column:
    """The lines whose positions (from 0) are not in a sorted list: the stretches between them, put together."""
    edges = F.concat(F.array(F.lit(-1)), positions, F.array(F.size(lines)))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(positions)), lambda i: F.slice(
        lines, F.get(edges, i) + 2, F.get(edges, i + 1) - F.get(edges, i) - 1)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and the columns n_lines (before) and n_dropped.

    Lines are compared by ``line_key``.  A key of at least ``min_chars``
    characters that occurs in at least ``min_documents`` documents loses all
    its lines except in the document with the largest doc_id holding it; there
    they stay, however often the document repeats them.  All other lines stay
    as they were, in order.

    A missing or empty text has one empty line, and a missing text stays
    missing.  Rows that repeat a doc_id count as one document and are treated
    alike.  Rows without a doc_id count for no document and keep all lines.
    Columns named n_lines or n_dropped are replaced; others pass unchanged.

    Only hashes of long lines are compared.  Texts move once, to meet the
    positions of the lines they lose.
    """
    rows = docs.select(F.struct("*").alias("row")) \
        .select("row", F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("version"))
    keys = rows.where(F.col("id").isNotNull()) \
        .select("id", "version", F.posexplode(F.split("row.text", "\n")).alias("position", "line")) \
        .withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars)
    # Two hashes with different starts make 128 bits, so different lines do not meet in any corpus.
    keys = cut_lineage(keys.select("id", "version", "position", F.xxhash64("line").alias("h1"),
                                   F.xxhash64(F.lit(1), "line").alias("h2"),
                                   F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part")))
    repeated = keys.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper")) \
        .where(F.col("n") >= min_documents) \
        .select("h1", "h2", "keeper", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    dropped = keys.join(repeated, ["h1", "h2", "part"]).where(F.col("id") < F.col("keeper")) \
        .groupBy("id", "version").agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n")
    kept = F.when(F.col("dropped").isNull(), F.col("row.text")) \
        .otherwise(F.array_join(without_positions(lines, F.col("dropped")), "\n"))
    return rows.join(dropped, ["id", "version"], "left").select(
        *[kept.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns
          if c.lower() not in ("n_lines", "n_dropped")],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, with a digest of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT doc_id, position, line, coalesce(doc_id < keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
