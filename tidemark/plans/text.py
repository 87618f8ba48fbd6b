"""Jobs over document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Runs of Unicode white space (Java's White_Space class with UNICODE_CHARACTER_CLASS).
WHITESPACE_RUN = r"(?U)\s+"


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """Final count per token of a text column split on runs of white space."""
    tokens = texts.where(F.col(column).isNotNull()).select(F.explode(F.split(F.col(column), WHITESPACE_RUN)).alias("token"))
    return tokens.where(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def document_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classic batch word count over every document's text."""
    return word_count(read_table(spark, base_dir, "documents"))


DOCUMENT_WORD_COUNT_SQL = r"""
SELECT token, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text,
        '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+')) AS token
      FROM documents WHERE text IS NOT NULL)
WHERE token <> '' GROUP BY token
"""
