"""The library's column helpers as SQL functions, for jobs written in Spark SQL.

They are SQL-language functions (scalar and table-valued), so they run inside
the JVM like built-ins; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Function definitions: name, parameters, return type and body.
FUNCTIONS = [
    ("ipv4_of", "n BIGINT", "STRING",
     "concat_ws('.', CAST((n >> 24) & 255 AS STRING), CAST((n >> 16) & 255 AS STRING), "
     "CAST((n >> 8) & 255 AS STRING), CAST(n & 255 AS STRING))"),
    ("ts_of_ms", "ms BIGINT", "TIMESTAMP", "timestamp_millis(ms)"),
    ("utc_day", "ms BIGINT", "DATE", "date_from_unix_date(CAST(floor(ms / 86400000) AS INT))"),
    ("window_floor", "ms BIGINT, size_ms BIGINT", "BIGINT", "CAST(floor(ms / size_ms) AS BIGINT) * size_ms"),
    ("digits_or_null", "s STRING", "BIGINT",
     "CASE WHEN s RLIKE '^\\\\s*[0-9]+\\\\s*$' THEN try_cast(regexp_replace(s, '\\\\s', '') AS BIGINT) END"),
    ("int_or_null", "s STRING", "INT",
     "CASE WHEN s RLIKE '^\\\\s*-?[0-9]+\\\\s*$' THEN try_cast(regexp_replace(s, '\\\\s', '') AS INT) END"),
    ("url_parts", "url STRING", "STRUCT<path: STRING, query: STRING>",
     "named_struct('path', substring_index(url, '?', 1), 'query', CASE WHEN contains(url, '?') THEN substr(url, instr(url, '?') + 1) END)"),
]

TABLE_FUNCTIONS = [
    ("path_segments", "url STRING", "TABLE (position INT, segment STRING)",
     "SELECT CAST(p + 1 AS INT), seg FROM (SELECT posexplode_outer(filter(split(substring_index(url, '?', 1), '/'), "
     "x -> x != '')) AS (p, seg))"),
    ("tokens", "text STRING", "TABLE (token STRING)",
     "SELECT t FROM (SELECT explode(split(text, '(?U)\\\\s+')) AS t) WHERE t != ''"),
]


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the functions as temporary functions of the session."""
    names = []
    for name, params, returns, body in FUNCTIONS + TABLE_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
        names.append(name)
    return names
