"""DuckDB statements of what the line jobs compute, shared by the per-job SQL.

The tests run these over the same tables (registered as views under their
names) and compare the results with the Spark jobs.  DuckDB's own float cast
accepts a different set of spellings than the JVM grammar, so the statements
judge each text against the grammar first, then read NaN, Infinity, hex and
suffixed numbers explicitly.
"""

from __future__ import annotations

# The number grammar of ``sensorflow.functions.lines.NUMBER_PATTERN`` without
# its anchors (the DuckDB test matches the whole text).
NUMBER_BODY = (
    r"[\x00-\x20]*[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r")[\x00-\x20]*"
)

_HEX_VALUE = r"""(CASE WHEN t LIKE '-%' THEN -1.0 ELSE 1.0 END)
      * CAST(CAST('0x' || coalesce(nullif(replace(regexp_extract(t, '0[xX]([0-9a-fA-F.]*)[pP]', 1), '.', ''), ''), '0')
             AS UHUGEINT) AS DOUBLE)
      * pow(2.0, CAST(regexp_extract(t, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)
                 - 4 * length(regexp_extract(t, '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1)))"""


def float32_of_text_sql(text: str) -> str:
    """A DuckDB expression: the float32 value (as DOUBLE) of a text already known to be a number."""
    t = f"regexp_replace(regexp_replace({text}, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '')"
    hex_value = _HEX_VALUE.replace("t LIKE", f"{t} LIKE").replace("(t,", f"({t},")
    return f"""CAST(CASE
      WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS FLOAT)
      WHEN regexp_full_match({t}, '[+]?Infinity') THEN CAST('Infinity' AS FLOAT)
      WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS FLOAT)
      WHEN regexp_full_match({t}, '[+-]?0[xX].*') THEN CAST({hex_value} AS FLOAT)
      ELSE TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS FLOAT) END AS DOUBLE)"""


def judged_lines_cte(table: str = "wire_lines", columns: str = "line, arrived, src, seq",
                     timed: bool = True) -> str:
    """CTEs ``fields`` and ``judged``: every line with name, time, reason and value."""
    time = ", date_trunc('millisecond', arrived) AS time" if timed else ""
    return f"""fields AS (
  SELECT {columns}, split_part(line, ',', 1) AS name{time},
         CASE WHEN strpos(rtrim(line, ','), ',') > 0 THEN split_part(line, ',', 2) END AS f1
  FROM {table}),
judged AS (
  SELECT * EXCLUDE (f1),
         CASE WHEN f1 IS NULL THEN 'missing_value'
              WHEN NOT regexp_full_match(f1, '{NUMBER_BODY}') THEN 'bad_number' END AS reason,
         CASE WHEN f1 IS NOT NULL AND regexp_full_match(f1, '{NUMBER_BODY}')
              THEN {float32_of_text_sql('f1')} END AS value
  FROM fields)"""


def good_lines_cte(table: str = "wire_lines") -> str:
    """CTEs ending in ``good``: the good lines as readings."""
    return judged_lines_cte(table) + ",\ngood AS (SELECT * FROM judged WHERE reason IS NULL)"
