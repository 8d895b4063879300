"""DuckDB statements stating the results of the text-line queries."""

LINE_COUNT = "SELECT file_name, count(*) AS n_lines FROM text_lines GROUP BY file_name"

# string_split keeps empty pieces, like splitting at every single space.
WORD_COUNT = """
SELECT word, count(*) AS n FROM (
  SELECT regexp_replace(unnest(string_split(line, ' ')), '[^A-Za-z0-9]', '', 'g') AS word FROM text_lines)
GROUP BY word
"""

SEARCH_INDEX = r"""
WITH words AS (SELECT lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+'))) AS word, file_name, line_no FROM text_lines),
     held AS (SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines FROM words GROUP BY ALL)
SELECT *, n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight FROM held
"""
