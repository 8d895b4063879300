"""DuckDB statements stating the results of the posting queries.

DuckDB's regular expressions have no look-arounds, so a whole-word keyword
hit is written here as ``(^|non-word)keyword(non-word|$)``, a formulation
independent of the one in :mod:`mercato.operators.text`.
"""

_TITLE = "lower(trim(regexp_replace(job_title, '[^a-zA-Z]+', ' ', 'g')))"
_SUMMARY = "lower(trim(regexp_replace(job_summary, '[^a-zA-Z]+', ' ', 'g')))"
_SKILLS = "lower(trim(regexp_replace(job_skills, '[^a-zA-Z0-9#+]+', ' ', 'g')))"

CLEAN_TEXT = f"""
SELECT job_link, {_TITLE} AS title_clean, {_SUMMARY} AS summary_clean, {_SKILLS} AS skills_clean FROM postings
"""

COMPLETE_ROWS = """
SELECT * EXCLUDE (job_link, first_seen) FROM postings
WHERE COLUMNS(* EXCLUDE (job_link, first_seen)) IS NOT NULL
"""

# Rows numbered, cleaned, and the summary without stop words, lemmas applied.
_TOKENS = f"""
WITH p AS (SELECT row_number() OVER () AS rid, *, {_TITLE} AS title_clean, {_SUMMARY} AS summary_clean,
                  {_SKILLS} AS skills_clean FROM postings),
     tok AS (SELECT rid, unnest(string_split(summary_clean, ' ')) AS tok,
                    generate_subscripts(string_split(summary_clean, ' '), 1) AS pos
             FROM p WHERE summary_clean IS NOT NULL AND summary_clean <> ''),
     kept AS (SELECT rid, pos, coalesce(l.lemma, tok) AS tok FROM tok
              LEFT JOIN lemma_forms l ON l.form = tok.tok
              WHERE tok.tok NOT IN (SELECT word FROM stop_words)),
     agg AS (SELECT rid, string_agg(tok, ' ' ORDER BY pos) AS s FROM kept GROUP BY rid),
     pt AS (SELECT p.*, CASE WHEN p.summary_clean IS NULL THEN NULL ELSE coalesce(agg.s, '') END
                          AS summary_tokens FROM p LEFT JOIN agg USING (rid))
"""

SUMMARY_TOKENS = _TOKENS + "SELECT job_link, summary_tokens FROM pt"

_PATTERN = """(CASE WHEN regexp_matches(keyword, '^[A-Za-z0-9_]') THEN '(^|[^A-Za-z0-9_])' ELSE '' END
   || regexp_replace(keyword, '([.^$*+?()\\[\\]{}|\\\\])', '\\\\\\1', 'g')
   || CASE WHEN regexp_matches(keyword, '[A-Za-z0-9_]$') THEN '([^A-Za-z0-9_]|$)' ELSE '' END)"""

_KEYWORDS = f"""
     kw AS (SELECT DISTINCT dictionary, label, priority, keyword, '(?i)' || {_PATTERN} AS pat FROM keyword_lists),
"""

_NAMES = """h AS (SELECT pt.rid, kw.label, min(kw.priority) AS priority, count(DISTINCT kw.keyword) AS score
           FROM pt JOIN kw ON kw.dictionary = 'job_name' AND regexp_matches(pt.title_clean, kw.pat)
           GROUP BY ALL),
     b AS (SELECT rid, arg_min(label, (-score, priority)) AS job_name FROM h GROUP BY rid)"""

JOB_NAME = _TOKENS.replace("WITH p AS", "WITH " + _KEYWORDS.strip().rstrip(",") + ", p AS", 1) + f""",
{_NAMES}
SELECT pt.job_link, coalesce(b.job_name, 'other') AS job_name FROM pt LEFT JOIN b USING (rid)
"""

_TAGS = _TOKENS.replace("WITH p AS", "WITH " + _KEYWORDS.strip().rstrip(",") + ", p AS", 1) + """,
     d AS (SELECT DISTINCT dictionary FROM keyword_lists WHERE dictionary <> 'job_name'),
     txt AS (SELECT pt.rid, pt.job_link, pt.search_country, d.dictionary,
                    CASE WHEN d.dictionary IN ('programming_languages', 'technologies', 'knowledge')
                         THEN trim(coalesce(summary_tokens, '') || ' ' || coalesce(skills_clean, ''))
                         ELSE summary_tokens END AS t FROM pt, d),
     hits AS (SELECT txt.rid, txt.dictionary, kw.label FROM txt JOIN kw
              ON kw.dictionary = txt.dictionary AND regexp_matches(txt.t, kw.pat) GROUP BY ALL),
     lab AS (SELECT rid, dictionary, list_sort(list(label)) AS labels FROM hits GROUP BY ALL),
     tags AS (SELECT txt.rid, txt.job_link, txt.search_country, txt.dictionary,
                     coalesce(lab.labels, []::VARCHAR[]) AS labels
              FROM txt LEFT JOIN lab USING (rid, dictionary))
"""

KEYWORD_TAGS = _TAGS + "SELECT job_link, dictionary, labels FROM tags"

LABEL_COUNTS = _TAGS + """
SELECT search_country, dictionary, label, count(*) AS n FROM (
  SELECT search_country, dictionary, unnest(labels) AS label FROM tags) GROUP BY ALL
"""

TOP_DEGREE = _TAGS + """
SELECT job_link, CASE WHEN list_contains(labels, 'PhD') THEN 'PhD'
  WHEN list_contains(labels, 'Masters') THEN 'Masters' WHEN list_contains(labels, 'Associate') THEN 'Associate'
  WHEN list_contains(labels, 'Bachelors') THEN 'Bachelors' WHEN list_contains(labels, 'Diploma') THEN 'Diploma'
  WHEN list_contains(labels, 'Certificate') THEN 'Certificate' END AS academic_degree
FROM tags WHERE dictionary = 'academic_degrees'
"""

TOP_TERMS = _TOKENS.replace("FROM postings)", "FROM postings WHERE COLUMNS(* EXCLUDE (job_link, first_seen)) "
                            "IS NOT NULL)", 1) + """,
     terms AS (SELECT 'title' AS field, unnest(string_split(title_clean, ' ')) AS term FROM pt
               UNION ALL SELECT 'summary', unnest(string_split(summary_tokens, ' ')) FROM pt
               UNION ALL SELECT 'skills', unnest(string_split(skills_clean, ' ')) FROM pt),
     counts AS (SELECT field, term, count(*) AS n FROM terms WHERE term <> '' GROUP BY ALL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY n DESC, term) AS r FROM counts)
SELECT field, term, n FROM ranked
WHERE r <= CASE field WHEN 'title' THEN 10 ELSE 40 END AND term NOT IN (SELECT word FROM stop_words)
"""

UPSERT_KEYS = """
SELECT job_link, max(last_processed_time) AS last_processed_time FROM postings GROUP BY job_link
"""

PROFILE = """
SELECT column_name, data_type, n_rows, n_nulls FROM (
  UNPIVOT (SELECT count(*) AS n_rows,
      count(*) - count(job_link) AS job_link,
      count(*) - count(last_processed_time) AS last_processed_time,
      count(*) - count(job_title) AS job_title,
      count(*) - count(company) AS company,
      count(*) - count(job_location) AS job_location,
      count(*) - count(first_seen) AS first_seen,
      count(*) - count(search_city) AS search_city,
      count(*) - count(search_country) AS search_country,
      count(*) - count(search_position) AS search_position,
      count(*) - count(job_level) AS job_level,
      count(*) - count(job_type) AS job_type,
      count(*) - count(job_summary) AS job_summary,
      count(*) - count(job_skills) AS job_skills
    FROM postings)
  ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_nulls) u
JOIN (VALUES ('job_link', 'string'), ('last_processed_time', 'timestamp_ntz'), ('job_title', 'string'), ('company', 'string'), ('job_location', 'string'), ('first_seen', 'date'), ('search_city', 'string'), ('search_country', 'string'), ('search_position', 'string'), ('job_level', 'string'), ('job_type', 'string'), ('job_summary', 'string'), ('job_skills', 'string')) t(name, data_type) ON t.name = u.column_name
"""

# Latest processing wins; remaining columns (greatest first, nulls lowest) make ties repeatable.
UPSERT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_link ORDER BY last_processed_time DESC,
    job_title DESC NULLS LAST, company DESC NULLS LAST, job_location DESC NULLS LAST, first_seen DESC NULLS LAST, search_city DESC NULLS LAST, search_country DESC NULLS LAST, search_position DESC NULLS LAST, job_level DESC NULLS LAST, job_type DESC NULLS LAST, job_summary DESC NULLS LAST, job_skills DESC NULLS LAST) AS rn
  FROM postings) WHERE rn = 1
"""

_COMPLETE = UPSERT.replace("FROM postings)", "FROM postings WHERE COLUMNS(*) IS NOT NULL)")


def _list(dictionary: str) -> str:
    return f"""coalesce(nullif(max(array_to_string(labels, '-')) FILTER (dictionary = '{dictionary}'), ''), 'No found') AS {dictionary}"""


ENRICH_ROWS = (_TAGS + f""",
     {_NAMES},
     lists AS (SELECT rid, {_list("languages")}, {_list("certifications")}, {_list("soft_skills")}, {_list("programming_languages")},
                      {_list("technologies")}, {_list("knowledge")} FROM tags GROUP BY rid),
     degrees AS (SELECT rid, min_by(degree, rank) AS degree FROM tags
                 JOIN (VALUES ('PhD', 1), ('Masters', 2), ('Associate', 3), ('Bachelors', 4), ('Diploma', 5), ('Certificate', 6))
                      o(degree, rank) ON list_contains(labels, degree)
                 WHERE dictionary = 'academic_degrees' GROUP BY rid)
SELECT job_link, replace(replace(job_location, ',', '-'), '"', '') AS job_location, search_city, search_country, job_level, job_type,
       coalesce(job_name, 'other') AS job_name, languages, certifications, soft_skills, programming_languages, technologies,
       coalesce(degree, 'No found') AS academic_degrees, knowledge
FROM pt LEFT JOIN b USING (rid) LEFT JOIN lists USING (rid) LEFT JOIN degrees USING (rid)
""").replace("FROM postings)", f"FROM ({_COMPLETE}))", 1)

KEYWORD_COVERAGE = _TAGS + r""",
     k AS (SELECT DISTINCT dictionary, label, keyword FROM keyword_lists),
     raw AS (SELECT job_title AS title, coalesce(job_summary, '') AS summary, coalesce(job_skills, '') AS skills FROM postings),
     texts AS (SELECT 'job_name' AS dictionary, title AS t FROM raw
               UNION ALL SELECT d, summary FROM raw, (VALUES ('languages'), ('certifications'), ('soft_skills'), ('academic_degrees')) v(d)
               UNION ALL SELECT d, summary || ' ' || skills FROM raw, (VALUES ('programming_languages'), ('technologies'), ('knowledge')) v(d)),
     spaced AS (SELECT dictionary, regexp_replace(t, '\s+', ' ', 'g') AS t, count(*) AS n FROM texts GROUP BY ALL),
     raw_hits AS (SELECT k.*, sum(n) AS n_raw FROM k JOIN spaced s ON s.dictionary = k.dictionary
                  AND contains(lower(s.t), lower(k.keyword)) AND regexp_matches(s.t, '(?i)'
                      || CASE WHEN regexp_matches(keyword, '^[\pL\pM\p{Nd}_]') THEN '(^|[^\pL\pM\p{Nd}_])' ELSE '' END
                      || regexp_escape(keyword)
                      || CASE WHEN regexp_matches(keyword, '[\pL\pM\p{Nd}_]$') THEN '([^\pL\pM\p{Nd}_]|$)' ELSE '' END) GROUP BY ALL),
     clean AS (SELECT dictionary, t FROM txt UNION ALL SELECT 'job_name', title_clean FROM pt),
     clean_hits AS (SELECT k.*, count(*) AS n_clean FROM k JOIN kw USING (dictionary, label, keyword)
                    JOIN clean c ON c.dictionary = k.dictionary AND contains(c.t, lower(k.keyword)) AND regexp_matches(c.t, kw.pat)
                    GROUP BY ALL)
SELECT k.*, CAST(coalesce(n_raw, 0) AS BIGINT) AS n_raw, coalesce(n_clean, 0) AS n_clean
FROM k LEFT JOIN raw_hits USING (dictionary, label, keyword) LEFT JOIN clean_hits USING (dictionary, label, keyword)
"""

UNLISTED_SKILLS = f"""
WITH parts AS (SELECT job_link, unnest(string_split(job_skills, ',')) AS part FROM postings),
     listed AS (SELECT DISTINCT job_link, lower(trim(regexp_replace(part, '[^a-zA-Z0-9#+]+', ' ', 'g'))) AS skill FROM parts),
     kw AS (SELECT DISTINCT '(?i)' || {_PATTERN} AS pat FROM keyword_lists WHERE dictionary <> 'job_name')
SELECT skill, count(*) AS n FROM listed
WHERE skill <> '' AND NOT EXISTS (SELECT 1 FROM kw WHERE regexp_matches(skill, pat)) GROUP BY skill
"""
