"""DuckDB statements stating the results of the tagged-jobs questions.

Each statement reads ``job_tags`` and states the result of the like-named
function in :mod:`mercato.plans.jobs` (both its DataFrame and its Spark SQL
form); the tests run them and compare.
"""


def _tags(col: str) -> str:
    """Labels of a '-'-joined tag column; empty for NULL or 'No found'."""
    return (f"CASE WHEN {col} IS NULL OR {col} = 'No found' THEN []::VARCHAR[] "
            f"ELSE list_filter(string_split({col}, '-'), lambda x: x <> '') END")


FEATURES = f"""
SELECT job_id,
  CAST(len({_tags('languages')}) AS INTEGER) AS n_languages,
  CAST(len({_tags('certifications')}) AS INTEGER) AS n_certifications,
  CAST(len({_tags('soft_skills')}) AS INTEGER) AS n_soft_skills,
  CAST(len({_tags('programming_languages')}) AS INTEGER) AS n_programming_languages,
  CAST(len({_tags('technologies')}) AS INTEGER) AS n_technologies,
  CAST(len({_tags('knowledge')}) AS INTEGER) AS n_knowledge,
  CASE WHEN academic_degrees IS NOT NULL AND academic_degrees <> 'No found' THEN 1 ELSE 0 END AS n_academic_degrees,
  CASE WHEN job_level = 'Mid senior' THEN 1 ELSE 0 END AS num_job_level,
  CASE job_type WHEN 'Onsite' THEN 2 WHEN 'Remote' THEN 1 ELSE 0 END AS num_job_type,
  CASE search_country WHEN 'United States' THEN 3 WHEN 'United Kingdom' THEN 2 WHEN 'Canada' THEN 1 ELSE 0 END
    AS num_search_country
FROM job_tags
"""

LABEL_INDEX = f"""
WITH f AS ({FEATURES}),
     s AS (SELECT 'num_job_level' AS target, num_job_level AS code FROM f
           UNION ALL SELECT 'num_job_type', num_job_type FROM f
           UNION ALL SELECT 'num_search_country', num_search_country FROM f),
     c AS (SELECT target, code, count(*) AS n FROM s GROUP BY ALL)
SELECT target, code, n, CAST(row_number() OVER (PARTITION BY target ORDER BY n DESC, code) - 1 AS INTEGER)
  AS label_index FROM c
"""

MAJORITY_BASELINE_METRICS = f"""
WITH f AS (SELECT num_job_type AS label FROM ({FEATURES})),
     c AS (SELECT label, count(*) AS support FROM f GROUP BY label),
     m AS (SELECT label AS maj FROM c ORDER BY support DESC, label LIMIT 1),
     t AS (SELECT sum(support) AS total FROM c),
     x AS (SELECT c.label, c.support,
             CASE WHEN c.label = m.maj THEN c.support ELSE 0 END AS tp,
             CASE WHEN c.label = m.maj THEN t.total ELSE 0 END AS predicted, t.total FROM c, m, t),
     y AS (SELECT label, support, tp / support AS recall,
             CASE WHEN total - support > 0 THEN (predicted - tp) / (total - support) END AS fp_rate,
             CASE WHEN predicted > 0 THEN tp / predicted END AS precision FROM x)
SELECT label::INTEGER AS label, support, recall AS tp_rate, fp_rate, precision, recall,
  CASE WHEN precision IS NOT NULL AND precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END
    AS f_measure FROM y
"""

SKILL_AND_LANGUAGES = """
SELECT job_id, job_name, programming_languages, soft_skills FROM job_tags
WHERE contains(soft_skills, 'Teamwork') AND contains(programming_languages, 'Python')
  AND contains(programming_languages, 'Java')
"""

CITY_WITH_DEGREE = """
SELECT job_name, count(*) AS job_count FROM job_tags
WHERE search_city = 'Cincinnati' AND academic_degrees IS NOT NULL AND academic_degrees <> 'No found'
GROUP BY job_name ORDER BY job_count DESC, job_name LIMIT 5
"""

KNOWLEDGE_CERTIFIED = """
SELECT job_id, job_name, knowledge, certifications FROM job_tags
WHERE contains(lower(knowledge), 'web development') AND contains(lower(certifications), 'certified')
"""

KNOWLEDGE_AND_DEGREE = """
SELECT job_id, job_name, job_location, search_city, search_country FROM job_tags
WHERE contains(knowledge, 'Agile') AND academic_degrees = 'Bachelors'
"""

KNOWLEDGE_AND_DEGREE_SQL = """
SELECT job_id, job_name, job_location, search_city, search_country FROM job_tags
WHERE contains(lower(knowledge), 'agile') AND academic_degrees = 'Bachelors'
"""

AVG_SKILLS_BY_LEVEL = f"""
SELECT job_level, avg(len({_tags('soft_skills')}))::DOUBLE AS avg_skills FROM job_tags GROUP BY job_level
"""

TOP_LANGUAGE = f"""
SELECT programming_language, count(*) AS count FROM (
  SELECT unnest({_tags('programming_languages')}) AS programming_language FROM job_tags WHERE job_type = 'Onsite')
GROUP BY ALL ORDER BY count DESC, programming_language LIMIT 1
"""

KNOWLEDGE_COUNTS = f"""
SELECT knowledge_area, count(*) AS count FROM (SELECT unnest({_tags('knowledge')}) AS knowledge_area FROM job_tags)
GROUP BY ALL ORDER BY count DESC, knowledge_area
"""

SKILL_COUNTS = f"""
SELECT skill, count(*) AS count FROM (
  SELECT unnest({_tags('programming_languages')} || {_tags('technologies')}) AS skill FROM job_tags)
GROUP BY ALL
"""

SKILL_QUARTILE_MEMBERS = f"""
WITH c AS ({SKILL_COUNTS}),
     q AS (SELECT quantile_disc(count, 0.25) AS q25, quantile_disc(count, 0.5) AS q50,
                  quantile_disc(count, 0.75) AS q75 FROM c)
SELECT skill, count, CASE WHEN count <= q25 THEN 'Q4' WHEN count <= q50 THEN 'Q3'
                          WHEN count <= q75 THEN 'Q2' ELSE 'Q1' END AS skill_quartile
FROM c, q
"""

SKILL_QUARTILES = f"""
SELECT skill_quartile, list_sort(list(skill)) AS skills FROM ({SKILL_QUARTILE_MEMBERS}) GROUP BY skill_quartile
"""
