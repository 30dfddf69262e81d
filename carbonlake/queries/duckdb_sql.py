"""DuckDB SQL stating what several queries return.

Each constant is a self-contained query over the landing tables registered
as views under their own names (factor_raw, estimate_raw, country_codes,
report_requests, ...).  The tests run these in DuckDB and compare with the
Spark results; they are written independently of the Spark plans.
"""

# JSON-object test that never parses invalid text.
_OBJ = "(json_valid(raw_data) AND CASE WHEN json_valid(raw_data) THEN json_type(raw_data) END = 'OBJECT')"


def _text(path: str) -> str:
    return f"CASE WHEN is_object THEN json_extract_string(raw_data, '{path}') END"


def _jtype(path: str) -> str:
    return f"CASE WHEN is_object THEN json_type(raw_data, '{path}') END"


def _int_of(t: str, s: str) -> str:
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS INTEGER) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match(trim({s}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({s}) AS INTEGER) END")


def _dec_of(t: str, s: str) -> str:
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"AND NOT regexp_matches(lower({s}), 'nan|inf') "
            f"THEN TRY_CAST(trim({s}) AS DECIMAL(36,18)) END")


PARSED_FACTORS_CTE = f"""
pf0 AS (SELECT id AS landing_id, fetched_at, sector AS landing_sector, raw_data,
               {_OBJ} AS is_object FROM factor_raw),
pf1 AS (SELECT landing_id, fetched_at, landing_sector, is_object,
               {_text('$.id')} AS id, {_text('$.activity_id')} AS activity_id,
               {_text('$.name')} AS name, {_text('$.sector')} AS sector,
               {_text('$.category')} AS category, {_text('$.source')} AS source,
               {_text('$.region')} AS region, {_text('$.unit_type')} AS unit_type,
               {_text('$.unit')} AS unit,
               {_jtype('$.year')} AS yt, {_text('$.year')} AS ys,
               {_jtype('$.factor')} AS ft, {_text('$.factor')} AS fs
        FROM pf0),
pf2 AS (SELECT *, {_int_of('yt', 'ys')} AS year, {_dec_of('ft', 'fs')} AS factor FROM pf1),
pf AS (SELECT *, CASE WHEN NOT is_object THEN 'invalid_json'
                      WHEN id IS NULL THEN 'missing_id'
                      WHEN NOT (yt IS NULL OR yt = 'NULL' OR year IS NOT NULL) THEN 'bad_year'
                      WHEN NOT (ft IS NULL OR ft = 'NULL' OR factor IS NOT NULL) THEN 'bad_factor'
                 END AS reason FROM pf2),
sf AS (SELECT id, activity_id, name, sector, category, source, region, year, unit_type, unit,
              factor, landing_id
       FROM pf WHERE reason IS NULL
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY landing_id) = 1)
"""

PARSED_ESTIMATES_CTE = f"""
pe0 AS (SELECT id AS landing_id, fetched_at, raw_data, {_OBJ} AS is_object FROM estimate_raw),
pe1 AS (SELECT landing_id, fetched_at, is_object,
               {_text('$.emission_factor.id')} AS id,
               {_text('$.emission_factor.activity_id')} AS activity_id,
               {_text('$.emission_factor.name')} AS emission_factor_name,
               {_text('$.emission_factor.region')} AS region,
               {_text('$.emission_factor.source')} AS source,
               {_text('$.co2e_unit')} AS co2e_unit,
               {_text('$.activity_data.activity_unit')} AS activity_unit,
               {_jtype('$.emission_factor.year')} AS yt, {_text('$.emission_factor.year')} AS ys,
               {_jtype('$.co2e')} AS ct, {_text('$.co2e')} AS cs,
               {_jtype('$.activity_data.activity_value')} AS avt,
               {_text('$.activity_data.activity_value')} AS avs
        FROM pe0),
pe2 AS (SELECT *, {_int_of('yt', 'ys')} AS year, {_dec_of('ct', 'cs')} AS co2e,
               {_dec_of('avt', 'avs')} AS activity_value FROM pe1),
pe AS (SELECT *, CASE WHEN NOT is_object THEN 'invalid_json'
                      WHEN id IS NULL THEN 'missing_id'
                      WHEN NOT (yt IS NULL OR yt = 'NULL' OR year IS NOT NULL) THEN 'bad_year'
                      WHEN NOT (ct IS NULL OR ct = 'NULL' OR co2e IS NOT NULL) THEN 'bad_co2e'
                      WHEN NOT (avt IS NULL OR avt = 'NULL' OR activity_value IS NOT NULL)
                           THEN 'bad_activity_value'
                 END AS reason FROM pe2),
se AS (SELECT id, activity_id, emission_factor_name, region, year, source, co2e, co2e_unit,
              activity_value, activity_unit, landing_id
       FROM pe WHERE reason IS NULL
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY landing_id) = 1)
"""

REGIONS_CTE = f"""
lr AS (SELECT DISTINCT json_extract_string(raw_data, '$.region') AS region_code
       FROM factor_raw WHERE {_OBJ} AND json_extract_string(raw_data, '$.region') IS NOT NULL),
sr AS (SELECT lr.region_code,
              coalesce(e.name, p.name, 'Unknown') AS country_name,
              CASE WHEN e.name IS NOT NULL THEN 'code' WHEN p.name IS NOT NULL THEN 'parent'
                   ELSE 'none' END AS matched_by
       FROM lr
       LEFT JOIN country_codes e ON e.code = upper(lr.region_code)
       LEFT JOIN country_codes p ON p.code = upper(split_part(lr.region_code, '-', 1)))
"""

STAR_CTE = f"""
{PARSED_FACTORS_CTE},
{PARSED_ESTIMATES_CTE},
{REGIONS_CTE},
ys AS (SELECT DISTINCT year FROM sf WHERE year IS NOT NULL),
ss AS (SELECT DISTINCT sector FROM sf WHERE sector IS NOT NULL),
star AS (SELECT se.id, se.activity_id, sr.country_name, se.region AS region_code,
                sf.sector AS sector_name, se.year, sf.name AS emission_factor_name,
                se.co2e_unit, se.activity_unit, se.co2e, se.activity_value
         FROM se JOIN sf ON se.id = sf.id
         JOIN sr ON se.region = sr.region_code
         JOIN ss ON sf.sector = ss.sector
         JOIN ys ON se.year = ys.year),
summary AS (SELECT country_name, sector_name, year, emission_factor_name, co2e_unit, activity_unit,
                   CAST(avg(co2e) AS DOUBLE) AS avg_co2e, min(co2e) AS min_co2e,
                   max(co2e) AS max_co2e,
                   avg(CASE WHEN activity_value <> 0
                            THEN CAST(co2e AS DOUBLE) / CAST(activity_value AS DOUBLE) END)
                       AS avg_factor,
                   count(*) AS record_count
            FROM star
            GROUP BY ALL)
"""

SILVER_FACTORS_SQL = f"""WITH {PARSED_FACTORS_CTE}
SELECT id, activity_id, name, sector, category, source, region, year, unit_type, unit, factor FROM sf
"""

SILVER_ESTIMATES_SQL = f"""WITH {PARSED_ESTIMATES_CTE}
SELECT id, activity_id, emission_factor_name, region, year, source, co2e, co2e_unit,
       activity_value, activity_unit FROM se
"""

SILVER_REGIONS_SQL = f"""WITH {REGIONS_CTE} SELECT region_code, country_name FROM sr"""

REJECTED_RECORDS_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE}
SELECT 'factor_raw' AS source_table, landing_id AS id, reason FROM pf WHERE reason IS NOT NULL
UNION ALL
SELECT 'estimate_raw', landing_id, reason FROM pe WHERE reason IS NOT NULL
"""

DEDUP_FIRST_WINS_SQL = f"""WITH {PARSED_FACTORS_CTE}
SELECT id AS record_id, arg_min(landing_id, landing_id) AS id,
       arg_min(fetched_at, landing_id) AS fetched_at, count(*) AS copies
FROM pf WHERE is_object AND id IS NOT NULL GROUP BY id
"""

REGION_DIM_SQL = f"""WITH {REGIONS_CTE}
SELECT row_number() OVER (ORDER BY region_code COLLATE "binary") AS region_dim_id, region_code,
       country_name, 'factorhub.' || region_code AS source_system_key,
       'factorhub' AS source_system_code
FROM sr
"""

SECTOR_DIM_SQL = f"""WITH {PARSED_FACTORS_CTE}, d AS (SELECT DISTINCT sector FROM sf)
SELECT row_number() OVER (ORDER BY sector COLLATE "binary" NULLS LAST) AS sector_dim_id,
       sector AS sector_name, 'factorhub.' || coalesce(sector, '') AS source_system_key,
       'factorhub' AS source_system_code
FROM d
"""

YEAR_DIM_SQL = f"""WITH {PARSED_FACTORS_CTE}, d AS (SELECT DISTINCT year FROM sf WHERE year IS NOT NULL)
SELECT row_number() OVER (ORDER BY year) AS year_dim_id, year,
       'factorhub.' || CAST(year AS VARCHAR) AS source_system_key, 'factorhub' AS source_system_code
FROM d
"""

COUNTRY_LOOKUP_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE},
codes AS (SELECT region AS region_code FROM sf WHERE region IS NOT NULL
          UNION SELECT region FROM se WHERE region IS NOT NULL)
SELECT codes.region_code, coalesce(e.name, p.name, 'Unknown') AS country_name,
       CASE WHEN e.name IS NOT NULL THEN 'code' WHEN p.name IS NOT NULL THEN 'parent'
            ELSE 'none' END AS matched_by
FROM codes
LEFT JOIN country_codes e ON e.code = upper(codes.region_code)
LEFT JOIN country_codes p ON p.code = upper(split_part(codes.region_code, '-', 1))
"""

ESTIMATE_FACTOR_JOIN_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE}
SELECT se.id, sf.name AS factor_name, se.emission_factor_name AS estimate_name, sf.sector,
       se.region, se.year, se.co2e
FROM se JOIN sf ON se.id = sf.id
"""

STAR_JOIN_SQL = f"""WITH {STAR_CTE}
SELECT 'factorhub.' || id AS source_system_key, country_name, region_code, sector_name, year,
       emission_factor_name, co2e_unit, activity_unit, co2e, activity_value FROM star
"""

CO2E_SUMMARY_SQL = f"""WITH {STAR_CTE} SELECT * FROM summary"""

IMPLIED_FACTOR_SQL = f"""WITH {STAR_CTE},
r AS (SELECT country_name, sector_name, year,
             CASE WHEN activity_value <> 0
                  THEN CAST(co2e AS DOUBLE) / CAST(activity_value AS DOUBLE) END AS ratio
      FROM star)
SELECT country_name, sector_name, year, avg(ratio) AS implied_factor, count(ratio) AS rows_used,
       count(*) - count(ratio) AS rows_skipped
FROM r GROUP BY ALL
"""

COUNTRY_REPORT_SQL = f"""WITH {STAR_CTE}
SELECT country_name, avg(avg_co2e) AS avg_co2e FROM summary
WHERE country_name IN ('United States', 'Germany', 'France', 'Canada', 'Belgium')
  AND sector_name = 'Energy' AND year = 2021
GROUP BY country_name
"""

REPORT_SLICE_SQL = f"""WITH {STAR_CTE}
SELECT * FROM summary
WHERE country_name IN ('United States', 'Germany', 'France', 'Canada', 'Belgium')
  AND sector_name = 'Energy' AND year = 2021
"""

COUNTRY_MEAN_SQL = f"""WITH {STAR_CTE}
SELECT country_name, sector_name, year, avg(avg_co2e) AS mean_of_means, count(*) AS groups
FROM summary GROUP BY ALL
"""

FILTER_OPTIONS_SQL = f"""WITH {STAR_CTE}
SELECT DISTINCT 'country' AS kind, country_name AS value FROM summary
UNION SELECT DISTINCT 'sector', sector_name FROM summary
UNION SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM summary
"""

SORTED_YEARS_SQL = f"""WITH {STAR_CTE}, y AS (SELECT DISTINCT year FROM summary WHERE year IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position, year FROM y
"""

REPORT_BATCH_SQL = f"""WITH {STAR_CTE},
sel AS (SELECT DISTINCT request_id, sector, year, unnest(countries) AS country_name
        FROM report_requests
        WHERE countries IS NOT NULL AND sector IS NOT NULL AND year IS NOT NULL)
SELECT sel.request_id, sel.country_name, avg(s.avg_co2e) AS avg_co2e
FROM sel JOIN summary s
  ON s.country_name = sel.country_name AND s.sector_name = sel.sector AND s.year = sel.year
GROUP BY sel.request_id, sel.country_name
"""

DISTINCT_KEYS_SQL = f"""WITH {PARSED_FACTORS_CTE}, {REGIONS_CTE}
SELECT 'region' AS kind, region_code AS value FROM lr
UNION SELECT 'sector', sector FROM sf
UNION SELECT 'year', CAST(year AS VARCHAR) FROM sf WHERE year IS NOT NULL
"""

UNIQUE_KEY_CHECK_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE}
SELECT 'factor_raw' AS source_table, id AS key_value, count(*) AS occurrences,
       min(landing_id) AS first_id
FROM pf WHERE is_object AND id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'estimate_raw', id, count(*), min(landing_id)
FROM pe WHERE is_object AND id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

FOREIGN_KEY_CHECK_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE}, {REGIONS_CTE}
SELECT 'id' AS column_name, id AS value, count(*) AS rows FROM se
WHERE id NOT IN (SELECT id FROM sf) GROUP BY id
UNION ALL
SELECT 'region', region, count(*) FROM se
WHERE region IS NOT NULL AND region NOT IN (SELECT region_code FROM sr) GROUP BY region
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), count(*) FROM se
WHERE year IS NOT NULL AND year NOT IN (SELECT year FROM sf WHERE year IS NOT NULL) GROUP BY year
"""

ESTIMATE_DROP_REASONS_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE}, {REGIONS_CTE}
SELECT se.id,
       CASE WHEN sf.id IS NULL THEN 'no_factor'
            WHEN se.region IS NULL OR se.region NOT IN (SELECT region_code FROM sr) THEN 'no_region'
            WHEN sf.sector IS NULL THEN 'no_sector'
            WHEN se.year IS NULL OR se.year NOT IN (SELECT year FROM sf WHERE year IS NOT NULL)
                 THEN 'no_year'
            ELSE 'fact' END AS outcome
FROM se LEFT JOIN sf ON se.id = sf.id
"""

ESTIMATE_NAME_MISMATCH_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE},
j AS (SELECT se.id, sf.name AS fn, se.emission_factor_name AS en, sf.region AS fr,
             se.region AS er, sf.year AS fy, se.year AS ey
      FROM se JOIN sf ON se.id = sf.id)
SELECT id, 'name' AS field, fn AS factor_value, en AS estimate_value, 'factor' AS fact_uses
FROM j WHERE fn IS DISTINCT FROM en
UNION ALL
SELECT id, 'region', fr, er, 'estimate' FROM j WHERE fr IS DISTINCT FROM er
UNION ALL
SELECT id, 'year', CAST(fy AS VARCHAR), CAST(ey AS VARCHAR), 'estimate' FROM j
WHERE fy IS DISTINCT FROM ey
"""

FETCH_FRESHNESS_SQL = """
WITH m AS (SELECT sector, fetched_at,
                  max(fetched_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      AS prev_max
           FROM factor_raw)
SELECT sector, count(*) AS rows, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(*) FILTER (WHERE fetched_at < prev_max) AS late_rows
FROM m GROUP BY sector
"""

SECTOR_YEAR_COVERAGE_SQL = f"""WITH {STAR_CTE}
SELECT sector_name, year, count(*) AS facts, count(DISTINCT country_name) AS countries,
       count(*) FILTER (WHERE country_name = 'Unknown') AS unknown_facts,
       count(*) FILTER (WHERE activity_unit = 'kWh') AS energy_facts
FROM star GROUP BY ALL
"""

COUNTRY_RANK_BY_SECTOR_SQL = f"""WITH {STAR_CTE},
a AS (SELECT sector_name, year, country_name, CAST(avg(co2e) AS DOUBLE) AS avg_co2e,
             count(*) AS facts
      FROM star WHERE co2e IS NOT NULL AND country_name IS NOT NULL AND sector_name IS NOT NULL
                  AND year IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sector_name, year
                                        ORDER BY avg_co2e DESC, country_name COLLATE "binary")
                     AS INTEGER) AS rank FROM a)
SELECT sector_name, year, rank, country_name, avg_co2e, facts FROM r WHERE rank <= 5
"""

CO2E_PERCENTILES_SQL = f"""WITH {STAR_CTE}
SELECT country_name, sector_name, count(*) AS n,
       quantile_cont(CAST(co2e AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(co2e AS DOUBLE), 0.9) AS p90
FROM star WHERE co2e IS NOT NULL GROUP BY ALL
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""WITH {STAR_CTE},
a AS (SELECT country_name, sector_name, year, CAST(avg(co2e) AS DOUBLE) AS avg_co2e
      FROM star WHERE co2e IS NOT NULL AND co2e_unit = 'kg' GROUP BY ALL),
l AS (SELECT *, lag(year) OVER w AS prev_year, lag(avg_co2e) OVER w AS prev_avg
      FROM a WINDOW w AS (PARTITION BY country_name, sector_name ORDER BY year))
SELECT country_name, sector_name, year, avg_co2e, prev_year, prev_avg,
       avg_co2e - prev_avg AS change,
       CASE WHEN prev_avg <> 0 THEN (avg_co2e - prev_avg) / prev_avg END AS pct_change
FROM l
"""

ENERGY_FACTORS_SQL = f"""WITH p AS (SELECT id, raw_data, {_OBJ} AS is_object FROM factor_raw)
SELECT id, {_text('$.id')} AS record_id, {_text('$.activity_id')} AS activity_id,
       {_text('$.region')} AS region, {_text('$.year')} AS year_text
FROM p WHERE is_object AND json_type(raw_data, '$.unit_type') = 'VARCHAR'
         AND json_extract_string(raw_data, '$.unit_type') = 'Energy'
"""

REGION_NORMALIZATION_AUDIT_SQL = f"""WITH {REGIONS_CTE},
c AS (SELECT json_extract_string(raw_data, '$.region') AS region_code, count(*) AS rows
      FROM factor_raw WHERE {_OBJ} AND json_extract_string(raw_data, '$.region') IS NOT NULL
      GROUP BY 1)
SELECT sr.region_code, sr.country_name,
       CASE WHEN sr.region_code = '' THEN 'empty'
            WHEN sr.region_code <> trim(sr.region_code) THEN 'white_space'
            WHEN regexp_matches(sr.region_code, '[a-z]') THEN 'lower_case'
            WHEN sr.matched_by = 'parent' THEN 'sub_national'
            WHEN sr.country_name = 'Unknown' THEN 'unknown'
            ELSE 'ok' END AS issue,
       c.rows
FROM sr JOIN c ON sr.region_code = c.region_code
"""

SURROGATE_KEYS_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE}
SELECT 'factor' AS source_table, id AS record_id, landing_id,
       row_number() OVER (ORDER BY landing_id) AS seq FROM sf
UNION ALL
SELECT 'estimate', id, landing_id, row_number() OVER (ORDER BY landing_id) FROM se
"""

DAILY_REPLAY_SQL = f"""WITH {PARSED_FACTORS_CTE},
a AS (SELECT id, landing_id, CAST(timezone('UTC', fetched_at) AS DATE) AS load_day
      FROM pf WHERE reason IS NULL),
w AS (SELECT id, arg_min(landing_id, (load_day, landing_id)) AS landing_id,
             min(load_day) AS load_day, min(landing_id) AS one_shot
      FROM a GROUP BY id)
SELECT id, landing_id, load_day, landing_id <> one_shot AS changed_vs_one_shot FROM w
"""

ACTIVITY_FACTOR_COUNTS_SQL = f"""WITH {PARSED_FACTORS_CTE},
s AS (SELECT activity_id, count(*) AS factors, count(DISTINCT region) AS regions,
             count(DISTINCT year) AS years,
             count(*) FILTER (WHERE unit_type = 'Energy') / count(*) AS energy_share
      FROM sf GROUP BY activity_id),
l AS (SELECT activity_id, count(*) AS landings FROM pf WHERE is_object GROUP BY activity_id)
SELECT s.activity_id, s.factors, s.regions, s.years, coalesce(l.landings, 0) AS landings,
       s.energy_share
FROM s LEFT JOIN l ON s.activity_id IS NOT DISTINCT FROM l.activity_id
"""

ACTIVITY_REGION_COMPARISON_SQL = f"""WITH {STAR_CTE},
nn AS (SELECT * FROM star WHERE co2e IS NOT NULL),
lo AS (SELECT activity_id, activity_unit, co2e_unit, year, country_name AS lowest_country
       FROM nn QUALIFY row_number() OVER (PARTITION BY activity_id, activity_unit, co2e_unit, year
                                          ORDER BY co2e, country_name COLLATE "binary") = 1),
hi AS (SELECT activity_id, activity_unit, co2e_unit, year, country_name AS highest_country
       FROM nn QUALIFY row_number() OVER (PARTITION BY activity_id, activity_unit, co2e_unit, year
                                          ORDER BY co2e DESC, country_name COLLATE "binary") = 1),
g AS (SELECT activity_id, activity_unit, co2e_unit, year, count(DISTINCT country_name) AS countries,
             min(co2e) AS min_co2e, max(co2e) AS max_co2e
      FROM nn GROUP BY ALL)
SELECT g.activity_id, g.activity_unit, g.co2e_unit, g.year, g.countries, g.min_co2e, g.max_co2e,
       CASE WHEN g.min_co2e <> 0 THEN CAST(g.max_co2e AS DOUBLE) / CAST(g.min_co2e AS DOUBLE) END
           AS spread,
       lo.lowest_country, hi.highest_country
FROM g
JOIN lo ON g.activity_id IS NOT DISTINCT FROM lo.activity_id
       AND g.activity_unit IS NOT DISTINCT FROM lo.activity_unit
       AND g.co2e_unit IS NOT DISTINCT FROM lo.co2e_unit AND g.year IS NOT DISTINCT FROM lo.year
JOIN hi ON g.activity_id IS NOT DISTINCT FROM hi.activity_id
       AND g.activity_unit IS NOT DISTINCT FROM hi.activity_unit
       AND g.co2e_unit IS NOT DISTINCT FROM hi.co2e_unit AND g.year IS NOT DISTINCT FROM hi.year
"""

DIMENSION_KEY_LOOKUP_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE}, {REGIONS_CTE},
rd AS (SELECT region_code, row_number() OVER (ORDER BY region_code COLLATE "binary") AS region_dim_id
       FROM sr),
sd AS (SELECT sector, row_number() OVER (ORDER BY sector COLLATE "binary" NULLS LAST) AS sector_dim_id
       FROM (SELECT DISTINCT sector FROM sf)),
yd AS (SELECT year, row_number() OVER (ORDER BY year) AS year_dim_id
       FROM (SELECT DISTINCT year FROM sf WHERE year IS NOT NULL))
SELECT se.id, rd.region_dim_id, sd.sector_dim_id, yd.year_dim_id
FROM se JOIN sf ON se.id = sf.id
JOIN rd ON se.region = rd.region_code
JOIN sd ON sf.sector = sd.sector
JOIN yd ON se.year = yd.year
"""

QUARANTINE_SUMMARY_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE},
r AS (SELECT 'factor_raw' AS source_table, landing_id, fetched_at, reason FROM pf
      WHERE reason IS NOT NULL
      UNION ALL
      SELECT 'estimate_raw', landing_id, fetched_at, reason FROM pe WHERE reason IS NOT NULL)
SELECT source_table, reason, CAST(timezone('UTC', fetched_at) AS DATE) AS landing_day,
       count(*) AS rows, min(landing_id) AS first_id, max(landing_id) AS last_id
FROM r GROUP BY ALL
"""

ESTIMATE_COVERAGE_SQL = f"""WITH {STAR_CTE}
SELECT sector, year, count(*) AS records, count(*) FILTER (WHERE id IN (SELECT id FROM se)) AS estimated,
       count(*) FILTER (WHERE id IN (SELECT id FROM star)) AS in_fact,
       count(*) FILTER (WHERE id IN (SELECT id FROM se)) / count(*) AS estimated_share,
       count(*) FILTER (WHERE id IN (SELECT id FROM star)) / count(*) AS fact_share
FROM sf WHERE unit_type = 'Energy' GROUP BY sector, year
"""

ESTIMATE_BACKLOG_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE},
p AS (SELECT activity_id, region, year, min(landing_id) AS first_id,
             list_sort(list(id)) AS record_ids
      FROM sf
      WHERE unit_type = 'Energy' AND activity_id IS NOT NULL AND id NOT IN (SELECT id FROM se)
        AND NOT EXISTS (SELECT 1 FROM se WHERE se.activity_id IS NOT DISTINCT FROM sf.activity_id
                          AND se.region IS NOT DISTINCT FROM sf.region
                          AND se.year IS NOT DISTINCT FROM sf.year)
      GROUP BY ALL),
n AS (SELECT *, row_number() OVER (ORDER BY first_id) - 1 AS k FROM p)
SELECT k // 100 + 1 AS batch_no, k % 100 AS position, activity_id, region, year, record_ids,
       '{{"emission_factor": {{"activity_id": ' || to_json(activity_id)
       || ', "data_version": "20.20", "region": ' || coalesce(to_json(region), 'null')
       || ', "year": ' || coalesce(CAST(year AS VARCHAR), 'null')
       || '}}, "parameters": {{"energy": 1000, "energy_unit": "kWh"}}}}' AS request
FROM n
"""

FACTOR_RECONCILIATION_SQL = f"""WITH {PARSED_FACTORS_CTE}, {PARSED_ESTIMATES_CTE},
kwh(unit, n) AS (VALUES ('kWh', 1.0::DOUBLE), ('MWh', 1000.0), ('GJ', 1000.0 / 3.6),
                        ('MMBTU', 1000 / 3.412142), ('therm', 100 / 3.412142)),
j AS (SELECT sf.id, sf.unit, sf.factor,
             CASE WHEN se.activity_value <> 0
                  THEN se.co2e::DOUBLE / se.activity_value::DOUBLE / a.n * b.n END AS implied_factor
      FROM se JOIN sf ON se.id = sf.id LEFT JOIN kwh a ON a.unit = se.activity_unit
      LEFT JOIN kwh b ON sf.unit = se.co2e_unit || '/' || b.unit)
SELECT *, CASE WHEN factor <> 0 THEN implied_factor / factor::DOUBLE END AS ratio FROM j
"""

FACTOR_CHANGE_LOG_SQL = f"""WITH {PARSED_FACTORS_CTE},
a AS (SELECT *, row(activity_id, name, sector, category, source, region, year, unit_type, unit,
                    factor) AS content
      FROM pf WHERE reason IS NULL),
o AS (SELECT *, row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w AS opens
      FROM a WINDOW w AS (PARTITION BY id ORDER BY landing_id)),
v AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY id ORDER BY landing_id) AS version
      FROM o),
g AS (SELECT id, version, min(landing_id) AS landing_id, count(*) AS landings FROM v GROUP BY ALL)
SELECT g.id, g.version, g.landing_id, lead(g.landing_id) OVER w AS next_landing_id, v.fetched_at,
       lead(g.landing_id) OVER w IS NULL AS is_current, g.landings, activity_id, name, sector,
       category, source, region, year, unit_type, unit, factor
FROM g JOIN v ON v.landing_id = g.landing_id
WINDOW w AS (PARTITION BY g.id ORDER BY g.version)
"""

LANDING_COMPACTION_SQL = """
SELECT 'factor_raw' AS source_table, min(id) AS id, count(*) AS copies, max(fetched_at) AS last_fetched
FROM factor_raw GROUP BY raw_data, sector
UNION ALL
SELECT 'estimate_raw', min(id), count(*), max(fetched_at) FROM estimate_raw GROUP BY raw_data, activity_id
"""


def _gas(name: str) -> str:
    path = f"$.constituent_gases.{name}"
    return (f"avg(CASE WHEN json_type(e.raw_data, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(e.raw_data, '{path}') AS DOUBLE) END) AS avg_{name}")


GHG_SCOPE_REPORT_SQL = f"""WITH {STAR_CTE},
s AS (SELECT sf.id, unnest(CASE WHEN len(l) > 0 THEN l ELSE [NULL] END) AS scope
      FROM sf JOIN (SELECT id, list_distinct(CAST(json_extract(raw_data, '$.scopes') AS VARCHAR[])) AS l
                    FROM factor_raw WHERE id IN (SELECT landing_id FROM sf)) r ON r.id = sf.landing_id)
SELECT star.country_name, s.scope, star.year, star.co2e_unit, count(*) AS facts,
       CAST(avg(star.co2e) AS DOUBLE) AS avg_co2e, {_gas('co2')}, {_gas('ch4')}, {_gas('n2o')}
FROM star JOIN s ON s.id = star.id JOIN se ON se.id = star.id
JOIN estimate_raw e ON e.id = se.landing_id
GROUP BY ALL
"""

# Query name -> DuckDB SQL.
DUCKDB_SQL = {
    "silver_factors": SILVER_FACTORS_SQL,
    "silver_estimates": SILVER_ESTIMATES_SQL,
    "silver_regions": SILVER_REGIONS_SQL,
    "rejected_records": REJECTED_RECORDS_SQL,
    "dedup_first_wins": DEDUP_FIRST_WINS_SQL,
    "region_dim": REGION_DIM_SQL,
    "sector_dim": SECTOR_DIM_SQL,
    "year_dim": YEAR_DIM_SQL,
    "country_lookup": COUNTRY_LOOKUP_SQL,
    "estimate_factor_join": ESTIMATE_FACTOR_JOIN_SQL,
    "star_join": STAR_JOIN_SQL,
    "co2e_summary": CO2E_SUMMARY_SQL,
    "implied_factor": IMPLIED_FACTOR_SQL,
    "country_report": COUNTRY_REPORT_SQL,
    "report_slice": REPORT_SLICE_SQL,
    "country_mean": COUNTRY_MEAN_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "sorted_years": SORTED_YEARS_SQL,
    "report_batch": REPORT_BATCH_SQL,
    "distinct_keys": DISTINCT_KEYS_SQL,
    "unique_key_check": UNIQUE_KEY_CHECK_SQL,
    "foreign_key_check": FOREIGN_KEY_CHECK_SQL,
    "estimate_drop_reasons": ESTIMATE_DROP_REASONS_SQL,
    "estimate_name_mismatch": ESTIMATE_NAME_MISMATCH_SQL,
    "fetch_freshness": FETCH_FRESHNESS_SQL,
    "sector_year_coverage": SECTOR_YEAR_COVERAGE_SQL,
    "country_rank_by_sector": COUNTRY_RANK_BY_SECTOR_SQL,
    "co2e_percentiles": CO2E_PERCENTILES_SQL,
    "year_over_year_change": YEAR_OVER_YEAR_CHANGE_SQL,
    "energy_factors": ENERGY_FACTORS_SQL,
    "region_normalization_audit": REGION_NORMALIZATION_AUDIT_SQL,
    "surrogate_keys": SURROGATE_KEYS_SQL,
    "daily_replay": DAILY_REPLAY_SQL,
    "activity_factor_counts": ACTIVITY_FACTOR_COUNTS_SQL,
    "activity_region_comparison": ACTIVITY_REGION_COMPARISON_SQL,
    "dimension_key_lookup": DIMENSION_KEY_LOOKUP_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "estimate_coverage": ESTIMATE_COVERAGE_SQL,
    "estimate_backlog": ESTIMATE_BACKLOG_SQL,
    "factor_reconciliation": FACTOR_RECONCILIATION_SQL,
    "factor_change_log": FACTOR_CHANGE_LOG_SQL,
    "landing_compaction": LANDING_COMPACTION_SQL,
    "ghg_scope_report": GHG_SCOPE_REPORT_SQL,
}
