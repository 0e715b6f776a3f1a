"""Reference SQL (DuckDB dialect) for the JSON extraction jobs."""

_AMOUNT = r"'^([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*([千万亿]?)$'"


def _amount(expr: str) -> str:
    """A decimal number with an optional unit, exact, truncated to BIGINT."""
    return (f"CAST(trunc(TRY_CAST(regexp_extract(trim({expr}), {_AMOUNT}, 1) AS DECIMAL(38,8)) * "
            f"CASE regexp_extract(trim({expr}), {_AMOUNT}, 3) WHEN '千' THEN 1000 WHEN '万' THEN 10000 "
            f"WHEN '亿' THEN 100000000 ELSE 1 END) AS BIGINT)")


def _percent(expr: str) -> str:
    return f"CAST(round(TRY_CAST(replace(trim({expr}), '%', '') AS DECIMAL(38,8)) / 100, 4) AS DOUBLE)"


def _usable(kind: str) -> str:
    return f"""
SELECT DISTINCT day, kind, url, final_url, status, body FROM web_payloads
WHERE kind = '{kind}' AND status = 200 AND json_valid(body) AND json_extract_string(body, '$.status') = 'success'
  AND json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0"""


PARSE_DAILY_RANKING = f"""
WITH usable AS ({_usable('ranking')}),
entries AS (
  SELECT day, CAST(p AS INTEGER) AS pos, json_extract(body, '$.data[' || p || ']') AS d
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS p FROM usable)
)
SELECT day, pos,
  TRY_CAST(json_extract_string(d, '$.rank') AS INTEGER) AS rank,
  json_extract_string(d, '$.id') AS id,
  json_extract_string(d, '$.movieName') AS movieName,
  TRY_CAST(json_extract_string(d, '$.boxOfficeIndexNum') AS DOUBLE) AS boxOfficeIndexNum,
  TRY_CAST(json_extract_string(d, '$.popShowIndexNum') AS DOUBLE) AS popShowIndexNum,
  TRY_CAST(trim(json_extract_string(d, '$.showDays')) AS INTEGER) AS showDays,
  TRY_CAST(json_extract_string(d, '$.boxofficeNum') AS BIGINT) AS boxOffice,
  TRY_CAST(json_extract_string(d, '$.totalBoxofficeNum') AS BIGINT) AS totalBoxOffice,
  {_percent("json_extract_string(d, '$.boxOfficeRate')")} AS boxOfficeRate,
  {_percent("json_extract_string(d, '$.scheduleRate')")} AS scheduleRate,
  {_percent("json_extract_string(d, '$.ticketSeatRate')")} AS ticketSeatRate,
  TRY_CAST(trim(json_extract_string(d, '$.avgPerson')) AS INTEGER) AS avgPerson,
  json_extract_string(d, '$.seat') AS seat,
  json_extract_string(d, '$.showCount') AS showCount,
  json_extract_string(d, '$.person') AS person,
  json_extract_string(d, '$.tickes') AS tickes,
  CASE WHEN trim(json_extract_string(d, '$.releaseDay')) = '点映' THEN 0
       ELSE TRY_CAST(trim(json_extract_string(d, '$.releaseDay')) AS INTEGER) END AS releaseDay
FROM entries
"""

AREA_EXTRACTION = f"""
WITH usable AS ({_usable('province')}),
entries AS (
  SELECT day, json_extract(body, '$.data[' || p || ']') AS d
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS p FROM usable)
)
SELECT strftime(day, '%Y-%m-%d') AS time,
  TRY_CAST(trim(json_extract_string(d, '$.provinceId')) AS INTEGER) AS province_id,
  json_extract_string(d, '$.provinceName') AS province,
  {_amount("json_extract_string(d, '$.boxoffice')")} AS box
FROM entries
"""
