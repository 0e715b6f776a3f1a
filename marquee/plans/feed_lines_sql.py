"""Reference SQL (DuckDB dialect) for parsing feed lines.

A line counts if, after a bare ``NaN`` is read as ``null``, it is a JSON array
whose elements are all objects. Each field keeps its value only when its JSON
type fits: text for text fields, integers for amounts and ids, arrays for lists.
"""


def _parsed(table: str, fields: dict[str, str]) -> str:
    cols = []
    for name, kind in fields.items():
        path = f"'$.{name}'"
        if kind == "string":
            cols.append(f"CASE WHEN json_type(e, {path}) = 'VARCHAR' THEN json_extract_string(e, {path}) END AS {name}")
        elif kind in ("int", "bigint"):
            sql_type = "INTEGER" if kind == "int" else "BIGINT"
            cols.append(f"CASE WHEN json_type(e, {path}) IN ('BIGINT', 'UBIGINT') "
                        f"THEN CAST(json_extract(e, {path}) AS {sql_type}) END AS {name}")
        else:
            cols.append(f"CASE WHEN json_type(e, {path}) = 'ARRAY' "
                        f"THEN CAST(json_extract(e, {path}) AS VARCHAR[]) END AS \"{name}\"")
    return f"""
WITH lines AS (
  SELECT file, line, arrived, value,
         regexp_replace(value, '([:\\[,]\\s*)NaN(\\s*[,}}\\]])', '\\1null\\2', 'g') AS t
  FROM {table}
), arrays AS (
  SELECT * FROM lines
  WHERE trim(value) <> '' AND json_valid(t) AND json_type(t) = 'ARRAY'
    AND NOT list_contains(list_transform(json_type(t, '$[*]'), lambda x: x = 'OBJECT'), false)
), objects AS (
  SELECT file, line, arrived, CAST(p AS INTEGER) AS pos, json_extract(t, '$[' || p || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS p FROM arrays)
), parsed AS (
  SELECT file, line, arrived, pos, {", ".join(cols)} FROM objects
)
"""


FILM_FIELDS = {
    "time": "string", "movie_name": "string", "total_box": "bigint", "online_box": "bigint",
    "location": "string", "actors": "array", "type": "array", "director": "string",
}
AREA_FIELDS = {"time": "string", "province_id": "int", "province": "string", "box": "bigint"}

PARSED_FILM_FEED = _parsed("film_feed", FILM_FIELDS)
PARSED_AREA_FEED = _parsed("area_feed", AREA_FIELDS)

READ_FILM_FEED = PARSED_FILM_FEED + """
SELECT file, line, pos, time, movie_name, total_box, online_box, location, actors, "type", director FROM parsed
"""

READ_AREA_FEED = PARSED_AREA_FEED + "SELECT file, line, pos, time, province_id, province, box FROM parsed"
