"""What the file loading jobs return, stated in DuckDB SQL."""

from factorloom.plans.series_sql import finite_or_null
from factorloom.sources.factor_files import STANDARD_LAYOUT


def _number(text: str) -> str:
    is_decimal = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def _month_end_sql(text: str) -> str:
    return rf"""last_day(CASE
        WHEN contains({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
    END::DATE)"""


def _field_sql(name: str) -> str:
    return f"coalesce(trim(fields[list_position(names, '{name}')], ' '), '')"


TRIMMED_FIELDS = "[trim(piece, ' ') FOR piece IN string_split(line, ',')]"

FACTOR_HEADERS = (
    f"SELECT file_id, {TRIMMED_FIELDS} AS names FROM factor_lines WHERE line_no = 5"
)

FACTOR_LINE_STATUSES = f"""
WITH split AS (SELECT *, string_split(line, ',') AS pieces FROM factor_lines),
rejoined AS (
    SELECT *, [pieces[1], array_to_string(pieces[2:-28], ',')] || pieces[-27:] AS fields
    FROM split LEFT JOIN ({FACTOR_HEADERS}) USING (file_id)),
keyed AS (
    SELECT *, {_field_sql("SEDOL")} AS security_id, {_month_end_sql(_field_sql("DATE"))} AS month_end,
        CASE WHEN line_no <= 5 OR length(line) <= 1 THEN 'skipped'
            WHEN len(pieces) < 29 THEN 'short'
            WHEN security_id = '' THEN 'no_id'
            WHEN month_end IS NULL THEN 'bad_date' END AS problem
    FROM rejoined)
SELECT *, coalesce(problem, if(row_number() OVER newest_first = 1, 'loaded', 'superseded')) AS fate
FROM keyed
WINDOW newest_first AS (
    PARTITION BY problem, security_id, month_end ORDER BY file_id DESC, line_no DESC)"""

TYPED_FIELDS = ", ".join(
    f"{_number(_field_sql(field))} AS {name}"
    for name, field in STANDARD_LAYOUT.numbers.items()
)

FACTOR_ROWS = f"""
SELECT security_id, month_end, security_id[:6] AS asset_id, file_id, line_no, {TYPED_FIELDS}
FROM ({FACTOR_LINE_STATUSES}) WHERE fate = 'loaded'"""

STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (fate = '{fate}') AS n_{fate}"
    for fate in ("skipped", "short", "no_id", "bad_date", "superseded", "loaded")
)

FACTOR_FILE_AUDIT = f"""
SELECT file_id,
    coalesce(list_sort(names) = {sorted(STANDARD_LAYOUT.fields)} AND names[2] = 'Company Name', false)
        AS header_ok,
    count(*) AS n_lines, {STATUS_COUNTS}
FROM ({FACTOR_LINE_STATUSES}) GROUP BY ALL"""

REPAIRED_LINES = """
WITH split AS (
    SELECT *, string_split(line, ',') AS pieces,
        CASE WHEN len(pieces) >= 29 THEN array_to_string(pieces[2:-28], ',') END AS name
    FROM factor_lines WHERE line_no > 5 AND length(line) > 1)
SELECT file_id, line_no, len(pieces)::INTEGER AS n_pieces,
    if(name LIKE '"%"', replace(name[2:-2], '""', '"'), name) AS company_name,
    pieces[1] || ',"' || replace(company_name, '"', '""') || '",'
        || array_to_string(pieces[-27:], ',') AS repaired
FROM split"""

RETURN_CELLS = f"""
WITH split AS (SELECT *, {TRIMMED_FIELDS} AS fields FROM return_lines),
assets AS (
    SELECT file_id, unnest(fields) AS asset_id, generate_subscripts(fields, 1)::INTEGER AS col_no
    FROM split WHERE line_no = 1),
cells AS (
    SELECT *, fields[1] AS day_text, coalesce(fields[col_no], '') AS cell
    FROM split JOIN assets USING (file_id)
    WHERE line_no > 1 AND trim(line, ' ') != '' AND col_no > 1 AND asset_id != '')
SELECT file_id, line_no, col_no, asset_id, {_month_end_sql("day_text")} AS month_end,
    {_number("cell")} AS ret
FROM cells WHERE ret IS NOT NULL OR cell IN ('', 'NA', 'NaN')"""

# Each common date format with the shape of its texts and DuckDB's name for it.
DATE_PATTERNS = [
    ("yyyy-MM-dd", r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ("M/d/yyyy", r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    ("yyyyMMdd", r"\d{8}", "%Y%m%d"),
    ("yyyy/M/d", r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    ("d/M/yyyy", r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
]

DATE_PARSE_ATTEMPTS = ", ".join(
    f"{{'name': '{name}', 'day': CASE WHEN text SIMILAR TO '{shape}' THEN try_strptime(text, '{fields}')::DATE END}}"
    for name, shape, fields in DATE_PATTERNS
)

DATE_FORMATS_BY_FILE = f"""
WITH texts AS (
    SELECT 'factor' AS source, file_id, {_field_sql("DATE")} AS text
    FROM ({FACTOR_LINE_STATUSES}) WHERE fate NOT IN ('skipped', 'short')
    UNION ALL SELECT 'return', file_id, trim(split_part(line, ',', 1), ' ')
    FROM return_lines WHERE line_no > 1 AND trim(line, ' ') != ''
    UNION ALL SELECT 'bench', file_id, trim(date_text, ' ') FROM bench_rows),
parsed AS (SELECT *, [way FOR way IN [{DATE_PARSE_ATTEMPTS}] IF year(way.day) > 0][1] AS reading FROM texts)
SELECT source, file_id, coalesce(reading.name, 'none') AS date_format, count(*) AS n_lines,
    count(DISTINCT last_day(reading.day)) AS n_months, min(reading.day) AS first_date, max(reading.day) AS last_date
FROM parsed GROUP BY ALL"""

STOCK_MONTHS = f"""
WITH names AS (SELECT file_id, line_no, trim(fields[2], ' ') AS company_name FROM ({FACTOR_LINE_STATUSES})),
earned AS (SELECT asset_id, month_end, count(ret) AS n_returns, avg(ret) AS ret FROM ({RETURN_CELLS}) GROUP BY ALL)
SELECT security_id, month_end, asset_id, company_name, file_id, line_no, {", ".join(STANDARD_LAYOUT.numbers)},
    coalesce(n_returns, 0) AS n_returns, ret
FROM ({FACTOR_ROWS}) JOIN names USING (file_id, line_no) LEFT JOIN earned USING (asset_id, month_end)"""
