"""DuckDB SQL reference queries for the `ingestion` plans."""


def _extract_field(header_name: str) -> str:
    field_expr = f"fields[list_position(names, '{header_name}')]"
    return f"if({field_expr} IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan'), NULL, {field_expr})"


def _is_invalid_integer(column: str, sql_type: str) -> str:
    is_castable = f"try_cast({column} AS {sql_type}) IS NOT NULL"
    return f"{column} IS NOT NULL AND NOT (regexp_full_match({column}, '[+-]?[0-9]+') AND {is_castable})"


def build_parse_query(records_table: str) -> str:
    """Build a query that parses each non-empty record into its number, status and string fields."""
    return rf"""
WITH split AS (
    SELECT file_name, layout,
           row_number() OVER (PARTITION BY file_name, layout ORDER BY record_id) AS record_no,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN if(layout = 'csv_header',
               regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               regexp_extract_all(chr(9) || raw_text, '\t("(?:[^"]|"")*"|[^\t]*)', 1))] AS fields
    FROM {records_table} WHERE raw_text != ''),
named AS (
    SELECT *, if(layout = 'tsv',
                 ['tweet_id', 'topic', 'class', 'tweet_text', 'categories', 'concepts'],
                 first(fields) OVER (PARTITION BY file_name, layout ORDER BY record_no)) AS names
    FROM split),
picked AS (
    SELECT file_name, layout, record_no, len(fields) > len(names) AS too_long,
           {_extract_field("tweet_id")} AS message_id, {_extract_field("topic")} AS topic,
           {_extract_field("class")} AS label, {_extract_field("classification")} AS polarity,
           {_extract_field("tweet_text")} AS text, {_extract_field("categories")} AS categories,
           {_extract_field("concepts")} AS concepts
    FROM named)
SELECT *, CASE
    WHEN layout NOT IN ('tsv', 'tsv_header', 'csv_header') THEN 'rejected'
    WHEN layout != 'tsv' AND record_no = 1 THEN 'header'
    WHEN too_long THEN 'rejected'
    WHEN {_is_invalid_integer("message_id", "BIGINT")} THEN 'rejected'
    WHEN layout = 'tsv' AND {_is_invalid_integer("label", "INT")} THEN 'rejected'
    WHEN layout = 'tsv_header'
         AND NOT regexp_full_match(label, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf')
         THEN 'rejected'
    WHEN layout = 'tsv_header' AND isfinite(try_cast(label AS DOUBLE)) IS NOT TRUE THEN 'filtered'
    WHEN layout = 'csv_header' AND (text = 'Not Available' OR polarity = 'neutral') THEN 'filtered'
    ELSE 'loaded' END AS status
FROM picked"""


PARSED_RECORDS = build_parse_query("file_records")

RECORDS_PER_FILE = f"""
SELECT file_name, layout, count(*) AS n_records, count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'rejected') AS n_rejected,
       count(*) FILTER (status = 'filtered') AS n_filtered,
       count(*) FILTER (status = 'loaded') AS n_loaded
FROM (SELECT file_name, layout, status FROM ({PARSED_RECORDS}) UNION ALL
      SELECT file_name, layout, 'empty' FROM file_records WHERE raw_text = '')
GROUP BY ALL"""
