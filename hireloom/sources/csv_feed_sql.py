"""DuckDB SQL for parsing the archived CSV files."""

from hireloom.schemas import FEED_COLUMNS
from hireloom.sources.csv_feed import NULL_MARKERS

_COLUMNS = ", ".join(
    f"cells[list_position(header, '{name}')] AS {name}" for name in FEED_COLUMNS
)

FILE_RECORDS = rf"""
WITH files AS (
    SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM feed_files
), quoted AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(unnest(lines) || ',', '((?:"[^"]*")+|[^,"]*),', 1) AS fields
    FROM files
), plain AS (
    SELECT file_id, line_no, [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN fields] AS fields
    FROM quoted
), body AS (
    SELECT r.file_id, r.line_no, h.fields AS header,
           [if(field IN {NULL_MARKERS}, NULL, field) FOR field IN r.fields] AS cells
    FROM plain r JOIN plain h ON h.file_id = r.file_id AND h.line_no = 1
    WHERE r.line_no > 1 AND len(r.fields) <= len(h.fields)
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no, {_COLUMNS} FROM body
"""
