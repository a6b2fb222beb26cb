-- The score lines of the logs as typed rows.
WITH matched AS (
    SELECT DISTINCT log_file, line_no, regexp_extract(
        rtrim(line_text, ' ' || chr(13)),
        '^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})\]\[([A-Z]+)\] '
            || '## (Training|Test) - acc: (\d+\.\d+), f1: (\d+\.\d+)$',
        ['moment', 'log_level', 'split', 'acc', 'f1']) AS part
    FROM run_log_lines
)
SELECT log_file, line_no, try_strptime(part.moment, '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
    part.log_level, part.split, TRY_CAST(part.acc AS DOUBLE) AS acc, TRY_CAST(part.f1 AS DOUBLE) AS f1
FROM matched WHERE year(logged_at) > 0
