-- Every Training line with the Test line that follows it, ranked within its file.
WITH matched AS (
    SELECT DISTINCT log_file, line_no, regexp_extract(
        rtrim(line_text, ' ' || chr(13)),
        '^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})\]\[([A-Z]+)\] '
            || '## (Training|Test) - acc: (\d+\.\d+), f1: (\d+\.\d+)$',
        ['moment', 'log_level', 'split', 'acc', 'f1']) AS part
    FROM run_log_lines
),
scores AS (
    SELECT log_file, line_no, try_strptime(part.moment, '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
        part.log_level, part.split, TRY_CAST(part.acc AS DOUBLE) AS acc, TRY_CAST(part.f1 AS DOUBLE) AS f1
    FROM matched WHERE year(logged_at) > 0
),
followed AS (
    SELECT *,
        if(lead(split) OVER f = 'Test', lead(acc) OVER f, NULL) AS test_acc,
        if(lead(split) OVER f = 'Test', lead(f1) OVER f, NULL) AS test_f1
    FROM scores WINDOW f AS (PARTITION BY log_file ORDER BY logged_at, line_no)
)
SELECT log_file, row_number() OVER (PARTITION BY log_file ORDER BY logged_at, line_no) AS run_no, logged_at,
    acc AS train_acc, f1 AS train_f1, test_acc, test_f1, acc - test_acc AS acc_gap, f1 - test_f1 AS f1_gap,
    if(test_f1 IS NULL, NULL, dense_rank() OVER (PARTITION BY log_file ORDER BY test_f1 DESC)) AS f1_rank
FROM followed WHERE split = 'Training'
