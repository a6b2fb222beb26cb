-- Accuracy, macro F1 and weighted F1 of every run and split.
WITH used AS (
    SELECT run_id, lower(split) AS split, label, prediction FROM class_predictions
    WHERE split IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL
),
classes AS (
    SELECT DISTINCT run_id, split, unnest([label, prediction]) AS class_id FROM used
),
counts AS (
    SELECT run_id, split, class_id,
        count(*) FILTER (label = class_id AND prediction = class_id) AS tp,
        count(*) FILTER (label != class_id AND prediction = class_id) AS fp,
        count(*) FILTER (label = class_id AND prediction != class_id) AS fn,
        tp / nullif(tp + fp, 0) AS class_precision, tp / nullif(tp + fn, 0) AS class_recall,
        2 * tp / (2 * tp + fp + fn) AS class_f1
    FROM classes JOIN used USING (run_id, split) GROUP BY run_id, split, class_id
)
SELECT run_id, split, sum(tp + fn)::BIGINT AS n_rows, sum(tp) / n_rows AS accuracy,
    avg(class_f1) AS macro_f1, sum(class_f1 * (tp + fn)) / n_rows AS weighted_f1
FROM counts GROUP BY run_id, split
