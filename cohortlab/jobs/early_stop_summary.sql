-- early_stop_summary: the expected result of the job of the same name, over the tables as views.
WITH RECURSIVE d AS (SELECT DISTINCT run_id, round, global_loss AS loss, global_acc AS acc FROM round_log),
o AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round) AS rn FROM d),
r AS (
  SELECT run_id, rn, loss AS best, CASE WHEN loss IS NOT NULL THEN round END AS best_round, CASE WHEN loss IS NOT NULL THEN acc END AS best_acc,
         CASE WHEN loss IS NOT NULL THEN 0 ELSE 1 END AS wait, CASE WHEN loss IS NULL AND 1 >= 3 THEN round END AS stop
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.run_id, o.rn,
    CASE WHEN r.stop IS NULL AND o.loss IS NOT NULL AND (r.best IS NULL OR o.loss + 1e-6 < r.best) THEN o.loss ELSE r.best END,
    CASE WHEN r.stop IS NULL AND o.loss IS NOT NULL AND (r.best IS NULL OR o.loss + 1e-6 < r.best) THEN o.round ELSE r.best_round END,
    CASE WHEN r.stop IS NULL AND o.loss IS NOT NULL AND (r.best IS NULL OR o.loss + 1e-6 < r.best) THEN o.acc ELSE r.best_acc END,
    CASE WHEN r.stop IS NOT NULL THEN r.wait WHEN o.loss IS NOT NULL AND (r.best IS NULL OR o.loss + 1e-6 < r.best) THEN 0 ELSE r.wait + 1 END,
    CASE WHEN r.stop IS NOT NULL THEN r.stop WHEN NOT (o.loss IS NOT NULL AND (r.best IS NULL OR o.loss + 1e-6 < r.best)) AND r.wait + 1 >= 3 THEN o.round END
  FROM r JOIN o ON o.run_id = r.run_id AND o.rn = r.rn + 1
),
fin AS (SELECT run_id, max(rn) AS n FROM o GROUP BY run_id)
SELECT r.run_id, CAST(r.best_round AS INTEGER) AS best_round, CAST(coalesce(r.stop, (SELECT max(round) FROM o WHERE o.run_id = r.run_id)) AS INTEGER) AS stop_round,
  r.best AS best_loss, r.best_acc, CAST(fin.n AS INTEGER) AS rounds
FROM r JOIN fin ON r.run_id = fin.run_id AND r.rn = fin.n
