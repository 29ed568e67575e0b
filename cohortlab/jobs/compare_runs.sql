-- compare_runs: the expected result of the job of the same name, over the tables as views.
WITH d AS (SELECT DISTINCT run_id, round, global_acc, global_loss FROM round_log),
ra AS (SELECT min(run_id) AS r FROM round_log WHERE NOT weighted), rb AS (SELECT min(run_id) AS r FROM round_log WHERE weighted),
last AS (SELECT max(round) AS m FROM d WHERE run_id IN (SELECT r FROM ra UNION ALL SELECT r FROM rb)),
rounds AS (SELECT CAST(range AS INTEGER) AS round FROM range(1, (SELECT coalesce(m, 0) + 1 FROM last)))
SELECT rounds.round, a.global_acc AS acc_a, a.global_loss AS loss_a, b.global_acc AS acc_b, b.global_loss AS loss_b
FROM rounds LEFT JOIN d a ON a.round = rounds.round AND a.run_id = (SELECT r FROM ra) LEFT JOIN d b ON b.round = rounds.round AND b.run_id = (SELECT r FROM rb)
