-- export_history: the expected result of the job of the same name, over the tables as views.
SELECT DISTINCT run_id, round, global_acc, global_loss FROM round_log
