-- fedavg_unweighted: the expected result of the job of the same name, over the tables as views.
WITH e AS (SELECT run_id, round, name, n, unnest(values) AS v, unnest(generate_series(1, len(values))) AS i FROM (SELECT DISTINCT * FROM client_params)),
a AS (SELECT run_id, round, name, i, avg(v) AS v, count(*) AS clients, sum(n) AS total_n FROM e GROUP BY run_id, round, name, i)
SELECT run_id, round, name, list(v ORDER BY i) AS values, CAST(max(clients) AS INTEGER) AS clients FROM a GROUP BY run_id, round, name
