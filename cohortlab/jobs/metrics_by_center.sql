-- metrics_by_center: the expected result of the job of the same name, over the tables as views.
WITH b AS (SELECT model, CenterID AS center, count(*) AS rows, avg(CASE WHEN (CASE WHEN logit >= 0 THEN 1 ELSE 0 END) = y_true THEN 1.0 ELSE 0.0 END) AS accuracy,
  count(*) FILTER (WHERE logit >= 0 AND y_true = 1) AS tp, count(*) FILTER (WHERE logit >= 0 AND y_true = 0) AS fp, count(*) FILTER (WHERE logit < 0 AND y_true = 1) AS fn
  FROM scored_rows GROUP BY model, CenterID),
s AS (SELECT model, CenterID AS center, y_true, prob FROM scored_rows WHERE prob IS NOT NULL),
c AS (SELECT model, center, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true = 0) AS neg FROM s GROUP BY model, center),
p AS (SELECT a.model, a.center, sum(CASE WHEN a.prob > b.prob THEN 1.0 WHEN a.prob = b.prob THEN 0.5 ELSE 0.0 END) AS area
  FROM s a JOIN s b ON a.model = b.model AND a.center = b.center AND a.y_true = 1 AND b.y_true = 0 GROUP BY a.model, a.center)
SELECT b.model, b.center, b.rows, b.accuracy, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
CASE WHEN c.pos > 0 AND c.neg > 0 THEN p.area / (c.pos * c.neg) END AS auc
FROM b LEFT JOIN c ON b.model = c.model AND b.center = c.center LEFT JOIN p ON b.model = p.model AND b.center = p.center
