"""DuckDB statements of what the loss-log jobs return."""

LOSS_RUNS_ROUNDED = """
SELECT method, passes, round_even(learning_rate, 4) AS learning_rate, round_even(average_loss, 4) AS average_loss,
       CASE WHEN is_train = 1 THEN 'train' WHEN is_train = 0 THEN 'test' END AS split
FROM loss_runs
"""

LOSS_RUNS_BEST = """
WITH r AS (SELECT method, passes, round_even(learning_rate, 4) AS learning_rate,
                  round_even(average_loss, 4) AS average_loss
           FROM loss_runs WHERE is_train = 0 AND average_loss IS NOT NULL)
SELECT r.* FROM r JOIN (SELECT method, min(average_loss) AS m FROM r GROUP BY method) b
  ON r.method = b.method AND r.average_loss = b.m
"""

LOSS_RUNS_GRID = """
SELECT method, is_train, passes, learning_rate, min(average_loss) AS min_loss, count(*) AS n_runs
FROM loss_runs GROUP BY method, is_train, passes, learning_rate
"""
