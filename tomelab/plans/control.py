"""Control-log jobs: states, episodes, the estimated model, its values and the greedy policy.

Each ``*_job(spark, tables_dir)`` reads the ``transitions`` table under ``tables_dir``.
The model table is written once per input folder; value iteration saves every sweep's
values (in batches) under the shared checkpoint folder and resumes from the latest
saved sweep when rerun.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomelab.operators import control
from tomelab.session import path_exists, stage_path, table_done
from tomelab.sources.sinks import materialize, write_table
from tomelab.sources.tables import load

SAVE_EVERY = 50


def _log(spark, d):
    return load(spark, d, "transitions")


def discretize_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return control.discretize_states(_log(spark, tables_dir))


def episode_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return control.episode_lengths(_log(spark, tables_dir))


def smoothed_episode_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return control.smoothed_episode_curve(control.episode_lengths(_log(spark, tables_dir)))


def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = control.transition_counts(control.discretize_states(_log(spark, tables_dir)))
    return materialize(control.estimate_mdp(spark, counts), stage_path(spark, "mdp_model", tables_dir))


def estimate_mdp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_table(spark, tables_dir)


_VALUES = T.StructType(
    [T.StructField("sweep", T.IntegerType()), T.StructField("state", T.IntegerType()), T.StructField("value", T.DoubleType())]
)


def solve_values(
    spark: SparkSession, model: DataFrame, folder: str, gamma: float = control.GAMMA, tol: float = control.TOLERANCE,
    save_every: int = SAVE_EVERY,
) -> DataFrame:
    """Value iteration over the bounded model, saving every sweep and resuming from the last save.

    Saved sweeps live in ``folder/sweeps`` (one Parquet part per batch of sweeps); the
    final values go to ``folder/final``.  A rerun returns the final table if present,
    otherwise restarts from the latest saved sweep.
    """
    final = folder + "/final"
    if table_done(spark, final):
        return spark.read.parquet(final)
    p, r = control.model_arrays(model)
    start, start_sweep = None, 0
    sweeps_dir = folder + "/sweeps"
    if path_exists(spark, sweeps_dir):
        saved = spark.read.schema(_VALUES).parquet(sweeps_dir)
        last = saved.agg(F.max("sweep")).collect()[0][0]
        if last is not None:
            vals = saved.where(F.col("sweep") == last).select("state", "value").collect()
            start = np.zeros(control.N_STATES)
            for row in vals:
                start[row.state] = row.value
            start_sweep = int(last)
    pending: list[tuple[int, int, float]] = []

    def flush():
        if pending:
            spark.createDataFrame(list(pending), _VALUES).coalesce(1).write.mode("append").parquet(sweeps_dir)
            pending.clear()

    def on_sweep(k, v):
        pending.extend((k, s, float(v[s])) for s in range(len(v)))
        if k % save_every == 0:
            flush()

    v, sweeps = control.value_iteration_arrays(p, r, gamma, tol, start, on_sweep=on_sweep, start_sweep=start_sweep)
    if abs(r + gamma * (p @ v).max(axis=0) - v).max() >= tol:
        raise ValueError(f"the state values still change after {sweeps} sweeps")
    flush()
    out = spark.createDataFrame([(s, float(v[s]), int(sweeps)) for s in range(len(v))], "state int, value double, sweeps int")
    write_table(out.coalesce(1), final)
    return spark.read.parquet(final)


def values_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return solve_values(spark, model_table(spark, tables_dir), stage_path(spark, "mdp_values", tables_dir))


def value_iteration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return values_table(spark, tables_dir)


def greedy_policy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return control.greedy_policy(model_table(spark, tables_dir), values_table(spark, tables_dir))


def control_policy_from_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discretise, estimate, solve and act greedily: (state, action, value) for all 163 states."""
    values = values_table(spark, tables_dir)
    policy = control.greedy_policy(model_table(spark, tables_dir), values)
    return policy.join(values.select("state", "value"), "state").select("state", "action", "value")


# ---------------------------------------------------------------- the same results stated as DuckDB SQL (used by the tests)

_DEG = "pi() / 180.0"

DISCRETIZE_STATES_SQL = f"""
WITH t AS (SELECT * FROM transitions QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY ts) = 1),
s AS (SELECT run_id, step, action,
  CASE WHEN x IS NULL OR x_dot IS NULL OR theta IS NULL OR theta_dot IS NULL THEN NULL
       WHEN x < -2.4 OR x > 2.4 OR theta < -12 * {_DEG} OR theta > 12 * {_DEG} THEN 162
       ELSE (CASE WHEN x < -1.5 THEN 0 WHEN x < 1.5 THEN 1 ELSE 2 END)
          + 3 * (CASE WHEN x_dot < -0.5 THEN 0 WHEN x_dot < 0.5 THEN 1 ELSE 2 END)
          + 9 * (CASE WHEN theta < -6 * {_DEG} THEN 0 WHEN theta < -1 * {_DEG} THEN 1 WHEN theta < 0 THEN 2
                      WHEN theta < 1 * {_DEG} THEN 3 WHEN theta < 6 * {_DEG} THEN 4 ELSE 5 END)
          + 54 * (CASE WHEN theta_dot < -50 * {_DEG} THEN 0 WHEN theta_dot < 50 * {_DEG} THEN 1 ELSE 2 END)
  END AS state FROM t)
SELECT run_id, step, CAST(state AS INT) AS state,
       CAST(CASE WHEN state IS NULL THEN NULL WHEN state = 162 THEN -1 ELSE 0 END AS INT) AS reward, action
FROM s
"""

EPISODE_LENGTHS_SQL = """
WITH t AS (SELECT run_id, step, failed FROM transitions
           QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY ts) = 1),
e AS (SELECT *, CAST(coalesce(sum(failed::INT) OVER (PARTITION BY run_id ORDER BY step
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT) AS episode FROM t)
SELECT run_id, episode, count(*) AS length, bool_or(failed) AS ended FROM e GROUP BY run_id, episode
"""

SMOOTHED_EPISODE_CURVE_SQL = f"""
WITH e AS ({EPISODE_LENGTHS_SQL}),
w AS (SELECT run_id, episode, row_number() OVER (ORDER BY run_id, episode) - 1 AS i,
             avg(ln(length)) OVER (ORDER BY run_id, episode ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS m FROM e)
SELECT run_id, episode, m AS smoothed_log_length FROM w WHERE i >= 29
"""

TRANSITION_COUNTS_SQL = f"""
WITH s AS ({DISCRETIZE_STATES_SQL})
SELECT a.state, a.action, b.state AS next_state, count(*) AS n, sum(b.reward)::BIGINT AS reward_sum
FROM s a JOIN s b ON a.run_id = b.run_id AND b.step = a.step + 1
WHERE a.state IS NOT NULL AND b.state IS NOT NULL AND a.action IS NOT NULL
GROUP BY ALL
"""

ESTIMATE_MDP_SQL = f"""
WITH c AS ({TRANSITION_COUNTS_SQL}),
seen AS (SELECT state, action, next_state, n::DOUBLE / sum(n) OVER (PARTITION BY state, action) AS probability FROM c),
r AS (SELECT next_state, sum(reward_sum)::DOUBLE / sum(n) AS reward FROM c GROUP BY next_state),
grid AS (SELECT s.range::INT AS state, a.range::INT AS action FROM range(163) s, range(2) a),
unseen AS (SELECT g.state, g.action, ns.range::INT AS next_state, 1.0 / 163 AS probability
           FROM grid g, range(163) ns
           WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.state = g.state AND seen.action = g.action))
SELECT m.state, m.action, m.next_state, m.probability, coalesce(r.reward, 0.0) AS reward
FROM (SELECT * FROM seen UNION ALL SELECT * FROM unseen) m LEFT JOIN r USING (next_state)
"""
