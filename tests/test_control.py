"""Control-log jobs against DuckDB statements and an independent NumPy value iteration."""

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tomelab.plans import control as plans


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize(
    "job,sql,key",
    [
        ("discretize_states_job", "DISCRETIZE_STATES_SQL", ["run_id", "step"]),
        ("episode_lengths_job", "EPISODE_LENGTHS_SQL", ["run_id", "episode"]),
        ("smoothed_episode_curve_job", "SMOOTHED_EPISODE_CURVE_SQL", ["run_id", "episode"]),
        ("estimate_mdp_job", "ESTIMATE_MDP_SQL", ["state", "action", "next_state"]),
    ],
)
def test_job_matches_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_same(getattr(plans, job)(spark, d), duck(d), getattr(plans, sql), key)


def _model_from_sql(d):
    rows = duck(d).execute(plans.ESTIMATE_MDP_SQL).fetchall()
    p = np.zeros((2, 163, 163))
    r = np.zeros(163)
    for s, a, ns, prob, rew in rows:
        p[a, s, ns] = prob
        r[ns] = rew
    return p, r


def test_values_and_policy_near_fixed_point(spark, sf01):
    p, r = _model_from_sql(sf01)
    assert np.allclose(p.sum(axis=2), 1.0)
    v = np.zeros(163)
    for _ in range(20000):
        nv = r + 0.995 * np.max(np.einsum("ast,t->as", p, v), axis=0)
        if np.max(np.abs(nv - v)) < 1e-10:
            break
        v = nv
    got = {row.state: row.value for row in plans.value_iteration_job(spark, sf01).collect()}
    assert len(got) == 163
    assert max(abs(got[s] - v[s]) for s in range(163)) <= 0.01 / (1 - 0.995)
    vals = np.array([got[s] for s in range(163)])
    q = np.einsum("ast,t->as", p, r + 0.995 * vals)
    pol = {row.state: (row.action, row.q0, row.q1) for row in plans.greedy_policy_job(spark, sf01).collect()}
    for s in range(163):
        a, q0, q1 = pol[s]
        assert abs(q0 - q[0, s]) < 1e-6 and abs(q1 - q[1, s]) < 1e-6
        assert a == (1 if q[1, s] > q[0, s] else 0)
