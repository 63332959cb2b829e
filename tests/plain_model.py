"""Cell-by-cell reference implementation of the model, used to verify the distributed versions.

``cells`` maps ``(i, j)`` to ``x``. A ``model`` maps each id to a dict of its four parameters
and their four AdaGrad accumulators.
"""

import copy
import math
from collections import defaultdict

import numpy as np

from coembed.queries.common_sql import CELLS, MODEL
from tests.support import run_sql, collect_sorted_rows

PARAMETERS = ("w", "wc", "b", "bc")


def load_cells(data_dir, condition="true"):
    rows = collect_sorted_rows(
        run_sql(data_dir, f"WITH {CELLS} SELECT * FROM cells WHERE {condition}")
    )
    return {(i, j): x for i, j, x in rows}


def load_model(data_dir):
    return index_by_id(run_sql(data_dir, f"WITH {MODEL} SELECT * FROM model"))


def index_by_id(table):
    """Convert an Arrow table with one row per id to a model dict."""
    return {
        row["id"]: {k: np.array(v) for k, v in row.items()} for row in table.to_pylist()
    }


def initial_state(w, wc):
    """Return the initial parameters and accumulators for an id with the given vectors."""
    ones = np.ones(len(w))
    params = dict(w=np.array(w), wc=np.array(wc), b=0.0, bc=0.0)
    return params | dict(w_acc=ones, wc_acc=ones, b_acc=1.0, bc_acc=1.0)


def weight(x):
    return min(1.0, (x / 100) ** 0.75)


def score(model, i, j):
    return model[i]["w"] @ model[j]["wc"] + model[i]["b"] + model[j]["bc"]


def compute_cell_costs(model, cells):
    return {
        (i, j): 0.5 * weight(x) * (score(model, i, j) - math.log(x)) ** 2
        for (i, j), x in cells.items()
        if i in model and j in model
    }


def cost(model, cells):
    return sum(compute_cell_costs(model, cells).values())


def weighted_mean_log_count(cells):
    return np.average(
        np.log(list(cells.values())), weights=[weight(x) for x in cells.values()]
    )


def compute_baseline_cost(cells, baseline_score):
    """Return the cost of predicting ``baseline_score`` for every cell."""
    return sum(
        0.5 * weight(x) * (baseline_score - math.log(x)) ** 2 for x in cells.values()
    )


def step(model, cells, rule="standard", eta=0.05):
    """Return a copy of the model after one AdaGrad update."""
    gradients = defaultdict(list)
    for (i, j), x in cells.items():
        if i in model and j in model:
            g = weight(x) * (score(model, i, j) - math.log(x))
            gradients[i, "w"].append(g * model[j]["wc"])
            gradients[j, "wc"].append(g * model[i]["w"])
            gradients[i, "b"].append(g)
            gradients[j, "bc"].append(g)
    model = copy.deepcopy(model)
    for (word_id, name), terms in gradients.items():
        state, total = model[word_id], sum(terms)
        old_acc = state[f"{name}_acc"]
        new_acc = old_acc + (
            total**2 if rule == "standard" else sum((eta * t) ** 2 for t in terms)
        )
        state[name] = state[name] - eta * total / np.sqrt(
            new_acc if rule == "standard" else old_acc
        )
        state[f"{name}_acc"] = new_acc
    return model


def train(model, cells, iterations=3, rule="standard"):
    for _ in range(iterations):
        model = step(model, cells, rule)
    return model


def assert_same_model(df, expected, columns=PARAMETERS):
    """Assert that a DataFrame with one row per id matches the reference model."""
    table = df.toArrow()
    actual = index_by_id(table)
    assert len(table) == len(expected)
    assert actual.keys() == expected.keys()
    for name in columns:
        values = (
            [model[key][name] for key in expected] for model in (actual, expected)
        )
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
