"""The AdaGrad update (Duchi, Hazan and Singer, 2011), applied to all parameters at once.

Given a parameter's summed gradient ``G`` and accumulator ``A``, two update rules are supported:

``standard``
    ``A += G**2``, then ``parameter -= eta * G / sqrt(A)``. The step size is bounded by ``eta``.
``lagged``
    ``parameter -= eta * G / sqrt(A)``, then the squared per-cell steps are added to ``A``.
    The first step scales with an id's cell count, so frequent words overshoot and the cost
    usually diverges. Provided to reproduce models that were trained this way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coembed.functions.scalars import double, is_finite
from coembed.operators.gradients import SIDES, gradient_sums
from coembed.operators.objective import compute_pair_costs, with_parameters
from coembed.operators.parameters import MODEL_COLUMNS, STATE_COLUMNS
from coembed.settings import DEFAULTS, Settings

# SQL templates for the updated parameter and accumulator, keyed by update rule.
FORMULAS = {
    "standard": (
        "{value} - {eta} * {grad} / sqrt({acc} + {grad} * {grad})",
        "{acc} + {grad} * {grad}",
    ),
    "lagged": (
        "{value} - {eta} * {grad} / sqrt({acc})",
        "{acc} + {eta} * {eta} * {squares}",
    ),
}


def needs_squared_gradients(settings: Settings) -> bool:
    """Return whether the update rule uses the sum of squared per-cell gradients."""
    return settings.rule == "lagged"


def apply_gradients(
    model: DataFrame,
    grad_sums: DataFrame,
    settings: Settings = DEFAULTS,
    extra_exprs: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Update a model from a table of gradient sums. Parameters with no cells are unchanged.

    ``extra_exprs`` lists expressions over ``grad_sums`` to add to the result. ``passthrough_cols``
    lists additional model columns to preserve. Any that also appear in ``grad_sums`` identify an
    id's partition and are used as join keys along with ``id``.
    """
    update_exprs = {}
    for side, vector_col, bias_col, _ in SIDES:
        for suffix, formula in zip(("", "_acc"), FORMULAS[settings.rule]):
            for name, expr in _build_update_exprs(
                formula, vector_col, bias_col, settings
            ).items():
                update_exprs[name + suffix] = (
                    f"IF({side}_cells > 0, {expr}, {name}{suffix})"
                )
    join_keys = [
        "id",
        *(name for name in passthrough_cols if name in grad_sums.columns),
    ]
    joined = model.selectExpr(*MODEL_COLUMNS, *passthrough_cols).join(
        grad_sums.hint("merge"), join_keys, "left"
    )
    return joined.selectExpr(
        "id",
        *(f"{update_exprs[name]} AS {name}" for name in STATE_COLUMNS),
        *extra_exprs,
        *passthrough_cols,
    )


def adagrad_step(
    cells: DataFrame, model: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run one AdaGrad step on ``cells``. For multiple steps, use :class:`coembed.Trainer`."""
    return _update_model(compute_pair_costs(cells, model, settings), model, settings)


def apply_pair_gradients(
    gradients: DataFrame, model: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run one AdaGrad step using ``(i, j, g)`` rows computed from a custom loss.

    ``g`` is the derivative of the loss with respect to the pair's score. Duplicate pairs contribute
    separately. Rows with a non-finite ``g`` or an id missing from the model are ignored.
    """
    valid_gradients = gradients.filter(is_finite("g")).selectExpr(
        "i", "j", "double(g) AS g"
    )
    pairs = with_parameters(valid_gradients, model, repeats=True)
    return _update_model(pairs.selectExpr("*", "double(NULL) AS cost"), model, settings)


def _update_model(
    pair_gradients: DataFrame, model: DataFrame, settings: Settings
) -> DataFrame:
    grad_sums = gradient_sums(
        pair_gradients, settings.dim, needs_squared_gradients(settings)
    )
    return apply_gradients(model, grad_sums, settings)


def _build_update_exprs(
    formula: str, vector_col: str, bias_col: str, settings: Settings
) -> dict[str, str]:
    """Render ``formula`` as SQL expressions for one side's vector and bias columns."""

    def render_formula(name: str, subscript: str = "") -> str:
        columns = {
            suffix: f"{name}_{suffix}{subscript}"
            for suffix in ("acc", "grad", "squares")
        }
        return formula.format(
            value=name + subscript, eta=double(settings.eta), **columns
        )

    return {
        vector_col: f"transform({vector_col}, (_v, _k) -> {render_formula(vector_col, '[_k]')})",
        bias_col: render_formula(bias_col),
    }
