"""Initialization, validation and reshaping of the model table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from coembed.functions import draws, vectors
from coembed.functions.scalars import is_finite
from coembed.plans.ordering import index_rows
from coembed.settings import DEFAULTS, Settings

VECTORS = ("w", "wc")
BIASES = ("b", "bc")
PARAMETERS = (*VECTORS, *BIASES)
STATE_COLUMNS = (*PARAMETERS, *(f"{name}_acc" for name in PARAMETERS))
MODEL_COLUMNS = ("id", *STATE_COLUMNS)


def id_range(spark: SparkSession, vocab_size: int, base: int = 1) -> DataFrame:
    """Return ``vocab_size`` consecutive ids starting at ``base``."""
    return spark.range(base, base + vocab_size)


def init_vector_expr(
    name: str, settings: Settings = DEFAULTS, id_column: str = "id"
) -> str:
    """Build the SQL expression that randomly initializes ``w`` or ``wc`` for an id.

    Initial values are deterministic given the seed and id, so they never need to be stored.
    """
    sampler = draws.normal if settings.start == "normal" else draws.uniform
    stream_name = "w" if settings.tied else name
    return vectors.build_vector(
        settings.dim,
        lambda k: sampler(settings.seed, stream_name, f"bigint({id_column})", k),
    )


def init_model(ids: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Initialize a model with random vectors, biases of 0 and accumulators of 1."""
    state_exprs = _random_state_exprs(settings)
    return ids.selectExpr(
        "id", *(f"{state_exprs[name]} AS {name}" for name in STATE_COLUMNS)
    )


def init_matrices(ids: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Initialize parameter matrices with a contiguous, zero-based ``row_index`` ordered by id."""
    state_exprs = _random_state_exprs(settings)
    return index_rows(ids, ["id"]).selectExpr(
        "id", "row_index", *(f"{state_exprs[name]} AS {name}" for name in PARAMETERS)
    )


def warm_start(pretrained_vectors: DataFrame, dim: int) -> DataFrame:
    """Initialize a model with both word and context vectors set to the given ``vec``."""
    state_exprs = _initial_state_exprs("vec", "vec", dim)
    return pretrained_vectors.selectExpr(
        "id", *(f"{state_exprs[name]} AS {name}" for name in STATE_COLUMNS)
    )


def filter_valid_rows(saved_model: DataFrame, dim: int = DEFAULTS.dim) -> DataFrame:
    """Return rows with vectors of length ``dim``, finite values and accumulators >= 1."""
    return saved_model.filter(_is_valid_expr(dim))


def filter_invalid_rows(saved_model: DataFrame, dim: int = DEFAULTS.dim) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_rows`."""
    return saved_model.filter(f"NOT {_is_valid_expr(dim)}")


def merge_vocabulary(
    saved_model: DataFrame, ids: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile a saved model with a vocabulary, recording the ``action`` taken for each id.

    Valid rows are ``kept``. Missing rows are ``added`` and invalid rows are ``reset``, both with
    newly initialized values. Ids absent from the vocabulary are marked ``removed`` and have null
    values.
    """
    action_expr = f"""CASE
        WHEN is_wanted IS NULL THEN 'removed'
        WHEN is_saved IS NULL THEN 'added'
        WHEN {_is_valid_expr(settings.dim)} THEN 'kept'
        ELSE 'reset' END"""
    init_exprs = _random_state_exprs(settings)
    value_exprs = (
        f"CASE action WHEN 'kept' THEN {name} WHEN 'removed' THEN NULL ELSE {init_exprs[name]} END"
        f" AS {name}"
        for name in STATE_COLUMNS
    )
    return (
        saved_model.selectExpr("*", "true AS is_saved")
        .join(ids.selectExpr("id", "true AS is_wanted"), "id", "full")
        .selectExpr("*", f"{action_expr} AS action")
        .selectExpr("id", "action", *value_exprs)
    )


def explode_components(
    model: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Explode a model to one row per id and component ``k``, repeating scalar columns."""
    array_columns = {
        field.name for field in model.schema if isinstance(field.dataType, ArrayType)
    }
    value_exprs = (
        f"{name}[k] AS {name}" if name in array_columns else name for name in columns
    )
    return model.selectExpr("*", "posexplode(w) AS (k, _value)").selectExpr(
        "id", "k", *value_exprs
    )


def _random_state_exprs(settings: Settings) -> dict[str, str]:
    return _initial_state_exprs(
        init_vector_expr("w", settings), init_vector_expr("wc", settings), settings.dim
    )


def _initial_state_exprs(w: str, wc: str, dim: int) -> dict[str, str]:
    ones = f"array_repeat(1D, {dim})"
    return dict(
        w=w, wc=wc, b="0D", bc="0D", w_acc=ones, wc_acc=ones, b_acc="1D", bc_acc="1D"
    )


def _is_valid_expr(dim: int) -> str:
    conditions = []
    for name in VECTORS:
        conditions += [
            vectors.is_valid_vector(name, dim),
            vectors.is_valid_vector(f"{name}_acc", dim, at_least=1),
        ]
    for name in BIASES:
        conditions += [is_finite(name), is_finite(f"{name}_acc"), f"{name}_acc >= 1"]
    return f"(({' AND '.join(conditions)}) IS TRUE)"
