"""Similarity queries on trained embeddings: nearest neighbors, analogies and top contexts.

``words`` is a table of valid vectors ``(id, vec)``. Zero vectors are excluded from cosine searches
because their cosine similarity is undefined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coembed.functions import vectors
from coembed.operators.approximate import SearchSettings, approximate_search
from coembed.operators.parameters import PARAMETERS
from coembed.operators.row_matrix import normalize_vectors
from coembed.operators.search import Ranking, select_top_candidates, exact_search
from coembed.plans.lineage import checkpoint

# Cosine similarities are rounded to this many decimals for ranking; ties go to the lower id.
COSINE_DECIMALS = 9


def find_nearest_words(
    words: DataFrame, query_ids: DataFrame, dim: int, n: int
) -> DataFrame:
    """Find each query id's exact ``n`` nearest neighbors by cosine similarity, excluding itself."""
    queries = normalize_vectors(words.join(query_ids, "id", "left_semi"))
    candidates = exact_search(
        queries, normalize_vectors(words), Ranking(dim, n + 1, COSINE_DECIMALS)
    )
    return _top_neighbors_excluding_self(candidates, n)


def find_approx_nearest_words(
    words: DataFrame, dim: int, n: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find each word's ``n`` approximate nearest neighbors, with exact cosine similarities."""
    unit_vectors = checkpoint(normalize_vectors(words.repartition("id")))
    ranking = Ranking(dim, n + 1, COSINE_DECIMALS)
    return _top_neighbors_excluding_self(
        approximate_search(unit_vectors, unit_vectors, ranking, settings), n
    )


def solve_word_analogies(
    words: DataFrame, analogies: DataFrame, dim: int, n: int
) -> DataFrame:
    """Solve "a is to b as c is to what?" for each analogy ``(probe_id, a_id, b_id, c_id)``.

    Returns the ``n`` words with the highest cosine similarity to ``b - a + c``, computed on unit
    vectors and excluding the three input words. Analogies with a missing vector or a zero target
    produce no rows.
    """
    unit_vectors = normalize_vectors(words)
    target_expr = vectors.elementwise(vectors.elementwise("b", "a", "-"), "c", "+")
    targets = (
        analogies.selectExpr(
            "probe_id", "stack(3, 'a', a_id, 'b', b_id, 'c', c_id) AS (term, id)"
        )
        .join(words, "id")
        .filter(vectors.is_nonzero("vec"))
        .selectExpr("probe_id", "term", f"{vectors.l2_normalize('vec')} AS vec")
        .groupBy("probe_id")
        .agg(
            *(expr(f"max(IF(term = '{term}', vec, NULL)) AS {term}") for term in "abc")
        )
        .selectExpr("probe_id AS id", f"{target_expr} AS vec")
    )
    candidates = (
        exact_search(
            normalize_vectors(targets),
            unit_vectors,
            Ranking(dim, n + 3, COSINE_DECIMALS),
        )
        .join(
            analogies.selectExpr("probe_id AS query_id", "a_id", "b_id", "c_id"),
            "query_id",
        )
        .filter("item_id NOT IN (a_id, b_id, c_id)")
    )
    return select_top_candidates(candidates, n).selectExpr(
        "query_id AS probe_id", "place", "item_id AS word_id", "score AS cosine"
    )


def find_top_contexts(
    model: DataFrame, dim: int, n: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find each word's top ``n`` contexts by approximate search. The returned scores are exact."""
    model = checkpoint(model.select("id", *PARAMETERS).repartition("id"))
    # Augment the vectors with the biases so that a pair's score is a single dot product.
    words = model.selectExpr("id", "concat(w, array(b, 1D)) AS vec")
    contexts = model.selectExpr("id", "concat(wc, array(1D, bc)) AS vec")
    candidates = approximate_search(words, contexts, Ranking(dim + 2, n), settings)
    return select_top_candidates(candidates, n).selectExpr(
        "query_id AS i", "place", "item_id AS j", "score"
    )


def _top_neighbors_excluding_self(candidates: DataFrame, n: int) -> DataFrame:
    return select_top_candidates(
        candidates.filter("item_id != query_id"), n
    ).selectExpr("query_id AS id", "place", "item_id AS neighbor_id", "score AS cosine")
