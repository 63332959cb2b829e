"""Training loops that fit a model to cells. They run eagerly and return materialized results."""
