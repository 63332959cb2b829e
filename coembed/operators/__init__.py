"""DataFrame transformations.

The operators share these schemas:

- *triples* ``(i, j, x)``: raw, unvalidated co-occurrence counts of word ``i`` and context ``j``.
- *cells* ``(i, j, x)``: one row per pair, with its finite, positive total.
- *model*: one row per ``id`` with the vectors ``w`` and ``wc``, the biases ``b`` and ``bc``, and
  their accumulators ``w_acc``, ``wc_acc``, ``b_acc`` and ``bc_acc``.
- *matrix* ``(i, j, val)``: a sparse, zero-indexed matrix in COO format; missing entries are 0.
- *vectors* ``(id, vec)``: one dense vector per id.
- *ids* ``(id)``: one row per id.
"""
