"""Input loaders shared by the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coembed.operators.entries import largest_id, sum_cells
from coembed.operators.matrix import entries_to_matrix
from coembed.operators.objective import compute_pair_costs
from coembed.operators.parameters import filter_valid_rows
from coembed.operators.row_matrix import filter_valid_vectors
from coembed.sources.tables import read_table

# Dimension of the vectors in the word_vectors table.
WIDE_DIM = 32


@dataclass(frozen=True)
class Inputs:
    """Loads the tables in a data directory with the schemas that the operators expect."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return read_table(self.spark, self.folder, name)

    def triples(self) -> DataFrame:
        """Read the raw co-occurrence counts."""
        return self.table("cooccurrences")

    def cells(self) -> DataFrame:
        """Return the valid counts, summed per pair."""
        return sum_cells(self.triples())

    def saved(self) -> DataFrame:
        """Read the saved model, including invalid rows."""
        return self.table("model_state")

    def model(self) -> DataFrame:
        """Return the valid rows of the saved model."""
        return filter_valid_rows(self.saved())

    def fitted(self) -> DataFrame:
        """Return the cells that the saved model can score, with scores, residuals and costs."""
        return compute_pair_costs(self.cells(), self.model())

    def vocabulary(self) -> DataFrame:
        """Read the ``(id, word)`` vocabulary that a model should cover."""
        return self.table("vocabulary").selectExpr("word_id AS id", "word")

    def ids(self) -> DataFrame:
        """Return the vocabulary ids."""
        return self.vocabulary().select("id")

    def vocab_size(self) -> int:
        """Return V, the maximum vocabulary id."""
        return largest_id(self.ids())

    def wide_vectors(self) -> DataFrame:
        """Return the valid rows of the ``word_vectors`` table."""
        return filter_valid_vectors(self.table("word_vectors"), WIDE_DIM)

    def asked_ids(self) -> DataFrame:
        """Return the distinct query word ids for single-word lookups."""
        return self.table("word_probes").selectExpr("a_id AS id").dropna().distinct()

    def matrix(self, name: str) -> DataFrame:
        """Read a table of matrix entries and sum them per cell."""
        return entries_to_matrix(self.table(name))
