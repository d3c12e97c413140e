"""Name encoder interface and a model-free hashed trigram implementation."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, transform

from placematch.embeddings.arrays import to_list_array, to_matrix, normalize_rows
from placematch.functions.names import trigrams
from placematch.functions.reuse import settled
from placematch.operators.skew import lookup_join
from placematch.session import materialize

DIMENSIONS = 384
PIVOT_VALUES_TYPE = "array<struct<pivot: int, value: double>>"


class NameEncoder(ABC):
    """Encodes names as vectors of ``DIMENSIONS`` floats, either L2-normalized or all zeros.

    Subclasses only need to implement ``with_embedding``.
    """

    @abstractmethod
    def with_embedding(self, df: DataFrame) -> DataFrame:
        """Add an ``embedding`` column computed from ``name``, treating null names as empty."""

    def encode_distinct(self, names_df: DataFrame) -> DataFrame:
        """Encode distinct, non-null names, returning ``name``, ``embedding`` and any metadata."""
        return self.with_embedding(names_df)

    def with_cosine(
        self, pairs_df: DataFrame, left_name: str, right_name: str
    ) -> DataFrame:
        """Add ``name_cosine`` for two name columns; 0 if either embedding is all zeros."""

        @arrow_udf("double")
        def dot_product(left: pa.Array, right: pa.Array) -> pa.Array:
            matrices = to_matrix(left, DIMENSIONS), to_matrix(right, DIMENSIONS)
            return pa.array(np.einsum("ij,ij->i", *matrices, dtype=np.float64))

        for name_column, vector_column in (
            (left_name, "_left"),
            (right_name, "_right"),
        ):
            embedded_df = self.with_embedding(
                pairs_df.withColumn("name", col(name_column))
            )
            pairs_df = embedded_df.withColumnRenamed("embedding", vector_column).drop(
                "name"
            )
        return pairs_df.withColumn("name_cosine", dot_product("_left", "_right")).drop(
            "_left", "_right"
        )

    def narrowed_to(self, names_df: DataFrame) -> NameEncoder:
        """Return a possibly cheaper encoder with identical embeddings for these ``name`` values."""
        return self

    def pivot_weights(self, name: Column) -> Column:
        """Express the embedding as a positively weighted sum of a few pivots (indexed unit vectors).

        Exact cosine joins use the weights to prune most pairs. Null if there is no such sum.
        """
        return lit(None).cast(PIVOT_VALUES_TYPE)

    def pivot_cosines(self, name: Column, min_cosine: float) -> Column:
        """Return each pivot and its cosine with the name's embedding, if at least ``min_cosine``."""
        return lit(None).cast(PIVOT_VALUES_TYPE)


class ExpensiveEncoder(NameEncoder):
    """An encoder for which a shuffle is cheaper than encoding the same name twice."""

    @abstractmethod
    def encode_distinct(self, names_df: DataFrame) -> DataFrame:
        """Run the expensive encoding step once per distinct name."""

    def with_embedding(self, df: DataFrame) -> DataFrame:
        keyed_df = materialize(df.withColumn("_name", expr("nvl(name, '')")))
        encoded_df = self.encode_distinct(
            keyed_df.selectExpr("_name AS name").distinct()
        )
        joined_df = lookup_join(
            keyed_df, encoded_df.selectExpr("name AS _name", "embedding"), ["_name"]
        )
        return joined_df.select(*df.columns, "embedding")


class HashedTrigramEncoder(NameEncoder):
    """Encodes trigram counts with feature hashing. Captures spelling, not semantics."""

    def with_embedding(self, df: DataFrame) -> DataFrame:
        @arrow_udf("array<float>")
        def compute_histogram(buckets: pa.Array) -> pa.Array:
            counts = np.zeros((len(buckets), DIMENSIONS), np.float32)
            indices = (
                pc.list_parent_indices(buckets).to_numpy(),
                buckets.flatten().to_numpy(),
            )
            np.add.at(counts, indices, 1)
            return to_list_array(normalize_rows(counts))

        buckets = transform(
            trigrams(col("name")), lambda trigram: pmod(F.hash(trigram), DIMENSIONS)
        )
        # Spark cannot plan a Python UDF directly over nested lambdas.
        hashed_df = settled(df.withColumn("_buckets", buckets), "_buckets")
        return hashed_df.withColumn("embedding", compute_histogram("_buckets")).drop(
            "_buckets"
        )
