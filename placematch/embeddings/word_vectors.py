"""Name embeddings as the normalised sum of the vectors of the name's known words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    lower,
    size,
)

from placematch.embeddings.arrays import to_list_array, to_matrix, normalize_rows
from placematch.embeddings.encoders import (
    DIMENSIONS,
    PIVOT_VALUES_TYPE,
    ExpensiveEncoder,
    NameEncoder,
)
from placematch.functions.names import WORD_CHARACTERS, words
from placematch.operators.skew import lookup_join
from placematch.session import materialize

# About 150 MB of vectors in each Python worker.
MAX_BROADCAST_WORDS = 100_000

# Names summed at a time, few enough for their vectors to stay in the processor's cache.
_NAMES_PER_BLOCK = 256


def word_vector_encoder(
    token_vectors: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> BroadcastWordEncoder | JoinedWordEncoder:
    """The encoder that suits the size of a table of ``token`` and ``vec``.

    Tokens whose vector does not have exactly ``DIMENSIONS`` finite values are unknown.
    """
    if token_vectors.count() <= max_broadcast_words:
        return BroadcastWordEncoder(token_vectors)
    return JoinedWordEncoder(token_vectors, max_broadcast_words)


def collect_vocabulary(token_vectors: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """The known tokens and their vectors, from a table whose size has been checked."""
    table = token_vectors.filter(f"token != '' AND size(vec) = {DIMENSIONS}").toArrow()
    vectors = pc.list_flatten(table["vec"]).to_numpy().reshape(-1, DIMENSIONS)
    finite = np.isfinite(vectors).all(axis=1)
    return table["token"].combine_chunks().filter(finite), vectors[finite]


class BroadcastWordEncoder(NameEncoder):
    """Holds a small vocabulary in every task, so names are encoded wherever they are."""

    def __init__(self, token_vectors: DataFrame):
        context = token_vectors.sparkSession.sparkContext
        self._vocabulary = context.broadcast(collect_vocabulary(token_vectors))

    def encode_distinct(self, names: DataFrame) -> DataFrame:
        """``name``, its number of ``known_words`` and its ``embedding``."""
        vocabulary = self._vocabulary

        @arrow_udf("int")
        def count_known(name_words: pa.Array) -> pa.Array:
            owners, _ = _lookup_known_words(name_words, vocabulary.value[0])
            return pa.array(np.bincount(owners, minlength=len(name_words)), pa.int32())

        known_words = count_known(words(col("name"))).alias("known_words")
        return self.with_embedding(names.select("name", known_words))

    def with_embedding(self, rows: DataFrame) -> DataFrame:
        vocabulary = self._vocabulary

        @arrow_udf("array<float>")
        def embed(name_words: pa.Array) -> pa.Array:
            return to_list_array(_compute_embeddings(name_words, *vocabulary.value))

        return rows.withColumn("embedding", embed(words(col("name"))))

    def with_cosine(
        self, pairs: DataFrame, left_name: str, right_name: str
    ) -> DataFrame:
        """Encode both names inside the task: no vector is shuffled or even leaves Python."""
        vocabulary = self._vocabulary

        @arrow_udf("double")
        def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
            # Pairs arrive grouped by area, so a batch repeats each name many times.
            names = pa.concat_arrays([left, right]).dictionary_encode()
            matrix = _compute_embeddings(
                _split_words(names.dictionary), *vocabulary.value
            )
            lefts, rights = np.split(names.indices.to_numpy(), 2)
            cosines = np.empty(len(left))
            for start in range(0, len(left), _NAMES_PER_BLOCK):
                block = slice(start, start + _NAMES_PER_BLOCK)
                cosines[block] = np.vecdot(
                    matrix[lefts[block]], matrix[rights[block]], dtype=float
                )
            return pa.array(cosines)

        lowered = (lower(coalesce(name, lit(""))) for name in (left_name, right_name))
        return pairs.withColumn("name_cosine", cosine(*lowered))

    def pivot_weights(self, name: Column) -> Column:
        """The pivots are the directions of the word vectors, so a name's are its own words."""
        vocabulary = self._vocabulary

        @arrow_udf(PIVOT_VALUES_TYPE)
        def weights(lowered: pa.Array) -> pa.Array:
            tokens, vectors = vocabulary.value
            name_words = _split_words(lowered)
            owners, known = _lookup_known_words(name_words, tokens)
            # A sum is as long as its terms reach along it.
            reach = np.vecdot(
                vectors[known], _compute_embeddings(name_words, tokens, vectors)[owners]
            )
            sum_lengths = np.bincount(owners, reach)[owners]
            lengths = np.linalg.norm(vectors[known], axis=1)
            counts = (lengths > 0) & (sum_lengths > 0)
            values = lengths[counts] / sum_lengths[counts]
            return _build_pivot_lists(
                len(lowered), owners[counts], known[counts], values
            )

        return weights(lower(coalesce(name, lit(""))))

    def pivot_cosines(self, name: Column, least: float) -> Column:
        vocabulary = self._vocabulary

        @arrow_udf(PIVOT_VALUES_TYPE)
        def cosines(lowered: pa.Array) -> pa.Array:
            tokens, vectors = vocabulary.value
            lengths = np.maximum(
                np.sqrt(np.vecdot(vectors, vectors)), np.finfo(np.float32).tiny
            )
            lists = []
            for start in range(0, max(len(lowered), 1), _NAMES_PER_BLOCK):
                block = _compute_embeddings(
                    _split_words(lowered[start : start + _NAMES_PER_BLOCK]),
                    tokens,
                    vectors,
                )
                products = block @ vectors.T / lengths
                owners, pivots = np.nonzero(products >= least)
                lists.append(
                    _build_pivot_lists(
                        len(block), owners, pivots, products[owners, pivots]
                    )
                )
            return pa.concat_arrays(lists)

        return cosines(lower(coalesce(name, lit(""))))


def _split_words(lowered: pa.Array) -> pa.Array:
    return pc.split_pattern_regex(lowered, f"[^{WORD_CHARACTERS}]+")


def _build_pivot_lists(
    rows: int, owners: np.ndarray, pivots: np.ndarray, values: np.ndarray
) -> pa.Array:
    fields = [pivots.astype(np.int32), values.astype(np.float64)]
    offsets = np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["pivot", "value"])
    )


def _lookup_known_words(
    name_words: pa.Array, tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Row and token number of each known word, sorted so that word order cannot sway a sum."""
    token_numbers = pc.index_in(name_words.flatten(), tokens)
    owners = (
        pc.list_parent_indices(name_words).filter(token_numbers.is_valid()).to_numpy()
    )
    known = token_numbers.drop_null().to_numpy()
    return owners, known[np.lexsort((known, owners))]


def _compute_embeddings(
    name_words: pa.Array, tokens: pa.Array, vectors: np.ndarray
) -> np.ndarray:
    embeddings = np.empty((len(name_words), DIMENSIONS), np.float32)
    owners, known = _lookup_known_words(name_words, tokens)
    bounds = np.searchsorted(owners, np.arange(len(name_words) + 1))
    for first in range(0, len(name_words), _NAMES_PER_BLOCK):
        starts = bounds[first : first + _NAMES_PER_BLOCK + 1]
        counts = np.diff(starts)
        sums = np.zeros((len(counts), DIMENSIONS))
        for count in np.unique(counts[counts > 0]):
            rows = np.flatnonzero(counts == count)
            positions = starts[rows, None] + np.arange(count)
            sums[rows] = vectors[known[positions]].sum(axis=1, dtype=np.float64)
        embeddings[first : first + _NAMES_PER_BLOCK] = normalize_rows(sums)
    return embeddings


class JoinedWordEncoder(ExpensiveEncoder):
    """Joins words to a vocabulary that is too large to broadcast."""

    def __init__(
        self, token_vectors: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ):
        all_finite = "forall(vec, value -> abs(value) < float('inf'))"
        self._vectors = token_vectors.filter(
            f"size(vec) = {DIMENSIONS} AND {all_finite}"
        )
        self._max_broadcast_words = max_broadcast_words

    def narrowed_to(self, names: DataFrame) -> NameEncoder:
        """Keep only the words of the names. If they are few enough, they can serve as pivots."""
        used = names.select(explode(words(col("name"))).alias("token")).distinct()
        vectors = materialize(self._vectors.join(used, "token", "semi"))
        return word_vector_encoder(vectors, self._max_broadcast_words)

    def encode_distinct(self, names: DataFrame) -> DataFrame:
        """``name``, its number of ``known_words`` and its ``embedding``."""

        @arrow_udf("array<float>")
        def unit_sum(vectors: pa.Array) -> pa.Array:
            sums = np.zeros((len(vectors), DIMENSIONS))
            owners = pc.list_parent_indices(vectors).to_numpy()
            np.add.at(sums, owners, to_matrix(vectors.flatten(), DIMENSIONS))
            return to_list_array(normalize_rows(sums).astype(np.float32))

        tokens = materialize(names).withColumn(
            "token", explode_outer(words(col("name")))
        )
        found = lookup_join(tokens, self._vectors, ["token"])
        per_name = found.groupBy("name").agg(collect_list("vec").alias("vectors"))
        return per_name.select(
            "name",
            size("vectors").alias("known_words"),
            unit_sum("vectors").alias("embedding"),
        )
