"""Name encoders, semantic search and clustering based on name embeddings."""

from placematch.embeddings.encoders import DIMENSIONS, HashedTrigramEncoder, NameEncoder
from placematch.embeddings.sentence_model import SentenceModelEncoder
from placematch.embeddings.word_vectors import word_vector_encoder

__all__ = [
    "DIMENSIONS",
    "HashedTrigramEncoder",
    "NameEncoder",
    "SentenceModelEncoder",
    "word_vector_encoder",
]
