"""Name embeddings from a pretrained sentence model in ONNX format."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placematch.embeddings.arrays import to_list_array, normalize_rows
from placematch.embeddings.encoders import DIMENSIONS, ExpensiveEncoder
from placematch.errors import BadInputError
from placematch.session import repartition_for_compute
from placematch.storage import Folder

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"

_MAX_FILE_BYTES = 1 << 30
_WINDOWS_PER_CALL = 128


class SentenceModelEncoder(ExpensiveEncoder):
    """Mean-pools a transformer's token embeddings, once per distinct name.

    ``model_dir`` must contain ``model.onnx`` and ``tokenizer.json``. The model takes ``input_ids``
    and optionally ``attention_mask`` and ``token_type_ids``; its first output must have
    ``DIMENSIONS`` values per token. Names longer than ``window_tokens`` tokens are split into
    windows rather than truncated. Workers need ``onnxruntime`` and ``tokenizers``.
    """

    def __init__(self, spark: SparkSession, model_dir: str, window_tokens: int = 256):
        folder = Folder(spark, model_dir)
        files = [_read_file(folder / MODEL_FILE), _read_file(folder / TOKENIZER_FILE)]
        self._files = spark.sparkContext.broadcast(files)
        self._window_tokens = window_tokens

    def encode_distinct(self, names_df: DataFrame) -> DataFrame:
        files = self._files
        window_tokens = self._window_tokens

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, tokenizer = _load_model(*files.value)
            for batch in batches:
                embeddings = mean_pool_embeddings(
                    model, tokenizer, batch["name"].to_pylist(), window_tokens
                )
                yield batch.append_column("embedding", to_list_array(embeddings))

        repartitioned_df = repartition_for_compute(names_df.select("name"), "name")
        return repartitioned_df.mapInArrow(
            encode, "name string, embedding array<float>"
        )


def _read_file(file: Folder) -> bytes:
    if not file.exists() or not 0 < file.size() <= _MAX_FILE_BYTES:
        raise BadInputError(f"{file.path} is missing, empty or too large to broadcast")
    return bytes(
        file.spark.read.format("binaryFile").load(file.path).first()["content"]
    )


def _load_model(model_bytes: bytes, tokenizer_bytes: bytes):
    import onnxruntime
    from tokenizers import Tokenizer

    # Use a single thread, since Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return onnxruntime.InferenceSession(model_bytes, options), tokenizer


def mean_pool_embeddings(
    model, tokenizer, names: list[str], window_tokens: int
) -> np.ndarray:
    """Return the L2-normalized mean of the model's hidden states over all tokens of each name."""
    windows = []
    for row_index, name in enumerate(names):
        tokens = tokenizer.encode(name, add_special_tokens=False)
        # Truncation drops no tokens: the excess is kept in the ``overflowing`` windows.
        tokens.truncate(window_tokens - tokenizer.num_special_tokens_to_add(False))
        first_window = tokenizer.post_process(tokens)
        windows += [
            (row_index, window.ids)
            for window in (first_window, *first_window.overflowing)
            if window.ids
        ]
    windows.sort(key=lambda window: len(window[1]))
    sums = np.zeros((len(names), DIMENSIONS))
    for start in range(0, len(windows), _WINDOWS_PER_CALL):
        row_indices, token_ids = zip(*windows[start : start + _WINDOWS_PER_CALL])
        lengths = np.array([len(ids) for ids in token_ids])
        mask = np.arange(lengths.max()) < lengths[:, None]
        padded_ids = np.zeros(mask.shape, np.int64)
        padded_ids[mask] = np.concatenate(token_ids)
        inputs = {
            "input_ids": padded_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(padded_ids),
        }
        hidden_states = model.run(
            None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
        )[0]
        np.add.at(
            sums, list(row_indices), (hidden_states * mask[:, :, None]).sum(axis=1)
        )
    return normalize_rows(sums).astype(np.float32)
