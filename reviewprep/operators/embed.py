"""Text embeddings on the executors.

``embed_in_batches`` runs any encoder over a DataFrame with ``mapInPandas``: the encoder is
built once per task, receives at most ``batch_size`` texts per call and never an empty call,
and must return exactly one vector of ``dim`` elements per text, or the task fails.

Encoders are factories (picklable callables returning a ``list[str] -> vectors`` function):

* ``PlaceholderEncoder`` – the deterministic stand-in vector, equal to
  ``functions.vectors.placeholder_vector``.
* ``SentenceModelEncoder`` – a sentence model exported to ONNX with its ``tokenizer.json``,
  mean pooling over tokens and unit length, run with onnxruntime.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewprep.functions.vectors import placeholder_vectors
from reviewprep.schemas import EMBEDDING_DIM
from reviewprep.session import ship_package, task_count

BATCH_SIZE = 200
# A sentence model holds several numbers for each pair of tokens of a text, so it gets fewer at once.
MODEL_TEXTS = 25

Encoder = Callable[[Sequence[str]], "np.ndarray | Sequence[Sequence[float]]"]


class PlaceholderEncoder:
    """Factory of the placeholder encoder: element i of a text's vector is the first 8 hex
    digits of md5(text + ':' + i), as an unsigned integer over 2^32, as a 32-bit float."""

    def __init__(self, dim: int = EMBEDDING_DIM):
        self.dim = dim

    def __call__(self) -> Encoder:
        dim = self.dim
        return lambda texts: placeholder_vectors(texts, dim)


class SentenceModelEncoder:
    """Factory of a sentence-embedding encoder from a folder holding ``model.onnx`` and
    ``tokenizer.json`` (for example an ONNX export of all-MiniLM-L6-v2). The folder must be
    readable from every executor. Texts are cut where the tokenizer file says, unless
    ``max_length`` gives another number of tokens."""

    def __init__(self, model_dir: str, max_length: int | None = None):
        self.model_dir = model_dir.rstrip("/")
        self.max_length = max_length

    def files(self) -> tuple[bytes, str]:
        """The contents of the two files."""
        folder = Path(self.model_dir)
        return (folder / "model.onnx").read_bytes(), (folder / "tokenizer.json").read_text(encoding="utf-8")

    def __call__(self) -> Encoder:
        import onnxruntime as ort
        from tokenizers import Tokenizer

        model, tokens = self.files()
        tokenizer = Tokenizer.from_str(tokens)
        if self.max_length:
            tokenizer.enable_truncation(self.max_length)
        tokenizer.enable_padding()
        options = ort.SessionOptions()
        options.intra_op_num_threads = 1  # a task has one core
        options.enable_cpu_mem_arena = False  # it would keep the memory of the longest texts
        session = ort.InferenceSession(model, options, providers=["CPUExecutionProvider"])
        input_names = {i.name for i in session.get_inputs()}

        def encode_few(texts: Sequence[str]) -> np.ndarray:
            enc = tokenizer.encode_batch(list(texts))
            mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
            feeds = {
                "input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                "attention_mask": mask,
                "token_type_ids": np.array([e.type_ids for e in enc], dtype=np.int64),
            }
            tokens = session.run(None, {k: v for k, v in feeds.items() if k in input_names})[0]
            weights = mask[..., None].astype(np.float32)
            pooled = (tokens * weights).sum(axis=1) / np.clip(weights.sum(axis=1), 1e-9, None)
            norms = np.linalg.norm(pooled, axis=1, keepdims=True)
            return (pooled / np.clip(norms, 1e-12, None)).astype(np.float32)

        return lambda texts: np.concatenate([encode_few(texts[i : i + MODEL_TEXTS]) for i in range(0, len(texts), MODEL_TEXTS)])


class StoredModelEncoder(SentenceModelEncoder):
    """The same encoder from a table with the files' names and contents (file_name, content). They
    reach each executor once, as a broadcast value, so no folder has to be shared."""

    def __init__(self, table: DataFrame, max_length: int | None = None):
        files = {r["file_name"]: bytes(r["content"]) for r in table.where("file_name IN ('model.onnx', 'tokenizer.json')").collect()}
        self.stored = table.sparkSession.sparkContext.broadcast((files["model.onnx"], files["tokenizer.json"].decode("utf-8")))
        self.max_length = max_length

    def files(self) -> tuple[bytes, str]:
        return self.stored.value


def _encode_batch(encode: Encoder, texts: list, batch_size: int, dim: int) -> list:
    vectors: list = [None] * len(texts)
    present = [i for i, t in enumerate(texts) if t is not None]
    for start in range(0, len(present), batch_size):
        idx = present[start : start + batch_size]
        out = encode([texts[i] for i in idx])
        if len(out) != len(idx):
            raise ValueError(f"encoder returned {len(out)} vectors for {len(idx)} texts")
        for i, vec in zip(idx, out):
            arr = np.asarray(vec, dtype=np.float32)
            if arr.shape != (dim,):
                raise ValueError(f"encoder returned a vector of shape {arr.shape}, expected ({dim},)")
            vectors[i] = arr
    return vectors


def spread_for_compute(df: DataFrame) -> DataFrame:
    """Round-robin rows over at least the cluster's parallelism before CPU-heavy per-row work.

    Adaptive execution sizes partitions by bytes, so a few thousand short texts after a
    shuffle end up in one task; embedding cost follows rows, not bytes.
    """
    return df.repartition(task_count(df.sparkSession))


def embed_in_batches(
    df: DataFrame,
    text_col: str,
    out_col: str,
    encoder_factory: Callable[[], Encoder],
    batch_size: int = BATCH_SIZE,
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """``df`` plus ``out_col`` (array<float>), one vector per row; null text gives null."""
    ship_package(df.sparkSession)
    schema = T.StructType([*df.schema.fields, T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches):
        encode = encoder_factory()
        for pdf in batches:
            texts = pdf[text_col].tolist()
            pdf = pdf.copy()
            pdf[out_col] = pd.Series(_encode_batch(encode, texts, batch_size, dim), index=pdf.index, dtype=object)
            yield pdf

    return df.mapInPandas(run, schema)
