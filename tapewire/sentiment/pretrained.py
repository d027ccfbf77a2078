"""Sentiment inference with a pretrained sequence classifier exported to ONNX."""

from __future__ import annotations

import json

import numpy as np
from pyarrow import fs

from tapewire.folders import Folder
from tapewire.sentiment.classifiers import PythonClassifier


def load_pretrained_classifier(
    model_folder: Folder, batch_size: int = 32
) -> PythonClassifier:
    """A classifier from a shared folder with model.onnx, tokenizer.json and config.json.

    That is how a transformer text classifier is usually exported. Executors read the folder
    themselves and need the packages onnxruntime and tokenizers. A worker keeps the model for all
    classifiers of this folder, until one is made after the files have changed.
    """
    uri = model_folder.uri()
    files = (
        model_folder / name for name in ("model.onnx", "tokenizer.json", "config.json")
    )
    identity = repr(
        (uri, batch_size, [(f.modified_at(), f.contents().bytes) for f in files])
    )
    return PythonClassifier(lambda: OnnxModel(uri, batch_size), identity)


class OnnxModel:
    """Predicts the top label for each text, chunking texts that exceed the model's max length.

    Chunk logits are averaged, weighted by token count, so the whole text contributes.
    """

    def __init__(self, uri: str, pieces_per_call: int):
        import onnxruntime
        from tokenizers import Tokenizer

        filesystem, path = fs.FileSystem.from_uri(uri)

        def read_file(name: str) -> bytes:
            with filesystem.open_input_stream(f"{path}/{name}") as stream:
                return stream.read()

        config = json.loads(read_file("config.json"))
        self._labels = {
            int(label_id): label for label_id, label in config["id2label"].items()
        }
        self._padding = config.get("pad_token_id") or 0
        self._pieces_per_call = pieces_per_call
        self._tokenizer = Tokenizer.from_str(read_file("tokenizer.json").decode())
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        num_special_tokens = self._tokenizer.num_special_tokens_to_add(False)
        self._piece_length = (
            config.get("max_position_embeddings", 512) - num_special_tokens
        )
        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(read_file("model.onnx"), options)

    def __call__(self, texts: list[str]) -> list[str]:
        chunks = [
            (i, ids) for i, text in enumerate(texts) for ids in self._pieces(text)
        ]
        # Batch chunks of similar length together to minimize padding.
        chunks.sort(key=lambda chunk: len(chunk[1]))
        scores = np.zeros((len(texts), len(self._labels)))
        for start in range(0, len(chunks), self._pieces_per_call):
            text_indices, token_ids = zip(
                *chunks[start : start + self._pieces_per_call]
            )
            lengths = np.array([max(len(ids), 1) for ids in token_ids])
            np.add.at(
                scores, list(text_indices), self._logits(token_ids) * lengths[:, None]
            )
        return [self._labels[label_id] for label_id in scores.argmax(axis=1)]

    def _pieces(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._piece_length)
        processed = self._tokenizer.post_process(encoding)
        return [chunk.ids for chunk in (processed, *processed.overflowing)]

    def _logits(self, token_ids: tuple[list[int], ...]) -> np.ndarray:
        max_length = max(1, *(len(ids) for ids in token_ids))
        input_ids = np.full((len(token_ids), max_length), self._padding, dtype=np.int64)
        mask = np.zeros_like(input_ids)
        for i, ids in enumerate(token_ids):
            input_ids[i, : len(ids)] = ids
            mask[i, : len(ids)] = 1
        tensors = {
            "input_ids": input_ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(mask),
        }
        inputs = {spec.name: tensors[spec.name] for spec in self._session.get_inputs()}
        return self._session.run(None, inputs)[0]
