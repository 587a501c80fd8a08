"""Adapters for pretrained multilingual models from the optional ``sentence-transformers`` package.

The package and the pinned model revisions must already be installed on every executor. Nothing is downloaded and
there is no fallback: the job fails if a model is missing.
"""

from __future__ import annotations

from tariffmatch.operators.embedding import BATCH_SIZE, DIMENSIONS, Encode, ModelEncoder
from tariffmatch.operators.reranking import PAIR_BATCH_SIZE, PairModel, PairScorer

# Default Hugging Face model ids, each pinned to a revision for reproducible results.
ENCODER_NAME = "intfloat/multilingual-e5-small"
ENCODER_REVISION = "d1d99a1efae6779390caba937d92c54b5bc70e51"
PAIR_MODEL_NAME = "cross-encoder/mmarco-mMiniLMv2-L12-H384-v1"
PAIR_MODEL_REVISION = "1427fd652930e4ba29e8149678df786c240d8825"
PAIR_MODEL_TOKENS = 512


def pretrained_encoder(
    name: str = ENCODER_NAME,
    revision: str = ENCODER_REVISION,
    dimensions: int = DIMENSIONS,
    batch_size: int = BATCH_SIZE,
    device: str = "cpu",
) -> ModelEncoder:
    """Create an encoder backed by a locally cached sentence-embedding model."""

    def load(device: str = device) -> Encode:
        import sentence_transformers

        model = sentence_transformers.SentenceTransformer(
            name, **_offline_model_kwargs(revision, device)
        )
        return lambda texts: model.encode(
            texts, batch_size=len(texts), show_progress_bar=False
        )

    return ModelEncoder(load, dimensions, batch_size)


def pretrained_pair_model(
    name: str = PAIR_MODEL_NAME,
    revision: str = PAIR_MODEL_REVISION,
    max_tokens: int = PAIR_MODEL_TOKENS,
    batch_size: int = PAIR_BATCH_SIZE,
    device: str = "cpu",
) -> PairModel:
    """Create a pair model backed by a locally cached cross-encoder."""

    def load() -> PairScorer:
        import sentence_transformers

        model = sentence_transformers.CrossEncoder(
            name, max_length=max_tokens, **_offline_model_kwargs(revision, device)
        )
        return lambda pairs: model.predict(
            pairs, batch_size=len(pairs), show_progress_bar=False
        )

    return PairModel(load, batch_size)


def _offline_model_kwargs(revision: str, device: str) -> dict[str, object]:
    return {"revision": revision, "device": device, "local_files_only": True}
