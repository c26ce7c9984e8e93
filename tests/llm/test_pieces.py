import os
import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from crashlens.llm.pieces import Encoder, decode_texts, encode_texts
from tests.llm.helpers import empty_documents, odd_documents, words


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_and_decode(spark, model_file):
    rng = random.Random(12)
    texts = ["".join(rng.choices("aeinrst  \n\té𝔘中▁.,0", k=rng.randint(1, 80))) for _ in range(400)] + ["".join(rng.choices("aab", k=30)) for _ in range(100)]
    docs = odd_documents(spark, [*texts, "   three  spaces   ", " ".join(words(rng, 300))]).where("length(text) < 100000 or text is null")
    library = SentencePieceProcessor(model_file=model_file)
    for r in decode_texts(encode_texts(docs, model_file, check_col="found"), model_file).collect():
        assert r.token_ids == library.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ") and r.found
    assert encode_texts(empty_documents(spark), model_file).count() == 0


def test_best_score_in_a_unigram_model():
    """A small vocabulary written down for this test; the library finds the best path by itself."""
    rng, proto = random.Random(3), sentencepiece_model_pb2.ModelProto()
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    proto.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    pieces = {"▁", *"abcd"} | {rng.choice(["", "▁"]) + "".join(rng.choices("abcd", k=rng.randint(1, 4))) for _ in range(80)}
    for piece in sorted(pieces):
        proto.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = False
    model = proto.SerializeToString()
    texts = ["".join(rng.choices("abcd ", k=rng.randint(1, 40))) for _ in range(300)]
    assert [x.tolist() for x in Encoder(model).encode(texts)] == SentencePieceProcessor(model_proto=model).encode(texts)
