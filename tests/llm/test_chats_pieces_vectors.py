"""Conversations by round trip, pieces against the library, vectors against brute force."""

import os

import numpy as np
import pytest
import sentencepiece

from corsia.llm import pieces
from corsia.llm.chat_format import PARTS, chat_digests, format_chats, read_chats
from corsia.llm.pieces import Encoder, Normaliser, encode_pieces
from corsia.llm.vector_links import linked_vectors

TURNS = "conv_id long, turn long, role string, parts " + PARTS


def test_chats_come_back_as_they_were(spark):
    # Control strings inside the texts are made up to collide with the template.
    texts = ["<|turn|>user\n", "\\<|end|>\\", "<\\|", "a\\\\|<", "", "é\n<|image|>"]
    rows = [(1, i, "assistant" if i % 2 else "us\ner", [("text", t, None, None)]) for i, t in enumerate(texts)]
    chats = format_chats(spark.createDataFrame(rows, TURNS))
    back = read_chats(chats).first()
    assert [(t["role"], t["text"]) for t in back["turns"]] == [(r[2], r[3][0][1]) for r in rows]
    assert back["learned"] == [t for i, t in enumerate(texts) if i % 2 and t]


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "cat.png", 784 * 10.0), ("text", " and ", None, None), ("audio", None, "a.wav", None)]
    chats = format_chats(spark.createDataFrame([(1, 0, "user", parts), (1, 1, None, None)], TURNS)).first()
    assert "see <|image|> and <|audio|>" in chats["formatted"]
    assert [tuple(a) for a in chats["attachments"]] == [(0, "image", "cat.png", 10), (0, "audio", "a.wav", 1)]


def test_no_chats_give_no_digests(spark):
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_tile_the_text(spark, model_file):
    texts = [None, "", " ", "  a  b ", "\n\n x\n", "▁a ▁▁b", "<s> </s> <0x0A>", "é🤗‍漢", "a\tb\r\n", "word " * 3000 + "x" * 500]
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert encode_pieces(docs.limit(0), model_file).count() == 0
    for row in encode_pieces(docs, model_file).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text) and row["decoded"] == library.decode(row["ids"])
        assert row["ends"] == sorted(row["ends"]) and (not text or row["ends"][-1] == len(text.encode()))


def test_both_ways_to_find_spans_agree(model_file):
    with open(model_file, "rb") as f:
        own = Encoder(f.read())
    text = " a  bé\n漢字 🤗 end "
    quick, empty = own.encode([text, ""])
    own.apart = False
    slow, also_empty = own.encode([text, ""])
    assert [x.tolist() for x in quick] == [x.tolist() for x in slow] and len(empty[0]) == len(also_empty[0]) == 0


def test_forgotten_parts_are_encoded_again(model_file, monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_PARTS", 2)
    with open(model_file, "rb") as f:
        own = Encoder(f.read())
    for text in ("one two three four", "five six seven", "one five eight", "", "one two") * 3:
        assert own.encode([text])[0][0].tolist() == own.library.encode(text)


def test_character_map_equals_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece.sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec()) \
        if hasattr(library, "serialized_normalizer_spec") else None
    own = Normaliser(spec)
    for text in ("ﬁne  Ａ１ ½ ", " é é ㍿ x", "①　②", "plain"):
        new, source = own(text.encode())
        assert new.decode().replace("▁", " ").strip() == library.normalize(text).replace("▁", " ").strip()
        assert len(source) == len(new) + 1 and source == sorted(source)


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(0, 0.12, 8)).tolist(), i % 2) for i in range(300)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], None), (902, None, 0), (903, [0.0] * 8, 0), (904, [float("nan")] * 8, 0), (905, [None] * 8, 0)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
             linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    fit = rows[:301]
    units = np.array([np.float32(r[1]).astype(float) for r in fit])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[2] for r in fit])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    group = np.array([r[0] for r in fit])
    for _ in fit:
        group = np.where(near, group, 10**6).min(axis=1)
    want = {r[0]: (int(n) - 1, int(g)) for r, n, g in zip(fit, near.sum(axis=1), group)}
    assert found == want | {i: (0, i) for i in range(901, 906)}
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vectors_of_different_lengths_are_compared(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.0, 0.1], 0), (3, [0.0, 0.0, 1.0], 0), (3, [0.0, 0.0, 1.0], 0)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (3, 1, 3)]
