import os
import zlib

import numpy as np
import pytest

from tidemark.llm import jobs, tokens, wavelet

from .samples import EN, documents, odd_texts, prose

MADE_UP = ["it's don't", "<|endoftext|> x<|endoftext|>", "漢字 かな　x", "word|| a| |b", "(a) \"b\" -c- d--", "😀 😀x", "\r\n a\r\nb", "a\x00b c",
           "tab\there \t x", "ß Straße 12,5 %", "trailing ", "\nleading"]


@pytest.mark.parametrize("n", [0, 1, 8, 1023, 1024, 1025, 4000])
def test_wavelet_matrix_answers(n):
    ids = np.random.default_rng(n).integers(0, 60, n) * 811
    matrix = wavelet.WaveletMatrix(wavelet.pack(ids, 16))
    assert (matrix.tokens() == ids).all() and matrix.count(7) == 0
    for i in range(0, n, 61):
        t = int(ids[i])
        before = int((ids[:i] == t).sum())
        assert matrix.token(i) == t and matrix.count(t, i) == before and matrix.find(t, before) == i


def _expected(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_pieces_give_the_ids_of_whole_texts():
    texts = [t or "" for t in odd_texts()] + MADE_UP + [prose(EN, 50, k).replace(" ", ". ", 3) for k in range(20)]
    ids, n = tokens.PieceEncoder(jobs.tokenizer_file()).encode(texts)
    assert [list(x) + [0] for x in np.split(ids, np.cumsum(n)[:-1])] == _expected(texts)


def test_pieces_of_mixed_characters_give_the_ids_of_whole_texts():
    units = ["a", "é", "à", "Tide", "7", ",", ".", "(", "-", "'s", "'", "|", "<|endoftext|>", "…", "×", "漢", " ", " ", "  ", "\n", "\n",
             "\t", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u180e", "\u3000", "\x00"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(units, rng.integers(0, 12))) for _ in range(5000)]  # made up for this test
    ids, n = tokens.PieceEncoder(jobs.tokenizer_file()).encode(texts)
    assert [[*x.tolist(), 0] for x in np.split(ids, np.cumsum(n)[:-1])] == _expected(texts)


def test_words_are_encoded_once_whatever_marks_they_have():
    encoder = tokens.PieceEncoder(jobs.tokenizer_file())
    encoder.encode(["a tide, a tide. a tide; (a tide)", "a tide!\na tide"])
    assert sorted(encoder.known) == sorted(["a", " a", " tide", ",", ".", ";", " (", ")", "!", "\n"])


def test_common_words_stay_known_when_rare_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_PIECES", 100)
    encoder = tokens.PieceEncoder(jobs.tokenizer_file())
    for k in range(40):
        texts = [f"the tide, x{k}y " + " ".join(f"w{k}q{i}" for i in range(20)), "z" * 30 * k]  # made-up words
        ids, n = encoder.encode(texts)
        assert [[*x.tolist(), 0] for x in np.split(ids, np.cumsum(n)[:-1])] == _expected(texts)
        assert len(encoder.known) <= 100 and encoder.used <= 800
        assert {"the", " tide", ","} <= encoder.known.keys()


@pytest.mark.parametrize("change", ["none", "line breaks stay with marks", "spaces become underscores", "other model"])
def test_other_tokenizers_give_their_own_ids(tmp_path, change):
    from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers
    path = jobs.tokenizer_file()
    if change == "other model":
        path = os.path.join(os.path.dirname(path), "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    if change == "line breaks stay with marks":
        words = pre_tokenizers.Split(Regex(r" ?\w+| ?[^\s\w]+[\r\n]*|\s+"), "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([words, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    if change == "spaces become underscores":
        tokenizer.normalizer = normalizers.Replace(" ", "_")
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    encoder = tokens.PieceEncoder(str(tmp_path / "tokenizer.json"))
    texts = [t or "" for t in odd_texts()] + MADE_UP + ["one two.\nthree"]
    ids, n = encoder.encode(texts)
    assert encoder.by_piece == (change == "none")
    assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_shards_read_back_in_order(spark, tmp_path):
    texts = odd_texts() + MADE_UP
    docs = documents(spark, texts, start=["extra"] * len(texts)).repartition(4)
    tokens.write_shards(docs, jobs.tokenizer_file(), str(tmp_path / "shards"), shard_tokens=500, at_once=3)
    got = sorted(tokens.read_documents(spark, str(tmp_path / "shards")).collect(), key=lambda r: r.doc_id)
    want = _expected(texts)
    assert [r.doc_id for r in got] == list(range(len(texts)))
    assert [r.start for r in got] == np.cumsum([0] + [len(w) for w in want[:-1]]).tolist()
    assert [(r.n_tokens, r.ids_crc32) for r in got] == [(len(w), zlib.crc32(np.array(w, "<u4").tobytes())) for w in want]


def test_no_documents(spark, tmp_path):
    tokens.write_shards(documents(spark, ["a"]).limit(0), jobs.tokenizer_file(), str(tmp_path / "none"))
    assert os.path.isdir(tmp_path / "none") and tokens.read_documents(spark, str(tmp_path / "none")).count() == 0
