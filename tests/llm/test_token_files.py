"""Token files: exact round trips against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from boxdata.llm import token_files
from tests.llm.conftest import SCHEMA, invent

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("count", [0, 1, 4, 7, 1000])
def test_numbers_survive(count):
    pick = np.random.default_rng(count)
    ranks = (pick.integers(0, 2**32, count) >> pick.integers(0, 32, count)).astype("<u4")
    control, data = token_files.encode_ranks(ranks)
    assert len(control) == -(-count // 4)
    back = token_files.decode_ranks(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), count)
    assert back.tolist() == ranks.tolist()


@pytest.mark.parametrize(("name", "by_word"), [("word_bpe_49k.json", True), ("word_bpe_49k.json", False), ("byte_bpe_50k.json", False)])
def test_documents_survive(spark, odd_rows, tmp_path, monkeypatch, name, by_word):
    """Texts that are odd to part into words are made up for the test."""
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 1000)
    odd = ["don't THE'S 'tis x'3a a1b22,c...'ll", "a<|endoftext|>b", "İstanbul ́x ≠ éa b　c",
           "\x0b\x1c tab\x85next 🎈🎈", "ÀÉ-Ü ǅ ﬁ ß", invent(9, 3000, "xx")]
    rows = odd_rows + [(1000 + i, t, "en", "s", "x") for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    path = os.path.join(os.path.dirname(VOCABULARY), name)
    tokens = token_files.tokenize(docs, path, end_id=2, by_word=by_word)
    token_files.write(tokens, str(tmp_path / "tokens"))
    got = token_files.read(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    plain = Tokenizer.from_file(path)
    want = [(r[0], plain.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows]
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    made = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(made, key=str) == sorted(want, key=str)
    starts = np.append(0, np.cumsum([len(ids) for _, ids in made]))
    assert [r.start for r in got] == starts[:-1].tolist()
    with pytest.raises(FileExistsError):
        token_files.write(tokens, str(tmp_path / "tokens"))


def test_no_documents(spark, no_docs, tmp_path):
    token_files.write(token_files.tokenize(no_docs, VOCABULARY, end_id=2), str(tmp_path / "tokens"))
    assert token_files.read(spark, str(tmp_path / "tokens")).count() == 0
