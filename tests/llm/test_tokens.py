"""Packing, token files and piece encoding against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridehouse.llm import packing, pieces, token_files
from tests.llm.texts import made_up_rows, table


@pytest.fixture(scope="module")
def bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    special = ["<|endoftext|>", "<|endoftext|> a", "a <|endoftext|> b", "in<|endoftext|>side", "<|endoftext|>" * 3, "a\n<|endoftext|>\nb.<|endoftext|>", "<|endoftext |>", "a <|endoftext|"]
    return made_up_rows() + list(enumerate(special, 3000))


@pytest.fixture(scope="module")
def encoded(rows, bpe):
    library = Tokenizer.from_file(bpe)
    return {doc: library.encode(text or "", add_special_tokens=False).ids for doc, text in rows}


def test_every_token_is_packed_once(spark, rows, encoded, bpe):
    found = packing.pack_documents(table(spark, rows), bpe, end_id=1, size=256).collect()
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for r in found:
        documents[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id][r.offset] = r.length
        assert r.doc_tokens == len(encoded[r.doc_id]) + 1
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in documents.items()} == {
        d: [*ids, 1] for d, ids in encoded.items()
    }
    sizes = []
    for parts in sequences.values():
        assert sorted(parts) == np.cumsum([0, *(parts[k] for k in sorted(parts))])[:-1].tolist()
        sizes.append(sum(parts.values()))
    assert max(sizes) <= 256
    assert sum(sizes) > 0.9 * 256 * (len(sizes) - 3)  # the last one of each task may be short


def test_cuts_have_the_least_cost():
    rng = np.random.default_rng(3)
    for _ in range(30):
        positions = np.concatenate(([0], np.cumsum(rng.integers(1, 9, 25)))).tolist()
        penalties = rng.integers(0, 6, len(positions)).tolist()
        best = [0] + [10**9] * 25
        for j in range(1, 26):
            for i in range(j):
                if positions[j] - positions[i] <= 20:
                    best[j] = min(best[j], best[i] + 20 - positions[j] + positions[i] + penalties[j])
        cuts = [0, *packing.choose_cuts(positions, penalties, 20)]
        cost = sum(20 - b + a + penalties[positions.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cost == best[-1]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, rows, encoded, bpe, tmp_path, encoding):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(table(spark, rows), path, bpe, end_id=0, encoding=encoding)
    stored = token_files.read_token_files(spark, path)
    sums = {r.doc_id: r for r in token_files.token_checksums(stored).collect()}
    start = 0
    for doc in sorted(encoded):
        ids = [*encoded[doc], 0]
        assert (sums[doc].start, sums[doc].n_tokens) == (start, len(ids))
        assert sums[doc].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    some = max(encoded)
    assert stored.where(f"doc_id = {some}").first().tokens == [*encoded[some], 0]


def test_pieces_match_the_library(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = ["     ", "▁a", "aaaaaaaaaaaaaaaaaaaaaaa", "=" * 70, "日本語のテキスト😀", "<s> a </s>", "  x   y "]
    rows = rows + [(2000 + k, text) for k, text in enumerate(texts)]
    encoded = pieces.encode_pieces(table(spark, rows), path)
    found = {r.doc_id: r for r in pieces.decode_pieces(encoded, path).collect()}
    for doc, text in rows:
        ids = [library.bos_id(), *library.encode(text or ""), library.eos_id()]
        assert np.frombuffer(found[doc].ids, "<u4").tolist() == ids
        assert found[doc].text == library.decode(ids)


def test_random_strings_of_pieces():
    model = pieces.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = np.random.default_rng(1)
    known = [model.library.id_to_piece(int(i)).replace("▁", " ") for i in rng.integers(259, 32000, 4000)]
    texts = ["".join(rng.choice(known, 25)) for _ in range(300)]
    ids, bounds = model.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == model.library.encode(texts)


def test_empty_tables(spark, bpe, tmp_path):
    assert packing.pack_documents(table(spark, []), bpe).count() == 0
    path = str(tmp_path / "none")
    token_files.write_token_files(table(spark, []), path, bpe)
    assert token_files.read_token_files(spark, path).count() == 0
