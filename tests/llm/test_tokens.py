"""Packing and token records give back exactly the ids that the tokenizer gives for whole texts."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import best_cuts, pack_documents
from tessera.llm.token_records import read_token_records, records_of, write_token_records
from tessera.llm.tokens import PieceEncoder, default_tokenizer
from tessera.session import fresh_dir
from tests.llm.rows import ODD, documents, prose

TEXTS = [*ODD, *(prose(i, 40 * i) for i in range(1, 12))]


def whole(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_pieces_encode_like_whole_texts():
    rng = random.Random(1)
    parts = [*"abéz's 1.!_²\n\t\x1c\x85\u00a0中ά×", "'ll", " the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)] + TEXTS
    assert [ids.tolist() for ids in PieceEncoder(default_tokenizer()).encode(texts)] == whole(texts)


def test_packing_keeps_every_id_once_and_fills_sequences(spark):
    got = pack_documents(documents(spark, TEXTS), default_tokenizer(), length=128).toPandas()
    ids = [np.array([*x, 1], dtype="<u4") for x in whole(TEXTS)]
    assert set(got.doc_id) == set(range(len(TEXTS)))
    for doc_id, pieces in got.sort_values("start").groupby("doc_id"):
        at = 0
        for p in pieces.itertuples():
            assert p.start == at and p.doc_tokens == len(ids[doc_id])
            assert p.ids_crc32 == zlib.crc32(ids[doc_id][at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids[doc_id])
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 128


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(50):
        positions = np.concatenate(([0], np.cumsum(rng.integers(1, 6, 12))))
        penalties = rng.integers(0, 5, 13).astype(float)
        cost = [0.0] + [np.inf] * 12
        for k in range(1, 13):
            for j in range(k):
                if positions[k] - positions[j] <= 10:
                    cost[k] = min(cost[k], cost[j] + 10 - positions[k] + positions[j] + penalties[k])
        cuts = best_cuts(positions, penalties, 10, closed=True)
        places = [positions.tolist().index(c) for c in cuts]
        assert cuts[0] == 0 and cuts[-1] == positions[-1]
        assert sum(10 - b + a for a, b in zip(cuts, cuts[1:])) + penalties[places[1:]].sum() == cost[-1]


def test_records_survive_a_round_trip(spark):
    folder = fresh_dir(spark, "records")
    docs = documents(spark, TEXTS).union(documents(spark, TEXTS[:3]).selectExpr("cast(null as long)", "text", "lang", "source", "n_chars", "word", "start", "key"))
    manifest = write_token_records(docs, folder, default_tokenizer(), file_bytes=2000)
    assert manifest.count() > 2
    got = read_token_records(manifest, folder).toPandas().sort_values("start", kind="stable")
    ids = [np.array([*x, 0], dtype="<u4") for x in whole(TEXTS)]
    assert got.doc_id.isna().sum() == 3
    got = got[got.doc_id.notna()]
    assert got.doc_id.tolist() == list(range(len(TEXTS)))
    assert got.n_tokens.tolist() == [len(x) for x in ids]
    assert got.ids_crc32.tolist() == [zlib.crc32(x.tobytes()) for x in ids]


def test_damage_is_noticed(spark):
    folder = fresh_dir(spark, "records")
    row = write_token_records(documents(spark, ["some text"]), folder, default_tokenizer()).first()
    with open(f"{folder}/{row.name}.rec", "r+b") as f:
        f.seek(25)
        f.write(b"\xff")
    with pytest.raises(ValueError):
        list(records_of(folder, row.name, row.id_bytes))


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    folder = fresh_dir(spark, "records")
    assert pack_documents(none, default_tokenizer()).count() == 0
    assert read_token_records(write_token_records(none, folder, default_tokenizer()), folder).count() == 0
