import itertools
import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prosopo.llm.packing import best_fit_decreasing, encoder, fewest_bins, pack_pieces, packed_sequences, tokenized_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", "Plain words, two  spaces\n\n", "naïve Straße 漢字 🙂 ñ", "<|endoftext|> is text", "a" * 9000, " " * 5000 + "x",
         "don't we'll 12345 ...!?\t\r\n", *["word%d " % i * 700 * i for i in range(1, 9)]]


def _expected_ids(text):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_both_encoders_agree():
    encode = encoder(VOCABULARY)
    for text in TEXTS:
        assert encode(text or "").tolist() == _expected_ids(text)[:-1]


def test_sequences_give_back_every_document(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    found = {}
    for row in packed_sequences(docs).collect():
        assert row.length == len(row.ids) <= 2048
        ends = [p.offset for p in row.pieces[1:]] + [row.length]
        for part, end in zip(row.pieces, ends, strict=True):
            found[part.doc_id, part.piece] = row.ids[part.offset:end]
    for i, text in enumerate(TEXTS):
        pieces = [found[k] for k in sorted(k for k in found if k[0] == i)]
        assert list(itertools.chain(*pieces)) == _expected_ids(text)
        assert all(len(p) == 2048 for p in pieces[1:])


def test_pieces_describe_their_ids_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    rows = sorted(tokenized_pieces(docs).collect(), key=str)
    assert len({r.key for r in rows}) == 3
    assert {(r.id, r.start, r.length, r.ids_crc32) for r in rows} == {
        (i, 0, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for i, ids in [(1, _expected_ids("one two")), (None, _expected_ids("three"))]}
    assert packed_sequences(docs.filter(F.lit(False))).count() == 0


def _fewest_by_search(lengths, capacity):
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= lengths[i]:
                place(i + 1, [*rooms[:j], rooms[j] - lengths[i], *rooms[j + 1:]])
        place(i + 1, [*rooms, capacity - lengths[i]])
    place(0, [])
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_bound_never_exceeds_the_fewest_bins(lengths):
    fewest = _fewest_by_search(sorted(lengths, reverse=True), 12)
    bins, _ = best_fit_decreasing(np.array(lengths), 12)
    assert fewest_bins(np.array(lengths), 12) <= fewest <= bins.max() + 1


def test_exchange_between_groups_keeps_rows_and_saves_sequences(spark):
    rng = random.Random(3)
    rows = [(k, rng.randint(300, 900)) for k in range(3000)]
    pieces = spark.createDataFrame(rows, "key long, length long")
    alone, exchanged = (pack_pieces(pieces, 2048, group_rows=40, rounds=r).toPandas() for r in (1, 4))
    for packed in (alone, exchanged):
        assert sorted(zip(packed["key"], packed["length"], strict=True)) == rows
        for _, sequence in packed.groupby("sequence_id"):
            sequence = sequence.sort_values("offset")
            assert sequence["length"].sum() <= 2048
            assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    assert exchanged["sequence_id"].nunique() < alone["sequence_id"].nunique()
