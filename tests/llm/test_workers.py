"""Workers hold the cache of one operator at a time. All texts are made up for the tests."""

import weakref

import numpy as np
import pyarrow as pa

from ledgerwatch.llm import near_duplicates, packing, quality
from ledgerwatch.llm.tokens import piece_encoder, tokenizer_json


def test_a_worker_keeps_only_the_cache_it_used_last():
    definition = tokenizer_json(packing.TOKENIZER)
    shingler = weakref.ref(near_duplicates.shingler())
    assert near_duplicates.shingler() is shingler()
    encoder = weakref.ref(piece_encoder(definition))
    assert shingler() is None and piece_encoder(definition) is encoder()


def test_scoring_frees_the_caches_of_other_operators():
    shingler = weakref.ref(near_duplicates.shingler())
    found = [s.to_pylist() for s in quality.scores(iter([pa.array(["a b", None])]), np.zeros(quality.BUCKETS, np.float32))]
    assert found == [[0.5, 0.5]] and shingler() is None
