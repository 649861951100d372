"""The corpus operators against plain Python on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerwatch.llm import (
    bpe_automaton,
    fingerprints,
    near_duplicates,
    packing,
    quality,
    records,
    repeated_bytes,
    repeated_lines,
    sharding,
    vector_search,
)
from ledgerwatch.llm.tokens import PieceEncoder, tokenizer_json

ODD = [None, "", " ", "a", "two  spaces \n and\tmore ", "é ñ ß 日本語 🙂 ΣΑΣ", "<|endoftext|> it's <|endoftext|>x", "word " * 3000, "\n\n\n", "A,b. C!"]


def words(seed, count):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(count))


def corpus():
    texts = list(ODD)
    for i in range(25):
        text = words(i, 150)
        texts += [text, text] if i % 5 == 0 else [text]
        if i % 4 == 0:
            cut = text.split(" ")
            cut[70] = "changed"
            texts.append(" ".join(cut))
    passage = words(99, 60)
    texts += [f"{words(200 + i, 30)}\n{passage}\n{words(300 + i, 30)}" for i in range(4)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x", i) for i, t in enumerate(corpus())]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, position int").repartition(4)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def texts_by_id():
    return {i * 3: t or "" for i, t in enumerate(corpus())}


def test_piece_ids_equal_whole_text_ids():
    definition = tokenizer_json(packing.TOKENIZER)
    whole = Tokenizer.from_str(definition)
    texts = corpus()
    expected = [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert PieceEncoder(definition).encode(texts) == expected


def test_packing_places_every_token_once(docs, empty):
    definition = tokenizer_json(packing.TOKENIZER)
    rows = packing.pack_documents(docs, definition, capacity=256, block_pieces=20).collect()
    whole, sequences = Tokenizer.from_str(definition), {}
    for r in rows:
        ids = whole.encode(texts_by_id()[r["doc_id"]], add_special_tokens=False).ids + [0]
        part = ids[r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert {r["doc_id"] for r in rows} == set(texts_by_id())
    assert packing.pack_documents(empty, definition).count() == 0


def test_local_search_beats_best_fit():
    sizes = np.clip(np.exp(np.random.default_rng(1).normal(7, 0.9, 800)).astype(int), 1, 2047)
    bins = packing.pack_sizes(sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(800)) and max(sizes[b].sum() for b in bins) <= 2048
    assert len(bins) < len(packing._best_fit(sizes, 2048))


def test_records_round_trip_and_damage(spark, docs, scratch):
    definition = tokenizer_json(records.TOKENIZER)
    path = os.path.join(scratch, "records")
    records.write_token_records(docs, path, definition)
    whole, start = Tokenizer.from_str(definition), 0
    rows = records.read_token_records(spark, path).orderBy("doc_id").collect()
    for r, (doc, text) in zip(rows, sorted(texts_by_id().items()), strict=True):
        ids = np.array(whole.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) == (doc, start, len(ids), ids.tobytes())
        start += len(ids)
    record = bytearray(records.frame(b"some ids"))
    assert records.unframe(bytes(record)) == b"some ids"
    for at in (0, 9, 14, len(record) - 1):
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            records.unframe(bytes(broken))


def test_automaton_equals_the_library(docs, empty):
    definition = tokenizer_json(bpe_automaton.TOKENIZER)
    whole = Tokenizer.from_str(definition)
    for r in bpe_automaton.encode_and_decode(docs, definition).collect():
        ids = whole.encode(texts_by_id()[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == ids
        assert r["decoded"] == whole.decode(ids, skip_special_tokens=False)
    assert bpe_automaton.encode_and_decode(empty, definition).count() == 0


def test_quality_learns_and_scores_held_out_rows(spark):
    rows = [(i, words(i, 60) if i % 2 else " ".join(w.upper() + "!!" for w in words(i, 60).split()), i % 2) for i in range(200)]
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, quality int")
    weights = quality.fit_quality(table.drop("quality"), table.select("doc_id", "quality"))
    scored = quality.score_quality(table, weights).collect()
    held = [r for r in scored if r["doc_id"] < 200 and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert len(held) > 20 and all((r["quality_score"] >= 0.5) == (r["quality"] == 1) for r in held)
    assert all(0 <= r["quality_score"] <= 1 for r in scored) and len(scored) == 202
    assert quality.Scorer(quality.train([], [])).score("any text") == 0.5


@pytest.mark.parametrize("small_blocks", [False, True])
def test_vector_search_equals_a_full_comparison(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name, value in {"BLOCK_ROWS": 16, "QUERY_BLOCK_ROWS": 4, "QUERY_BLOCKS_PER_TASK": 3, "INDEX_PARTS": 3}.items():
            monkeypatch.setattr(vector_search, name, value)
    random_ = np.random.default_rng(2)
    vectors = [(i, random_.normal(0, 0.3, 8).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    table = vector_search.whole_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    found = vector_search.nearest_vectors(table, table.filter("vec_id % 10 = 0")).collect()
    values = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    expected = []
    for q in range(0, 340, 10):
        best = sorted((-int(values[q] @ v), i) for i, v in values.items() if i != q)[:5]
        expected += [(q, k + 1, i, -score) for k, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(docs, empty):
    own, texts = near_duplicates.Shingler(), texts_by_id()
    sets, group = {i: set(own.shingles(t).tolist()) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in texts}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_pairs_are_found_among_many_documents_of_one_template(spark):
    # Two documents of a pair share 176 of 204 shingles, others 170 of 210.
    template = words(7, 174)
    texts = [f"{template} {' '.join(f'p{i // 2}x{k}' for k in range(6))} {' '.join(f'd{i}x{k}' for k in range(14))}" for i in range(1200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(table).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in range(1200)}


def test_fingerprints_estimate_likeness(docs, empty):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = sorted(texts_by_id().items(), reverse=True)
    for k, (doc, text) in enumerate(texts):
        following, third = texts[(k + 1) % len(texts)][1], len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert rows[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (text.split(), edited.split()))
        if len(text.split()) > 100:
            assert abs(rows[doc]["near_edited"] - len(a & b) / len(a | b)) < 0.25
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(docs, empty):
    rows, texts = sharding.assign_shards(docs, shards=4).collect(), texts_by_id()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == len(texts)
    places = {}
    for r in rows:
        places.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert all(len(p) == 1 for p in places.values())
    assert sharding.assign_shards(empty, shards=4).count() == 0


def test_repeated_lines_lose_their_later_copies(docs, empty):
    rows = {r["doc_id"]: r for r in repeated_lines.delete_repeated_lines(docs).collect()}
    passage = words(99, 60)
    holders = [i for i, t in sorted(texts_by_id().items()) if passage in t]
    assert [passage in rows[i]["text"] for i in holders] == [True, False, False, False]
    assert rows[holders[1]]["removed_lines"] == 1 and rows[holders[1]]["row"] == "x"
    assert rows[0]["text"] is None and rows[3 * ODD.index("\n\n\n")]["text"] == "\n\n\n"
    assert repeated_lines.delete_repeated_lines(empty).count() == 0


def test_repeated_runs_count_the_words_of_all_their_lines(spark):
    r = random.Random(5)
    run = lambda seed, *counts: [words(1000 * seed + k, n) for k, n in enumerate(counts)]
    texts = []
    for seed, counts in enumerate([(9, 9, 9), (4,) * 7, (40, 5, 5), (5, 5, 40), (9, 0, 0, 9, 1, 1), (6, 6, 7)], 1):
        texts += [[words(9000 + 2 * seed + k, 3), *run(seed, *counts), words(9500 + 2 * seed + k, 3)] for k in range(2)]
    pool = ["", " ", *run(50, 1, 2, 3, 5, 8, 13, 25)]
    texts += [r.choices(pool, k=r.randint(1, 14)) for _ in range(40)]
    seen, expected = set(), {}
    for doc, lines in enumerate(texts):
        gone = set()
        for i in range(len(lines)):
            for j in range(len(lines), i, -1):
                if tuple(lines[i:j]) in seen and sum(len(x.split()) for x in lines[i:j]) >= 20:
                    gone.update(range(i, j))
            # Runs that start here are earlier than those that start further down.
            seen.update(tuple(lines[i:j]) for j in range(i + 1, len(lines) + 1))
        expected[doc] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {x["doc_id"]: x["text"] for x in repeated_lines.delete_repeated_lines(table).collect()} == expected
    assert expected[1].count("\n") == 1 and expected[11].count("\n") == 4


@pytest.mark.parametrize("sorted_at_once", [1_000_000, 400])
def test_repeated_bytes_equal_brute_force(docs, empty, monkeypatch, sorted_at_once):
    """With few bytes sorted at once, passages with more than two different surroundings are compared string by string."""
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", sorted_at_once)
    rows, seen = {r["doc_id"]: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}, set()
    for doc, text in sorted(texts_by_id().items()):
        data = text.encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        assert bytes(rows[doc]["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert rows[doc]["n_removed"] == len(gone) and rows[doc]["n_spans"] == sum(i - 1 not in gone for i in gone)
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_suffix_order_equals_plain_sort():
    random_ = np.random.default_rng(4)
    for size in [*range(30), 200, 201, 202]:
        for symbols in (2, 3, 200):
            text = random_.integers(1, symbols + 1, size)
            assert repeated_bytes.suffix_order(text).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("copies,others,split", [(40, 0, 0), (41, 0, 1), (41, 20, 0)])
def test_texts_that_all_have_a_copy_are_not_split(spark, copies, others, split):
    rows = [(i, f"text {i % copies}") for i in range(2 * copies)] + [(1000 + i, f"other {i}") for i in range(others)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), shards=8).collect()
    sizes, places = [sum(r["shard"] == s for r in found) for s in range(8)], {}
    for r in found:
        places.setdefault(dict(rows)[r["doc_id"]], set()).add(r["shard"])
    assert max(sizes) - min(sizes) <= 1 and sum(len(p) > 1 for p in places.values()) == split


def test_white_space_is_no_word(spark):
    line = "one two three four five six"
    repeated = f"{line}\r\n{line} seven\t\r\n\t\n{line}\r\n"  # 19 words
    docs = spark.createDataFrame([(i, f"start {i}\n{text}end {i}") for i, text in enumerate([repeated, repeated, repeated + "x\n", repeated + "x\n"])], "doc_id long, text string")
    found = {r["doc_id"]: r["removed_lines"] for r in repeated_lines.delete_repeated_lines(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 5}


def test_crowds_of_similar_documents_equal_all_pairs(spark, monkeypatch):
    """Documents of one template, some more alike than the threshold and some less, compared in small tiles."""
    for name, value in (("SMALL_GROUP", 1), ("CROWD_ROWS", 9), ("NEIGHBOURS", 1)):
        monkeypatch.setattr(near_duplicates, name, value)
    r, template, texts = random.Random(6), words(77, 240).split(), []
    for i in range(70):
        text = list(template)
        for k in r.sample(range(20), r.randint(3, 6)):
            text[12 * k] = f"own{i}x{k}"
        texts.append(text)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                component = [min(component[i], component[j]) if c in (component[i], component[j]) else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert 1 < len(set(component)) < 70
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(component))
