"""Manifest, secret scan and source audit against plain Python. All texts, keys and tokens are made up for the tests."""

import base64
import hashlib
import itertools
import json
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.llm import merkle_manifest, secret_scan, source_divergence
from ledgerwatch.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, tree string, spans string, digest string"


def rows():
    texts = [None, "", "a b", "The the THE été Été x1y", "\n", "word " * 4000, "日本 🙂 日本", "same text", "same text"]
    found = [(i * 3, texts[i % len(texts)], ["en", None, "", "de", "en"][i % 5], ["a", "b", None, "", "c"][i % 7 % 5], "x", "y", "z") for i in range(60)]
    return [*found, (2001, "one alone", "one", "one", "x", "y", "z"), *[(3000 + i, f"word w{i % 3}", "big", f"s{i % 2}", None, None, None) for i in range(2100)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def parents(nodes):
    return [sha(*run) for run in itertools.batched(nodes, 2)]


def siblings(nodes, place):
    """The digests beside a leaf's path, from the leaf up, and the top."""
    path = []
    while len(nodes) > 1:
        path += nodes[place ^ 1:(place ^ 1) + 1]
        nodes, place = parents(nodes), place // 2
    return path, nodes[0]


def test_proofs_lead_from_every_leaf_to_the_root(spark, docs):
    from pyspark.sql import functions as F

    columns = ["doc_id", "lang", "text"]
    keyed = docs.select("doc_id", "lang", "tree", merkle_manifest.row_digest(*[F.col(c) for c in columns]).alias("digest"))
    manifest = merkle_manifest.build_manifest(keyed, scratch_path(spark, "manifest"))
    proofs = merkle_manifest.prove(manifest).withColumn("folded", merkle_manifest.folded_root("digest"))
    proofs = proofs.withColumn("other", F.sha2(F.lit("other"), 256)).withColumn("broken", merkle_manifest.folded_root("other"))
    found = {r["leaf"]["doc_id"]: r for r in proofs.withColumn("steps", merkle_manifest.path_digest()).collect()}

    trees = defaultdict(list)
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for doc_id, text, lang, *_ in sorted(rows(), key=lambda r: r[0]):
        trees[lang].append((doc_id, sha(written(doc_id), written(lang), written(text))))
    order = sorted(trees, key=lambda lang: (lang is not None, lang or ""))
    tops = [siblings([d for _, d in trees[lang]], 0)[1] for lang in order]
    assert len(found) == len(rows())
    for lang, leaves in trees.items():
        above, root = siblings(tops, order.index(lang))
        for place, (doc_id, digest) in enumerate(leaves):
            path, top = siblings([d for _, d in leaves], place)
            r = found[doc_id]
            assert (r["digest"], r["subroot"], r["root"], r["folded"], r["steps"]) == (digest, top, root, root, sha(*path, *above))
            assert r["broken"] != root

    some = merkle_manifest.prove(manifest, manifest.leaves.filter("leaf.doc_id in (3, 2001, 4099)")).collect()
    assert {r["leaf"]["doc_id"]: r["path"] for r in some} == {i: found[i]["path"] for i in (3, 2001, 4099)}


def test_repeated_rows_and_empty_tables_have_manifests(spark, docs):
    same = spark.createDataFrame([(None, None, sha("x"))] * 5, "doc_id long, lang string, digest string")
    found = merkle_manifest.prove(merkle_manifest.build_manifest(same, scratch_path(spark, "manifest"))).collect()
    assert [(r["root"], len(r["path"])) for r in found] == [(siblings([sha("x")] * 5, 0)[1], 3)] * 5
    empty = merkle_manifest.build_manifest(same.limit(0), scratch_path(spark, "manifest"))
    assert empty.root is None and merkle_manifest.prove(empty).isEmpty()


def element(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def number(value, size=1):
    return element(2, value.to_bytes(size, "big"))


RSA = element(0x30, number(0), *[number(5, 60)] * 8)
WRAPPED = element(0x30, number(0), element(0x30, element(6, b"\x2a\x03"), element(5)), element(4, RSA))
PUBLIC = element(0x30, element(0x30, element(6, b"\x2a\x03"), element(5)), element(3, b"\0" * 60))
field = lambda data: len(data).to_bytes(4, "big") + data
OPENSSH = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big") + field(b"p" * 40) + field(b"s" * 90)


def encoded(value):
    data = value if isinstance(value, bytes) else json.dumps(value).encode()
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def token(method, size):
    return ".".join(map(encoded, [{"alg": method}, {"sub": "nobody"}, b"s" * size]))


def kinds(text):
    return [(secret_scan.KINDS[kind], text[start:end]) for start, kind, end in secret_scan.secret_spans(text)]


@pytest.mark.parametrize("key", [RSA, WRAPPED, OPENSSH], ids=["rsa", "wrapped", "openssh"])
def test_private_keys_are_found_by_their_nested_lengths(key):
    plain = base64.b64encode(key).decode()
    for line_break in ("\n", "\r\n", "\\n"):
        wrapped = line_break.join(map("".join, itertools.batched(plain, 64)))
        assert kinds(f"ключ 🙂{line_break}{wrapped}{line_break}more words") == [("private_key", wrapped)]
    assert ("private_key", key.hex()) in kinds(f"x {key.hex()}ff y")
    assert kinds(base64.b64encode(key[:-1]).decode()) == []
    assert kinds(base64.b64encode(PUBLIC).decode()) == []


def test_signed_tokens_need_a_known_method_and_a_fitting_signature():
    assert kinds(f"see {token('HS256', 32)}, please") == [("signed_token", token("HS256", 32))]
    assert kinds(f"see {token('RS256', 256)}") == [("signed_token", token("RS256", 256))]
    for text in (token("HS256", 31), token("none", 32), token("HS256", 32) + ".x", "e" + "g" * 20 + ".gggg." + "g" * 30):
        assert kinds(text) == []


SECRETS = [
    None, "", 'my TOKEN = "abc.def-1" x', "token: abc", "secret:token:abcdefgh", "api-key=abcdefg apikey=abcdefg", "PASSWD='" + "x" * 30_000,
    "AKIA" + "A" * 15, "xAKIA" + "Z9" * 8 + "z", "é" * 5 + "0123456789abcdef01234567", "0123456789abcdef0123456", "ſecret=abcdefg", "toKen=abcdefg",
]


def test_spans_found_by_looks_equal_the_plain_patterns(spark):
    patterns = [("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", lambda m: len(m[2]) >= 6),
                ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(SECRETS)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(docs).collect()}
    for i, text in enumerate(SECRETS):
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, keeps) in enumerate(patterns) for m in re.finditer(pattern, text or "") if keeps(m)]
        counts = Counter(k for _, k, _ in spans)
        base = ",".join(s for _, _, s in sorted(spans))
        assert tuple(found[i])[1:] == (counts[0], counts[1], counts[2], sha(base), base), text
    assert secret_scan.find_secrets(docs.limit(0)).isEmpty()


def divergences(documents):
    """Every source against the others and its language, term by term."""
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in documents:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    result = set()
    for lang in seen.keys() | {lang for lang, _ in groups}:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        counts = {source: c for (g, source), c in groups.items() if g == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        part = lambda p, q: (p - q) ** 2 // q
        for source, p in shares.items():
            pairs = [(-sum(part(p[t], q[t]) for t in kept), item) for item, q in shares.items() if item != source]
            terms = [(-part(p[t], whole[t]), t) for t in kept if counts[source][t] and p[t] > whole[t]]
            for name, listed in (("pair", pairs), ("term", sorted(terms)[:200])):
                result |= {(lang, source, name, item, -value, rank) for rank, (value, item) in enumerate(sorted(listed), 1)}
    return result


def test_divergences_equal_sums_over_all_terms(spark, docs):
    assert {tuple(r) for r in source_divergence.audit_sources(docs).collect()} == divergences(rows())
    assert source_divergence.audit_sources(docs.limit(0)).isEmpty()


def test_divergences_do_not_depend_on_tiles_and_pieces(spark, docs, monkeypatch):
    for name, value in (("TILE_GROUPS", 2), ("BLOCK_WORDS", 1)):
        monkeypatch.setattr(source_divergence, name, value)
    more = [(i, f"alpha b{i % 90} c{i % 7}é" + " alpha" * (i % 5), "en", f"s{i % 5}", None, None, None) for i in range(600)]
    found = source_divergence.audit_sources(spark.createDataFrame(more, SCHEMA)).collect()
    assert {tuple(r) for r in found} == divergences(more)


def test_bitmaps_compared_in_small_steps_give_the_same_sums(monkeypatch):
    random, size = np.random.default_rng(1), 300
    group = random.integers(0, 6, size)
    part = pd.DataFrame({"lang": "en", "source": [f"s{g}" for g in group], "share": random.integers(1, 10**6, size), "absent": group + 5, "tile": group // 3,
                         "low": 0, "high": 1, "word": random.integers(0, 9, size), "bits": random.integers(-2**63, 2**63 - 1, size)})
    at_once = source_divergence._in_common(part)
    monkeypatch.setattr(source_divergence, "PAIRS_AT_ONCE", 50)
    assert at_once["value"].any() and source_divergence._in_common(part).equals(at_once)
