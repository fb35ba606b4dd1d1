"""Conversation prefixes, dataset manifests and packing against brute-force versions.

All texts, turns and ids here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercadia.llm import manifest, packing, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, key string, path string, part int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def trie(conversations):
    """All prefixes of ``id -> turns`` by plain enumeration."""
    members, kids, ends = defaultdict(set), defaultdict(set), defaultdict(list)
    for name, turns in sorted(conversations.items()):
        ends[turns].append(name)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(name)
            if depth:
                kids[turns[: depth - 1]].add(turns[:depth])
    saved = {node: (len(found) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0 for node, found in members.items()}

    def below(node):
        yield node
        for child in kids[node]:
            yield from below(child)

    return sorted(
        (
            min(found), len(node), min(members[node[:-1]]) if node else -1, len(found), len(kids[node]),
            sum(not kids[n] for n in below(node)), sum(saved[n] for n in below(node)), sha(",".join(map(str, ends[node]))),
        )
        for node, found in list(members.items())
    )


def prefixes_of(spark, conversations):
    rows = [(c, None if i == 0 else i, r or None, t or None, "k", "p", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.conversation_prefixes(spark.createDataFrame(rows, TURNS), ids)
    return sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())


@pytest.mark.parametrize("seed", range(3))
def test_prefixes_equal_enumeration(spark, seed):
    choose = random.Random(seed)
    said = [("user", "a b"), ("", ""), ("assistant", "c"), ("user", "a  b c d")]
    found = {choose.randrange(-50, 5000): tuple(choose.choices(said, [9, 1, 3, 1], k=choose.randint(0, 6))) for _ in range(200)}
    # Two large groups of copies, one of which begins the other.
    found |= {9000 + i: (said[0],) * (3 + i % 2) for i in range(150)}
    assert prefixes_of(spark, found) == trie(found)


def test_few_or_no_conversations(spark):
    for found in ({}, {5: ()}, {5: (), 4: ()}, {5: (), 7: (("user", "x y"),)}, {1: (("u", "x"),) * 300}):
        assert prefixes_of(spark, found) == trie(found)
    rows = spark.createDataFrame([(None, 1, "user", "lost", "", "", 1), (3, 1, "user", "kept", "", "", 1)], TURNS)
    assert {r["conv_id"] for r in prefix_trie.conversation_prefixes(rows).collect()} == {3}


RECORDS = "doc_id long, lang string, text string, tree string, node string, row string, size int"


def merkle(documents):
    """``(doc_id, text) -> subroot, root, siblings`` by building every level in full."""

    def proofs(leaves):
        nodes, at, beside = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
        while len(nodes) > 1:
            for found, place in zip(beside, at, strict=True):
                run = place // 2 * 2
                found += [n for i, n in enumerate(nodes[run : run + 2], run) if i != place]
            nodes, at = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)], [a // 2 for a in at]
        return nodes[0], beside

    def leaf(*values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = defaultdict(list)
    for name, lang, text, *_ in documents:
        groups[lang].append(((name is not None, name or 0), leaf(name, lang, text), name, text))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: proofs([found[1] for found in sorted(groups[lang], key=lambda g: g[:2])]) for lang in order}
    root, above = proofs([trees[lang][0] for lang in order])
    found = []
    for lang, upper in zip(order, above, strict=True):
        subroot, beside = trees[lang]
        for (_, own, name, text), siblings in zip(sorted(groups[lang], key=lambda g: g[:2]), beside, strict=True):
            found.append((str(name), str(text), own, subroot, root, sha("".join(siblings + upper))))
    return sorted(found)


def proven(spark, documents):
    rows = spark.createDataFrame(documents, RECORDS).withColumn("leaf", manifest.record_digest("doc_id", "lang", "text"))
    return manifest.prove_records(rows, "lang", "doc_id", keep=("text",))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 300, "de": 17, None: 2, "": 1, "é": 16, "z": 33}, {"en": 2, "fr": 257}])
def test_proofs_equal_a_tree_built_in_full(spark, sizes):
    documents = [(i * 7 % 311, lang, f"text {i} ü", "", "", "", 1) for lang, n in sizes.items() for i in range(n)]
    documents += [(None, "en", None, "", "", "", 1), (3, "en", "twice", "", "", "", 1), (3, "en", "twice", "", "", "", 1)]
    found = proven(spark, documents).select(
        F.col("doc_id").cast("string"), F.col("text"), "leaf", "subroot", "root", manifest.siblings_digest("proof"), manifest.folded("leaf", "proof")
    )
    rows = found.collect()
    assert sorted(tuple(str(v) for v in r[:6]) for r in rows) == merkle(documents)
    assert all(r[6] == r[4] for r in rows)


def test_a_changed_record_fails_and_an_empty_table_has_no_proofs(spark):
    documents = [(i, "en", str(i), "", "", "", 1) for i in range(40)]
    other = manifest.folded(manifest.record_digest(F.col("doc_id") + 1, F.lit("en"), "text"), "proof")
    assert proven(spark, documents).where(other == F.col("root")).isEmpty()
    assert proven(spark, []).isEmpty()


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_the_tokenizers(data_root):
    plain, fast = Tokenizer.from_str(vocabulary()), packing.token_encoder(vocabulary())
    plain.encode_special_tokens = True
    choose = random.Random(5)
    letters = "ab '\n\t \x85\xa0　\x1c​1½é.,'s'll_<|endoftext|>ß中\U0001f600\r᠎"
    texts = ["".join(choose.choices(letters, k=choose.randint(0, 30))) for _ in range(3000)] + [" " * 10**6]
    for text in texts:
        assert np.frombuffer(fast(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_vocabularies_of_another_kind_are_read_by_their_own_rules():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        given = file.read()
    ids = Tokenizer.from_str(given).encode("Some Words, here", add_special_tokens=False).ids
    assert np.frombuffer(packing.token_encoder(given)("Some Words, here"), "<u4").tolist() == ids


def test_closest_lengths_equal_all_combinations():
    choose = random.Random(3)
    for _ in range(300):
        stock = {choose.randint(1, 40): choose.randint(1, 4) for _ in range(choose.randint(0, 5))}
        room = choose.randint(0, 90)
        sums = {0}
        for length, count in stock.items():
            sums = {s + length * n for s in sums for n in range(count + 1) if s + length * n <= room}
        chosen = packing.closest_lengths(stock, room)
        assert all(n <= stock[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(sums)


def check_packing(rows, texts, window):
    """Every id once and in place, sequences without gaps; the padding up to the window."""
    encode = packing.token_encoder(vocabulary())
    expected = Counter(encode(t or "") + (1).to_bytes(4, "little") for t in texts)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append((r["start"], r["length"], bytes(r["ids"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    found = Counter()
    for pieces in documents.values():
        pieces.sort()
        assert [p[0] for p in pieces] == list(np.cumsum([0] + [p[1] for p in pieces[:-1]]))
        ids = b"".join(p[2] for p in pieces)
        assert len(ids) == 4 * pieces[0][3] == 4 * sum(p[1] for p in pieces)
        found[ids] += 1
    assert found == expected
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == list(np.cumsum([0] + [p[1] for p in pieces[:-1]]))
        length = sum(p[1] for p in pieces)
        assert length <= window
        padding += 0 if length & (length - 1) == 0 else window - length
    return padding


@pytest.mark.parametrize("window", [64, 2048])
def test_every_id_is_packed_once(spark, window):
    choose = random.Random(window)
    texts = [None, "", "x"] + ["word " * choose.choice([3, 40, 41, 300, 301, choose.randint(0, 900)]) for _ in range(400)]
    texts += ["the same length"] * 300 + ["long " * 30000]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, ids int, offset int").repartition(3)
    found = packing.pack_documents(rows, window=window).collect()
    tokens = sum(r["length"] for r in found)
    assert check_packing(found, texts, window) <= 0.01 * tokens
    assert packing.pack_documents(rows.limit(0)).isEmpty()


def test_lengths_that_never_fit_are_cut(spark):
    rows = spark.createDataFrame([(i, "word " * 1300) for i in range(50)], "doc_id long, text string").coalesce(1)
    found = packing.pack_documents(rows).collect()
    assert check_packing(found, ["word " * 1300] * 50, 2048) <= packing.SLACK * 50
