import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from hirelens.llm import simhash
from hirelens.llm.golay import nearby, remainders
from hirelens.llm.simhash import _compare, fingerprints, fuzzy_keys, simhash_groups


def plain_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, ids):
    """The smallest id within reach of each row by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    known = defaultdict(list)
    for g, i in zip(group, ids, strict=True):
        known[g] += [] if i is None else [i]
    return [min(known[g], default=None) for g in group]


def made_up_texts(rng):
    texts = [None, "", " \t\n", "Two Words", "two  words", "a b c", "a b c d", "\x0bZ É 漢字 漢字\n\nz ", "x " * 2000]
    for _ in range(15):
        words = [f"W{rng.randrange(400)}" for _ in range(rng.randrange(5, 600))]
        for _ in range(rng.randrange(1, 8)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    return texts + texts[-2:]


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    own = nearby(words)[:, 0]
    codeword = own << 11 | remainders(own << 11)
    assert (remainders(codeword) == 0).all() and (np.bitwise_count(codeword ^ words) <= 3).all()


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 63, 20000).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)
    for x, y in zip(fuzzy_keys(a), fuzzy_keys(b), strict=True):
        assert set(x[x >= 0].tolist()) & set(y[y >= 0].tolist())


def test_fingerprints_match_a_plain_count(monkeypatch):
    texts = made_up_texts(random.Random(5))
    expected = [plain_fingerprint(t) for t in texts]
    assert fingerprints(pa.array(texts), 4).tolist() == expected
    monkeypatch.setattr(simhash, "BLOCK", 100)  # long texts are added up in several steps
    assert fingerprints(pa.array(texts), 4).tolist() == expected


def test_large_groups_are_joined_without_all_pairs():
    rng = random.Random(8)
    prints = {0}
    while len(prints) < 400:
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63))
    prints |= {rng.getrandbits(63) for _ in range(100)}
    table = pa.table({"key": [7] * len(prints), "fingerprint": sorted(prints)})
    links = list(zip(*_compare(table).to_pydict().values(), strict=True))
    assert len(links) < len(prints) and all((a ^ b).bit_count() <= 4 for a, b in links)
    root = {p: p for p in prints}
    for a, b in links:
        root = {k: root[a] if v == root[b] else v for k, v in root.items()}
    names = sorted(prints)
    expected = smallest_reachable(names, names)
    assert len(set(root.values())) == len(set(expected))


def test_groups_match_comparing_all_pairs(spark):
    texts = made_up_texts(random.Random(2))
    ids = [None if i % 9 == 4 else i for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").selectExpr(
        "*", "'x' as id", "1 as fingerprint")
    prints = [plain_fingerprint(t) for t in texts]
    expected = zip(ids, prints, smallest_reachable(prints, ids), strict=True)
    got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
