"""SimHash groups against comparing every two fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from fareway.llm import simhash
from fareway.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values: dict[int, int], distance: int = 3) -> dict[int, int]:
    found = {}
    for first in sorted(values):
        if first in found:
            continue
        queue = [first]
        while queue:
            at = queue.pop()
            if at not in found:
                found[at] = first
                queue += [x for x in values if x not in found and (values[x] ^ values[at]).bit_count() <= distance]
    return found


def test_groups_equal_comparing_all(spark):
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "delta", "é", "zeta", "eta", "theta"]
    texts = {}
    for i in range(0, 120, 3):
        own = [rng.choice(words) + str(rng.randrange(30)) for _ in range(200)]
        texts[i] = " ".join(own)
        own[rng.randrange(200)] = "changed"
        texts[i + 1] = "\n".join(own)
        texts[i + 2] = texts[i]
    texts |= {500: None, 501: "", 502: " \t ", 503: "one two", 504: "ONE  two", 505: "a " * 40_000}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, bits long")
    prints = {k: plain_fingerprint(v or "") for k, v in texts.items()}
    expected = plain_components(prints)
    rows = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert rows == {k: (f"{prints[k]:016x}", expected[k]) for k in texts}


def test_dense_fingerprints_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(60):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    signed = {int(np.uint64(v).astype(np.int64)): v for v in values}
    expected = plain_components(signed)
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"))
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert {v: found.get(v, v) for v in signed} == expected


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 90)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (5, None), (2, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 90)}


def test_empty_and_repeated_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(4, "same words here"), (4, "same words here"), (None, "same words here")], "doc_id long, text string")
    assert {r["component_id"] for r in simhash.near_duplicates(docs).collect()} == {4}
