"""Near-duplicate classes against a comparison of all pairs."""

import numpy as np
import xxhash
from texts import ODD, by_id, documents, prose

from enrichkit.llm.components import connected_components
from enrichkit.llm.simhash import block_masks, near_duplicate_links, simhash_components, spanning_links


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64(b" ".join(words[i : i + size]), seed=42).intdigest() for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(values, link):
    """The smallest index reachable from each one over ``link``."""
    out = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if out[i] != out[j] and link(values[i], values[j]):
                    out[i] = out[j] = min(out[i], out[j])
                    changed = True
    return out


def test_components_match_all_pairs(spark):
    base = prose(1, 400).split(" ")
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 100, 4)]
    texts = [*ODD, *near, *[prose(s, 60) for s in range(2, 12)], near[0], near[0], "WORD", "  word "]
    got = by_id(simhash_components(documents(spark, texts)))
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    want = classes(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 10


def test_blocks_lose_no_pair(spark):
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 40).tolist()
    prints += [p ^ (1 << int(a)) ^ (1 << int(b)) for p in prints[:20] for a, b in [rng.integers(0, 63, 2)]]
    prints = list(dict.fromkeys(prints))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = {(r.a, r.b) for r in near_duplicate_links(frame).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    want = classes(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert classes(prints, lambda a, b: (a, b) in links or (b, a) in links) == want
    assert len(block_masks(2, 8)) == 28


def test_a_block_of_many_gives_a_tree_not_all_pairs():
    values = np.arange(256)
    parents = spanning_links(values, 2)
    assert len(parents) == 256 and sum(v != p for v, p in zip(values, parents, strict=True)) == 255


def test_long_chains_loops_and_no_edges(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 100), (7, 7), (201, 200), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    assert simhash_components(documents(spark, ["x"]).limit(0)).count() == 0
