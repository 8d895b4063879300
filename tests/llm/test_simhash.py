import random

import pytest
import xxhash
from rows import documents, odd_texts

from mercato.llm.simhash import near_duplicates, simhash, spanning_links
from test_components import by_search


def plainly(text, words):
    tokens = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(
        dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not tokens:
        return 0
    n = min(words, len(tokens))
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[k: k + n]).encode(), 42) for k in range(len(tokens) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in odd_texts():
        assert simhash(text or "", 3) == plainly(text or "", 3)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(radius):
    rnd = random.Random(radius)
    centres = [rnd.getrandbits(64) for _ in range(20)]
    prints = list({c ^ sum(1 << rnd.randrange(64) for _ in range(rnd.randrange(5))) & (1 << 64) - 1 for c in centres for _ in range(12)})
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= radius]
    links = spanning_links(prints, radius)
    assert all((a ^ b).bit_count() <= radius for a, b in links)
    assert by_search(links) == by_search(near)


def test_groups_agree_with_all_pairs(spark):
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = odd_texts()
    for _ in range(25):
        text = rnd.choices(words, k=rnd.choice([30, 200, 400]))
        for _ in range(rnd.randrange(1, 9)):
            copy = text.copy()
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    rows = near_duplicates(documents(spark, texts), 3, 2).collect()
    prints = [plainly(t or "", 3) for t in texts]
    groups = by_search([(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert len(rows) == len(texts)
    assert len(set(groups.values())) < len(groups)
    for row in rows:
        assert row.fingerprint % (1 << 64) == prints[row.doc_id]
        assert row.component_id == groups.get(row.doc_id, row.doc_id)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, []), 3, 2).count() == 0
