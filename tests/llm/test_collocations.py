import random
import re
from collections import Counter, defaultdict

import pytest
from rows import documents, odd_texts

from mercato.llm import collocations as module
from mercato.llm.collocations import collocations


def plainly(texts, langs, least, top):
    """The phrases by definition, from counts of every run of words."""
    counts, total, rows = defaultdict(Counter), Counter(), []
    for text, lang in zip(texts, langs):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k: k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in found.items():
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    inside[p[k: k + n]] = max(inside[p[k: k + n]], a)
        best = []
        for p, a in found.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return rows


@pytest.mark.parametrize("marks,block", [(1 << 27, 1 << 22), (64, 2000)])
def test_phrases_agree_with_the_definition(spark, monkeypatch, marks, block):
    """Also when nearly every phrase shares a mark, and when texts are read in small blocks."""
    monkeypatch.setattr(module, "MARKS", marks)
    monkeypatch.setattr(module, "BLOCK", block)
    rnd = random.Random(3)
    words = ["the", "Of", "a", "new", "york", "été", "x-ray", "\U0001F600", "\x1c", "i"]
    texts = ["".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(60)) for _ in range(60)]
    texts += ["one fixed line of words"] * 12 + odd_texts()
    langs = [rnd.choice(["en", "en", "fr", None]) for _ in texts]
    found = collocations(documents(spark, texts, langs), least=9, top=60).collect()
    assert sorted(map(tuple, found)) == sorted(plainly(texts, langs, 9, 60))
    assert len({r.lang for r in found}) == 3


def test_tables_without_phrases(spark):
    assert collocations(documents(spark, [])).count() == 0
    assert collocations(documents(spark, [None, "", "a b", "!"])).count() == 0
