import random

from mercato.llm.shared import connected_components, piped, running_totals, staged, with_global_offsets


def by_search(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        todo = [node]
        while todo:
            if (x := todo.pop()) not in found:
                found[x] = node
                todo += near[x]
    return found


def test_components_agree_with_a_search(spark):
    rnd = random.Random(3)
    chain = [(k, k + 1) for k in range(1000, 1060)]
    rnd.shuffle(chain)
    links = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(90)] + chain + [(-5, 4), (None, 3), (9, 9), (4, -5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == by_search(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_offsets_count_all_earlier_rows(spark):
    rows = spark.range(100, numPartitions=7).selectExpr("id", "id % 5 as size")
    numbered = piped(rows, "id long, size long, part int, before long", running_totals("size"))
    got = with_global_offsets(staged(numbered, "offsets"), "size").orderBy("id").collect()
    total = 0
    for row in got:
        assert row.start == total
        total += row.size
