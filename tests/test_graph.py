"""Connected components on long paths, hubs and odd edges."""

from ledgerline.functions.graph import connected_components


def components(spark, pairs):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    return {r.node: r.component for r in connected_components(edges).collect()}


def test_long_path_is_one_component(spark, monkeypatch):
    from ledgerline.functions import graph
    rounds = []
    star = graph._small_star
    monkeypatch.setattr(graph, "_small_star", lambda links: rounds.append(1) or star(links))
    order = [(i * 389) % 1000 for i in range(1000)]
    found = components(spark, list(zip(order, order[1:])))
    assert found == {i: 0 for i in range(1000)}
    assert len(rounds) < 20


def test_hub_separate_pairs_loops_and_nulls(spark):
    pairs = [(7, i) for i in range(8, 60)] + [(100, 101), (101, 100), (5, 5), (None, 3), (4, None)]
    found = components(spark, pairs)
    assert found == {**{i: 7 for i in range(7, 60)}, 100: 100, 101: 100}


def test_no_edges(spark):
    assert components(spark, []) == {}


def test_small_tasks_give_the_same_components(spark, monkeypatch):
    from ledgerline.functions import graph
    monkeypatch.setattr(graph, "CHUNK", 7)
    pairs = [(f"n{i}", f"n{i * 7 % 300}") for i in range(300)]
    edges = spark.createDataFrame(pairs, "src string, dst string").repartition(9)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    label = {n: n for pair in pairs for n in pair}
    for _ in label:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    # A loop is no link, so its node appears only if another node is linked to it.
    assert found == {n: c for n, c in label.items() if any(n in p and p[0] != p[1] for p in pairs)}
