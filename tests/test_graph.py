"""Connected components on hand-made edges."""

from marquee.operators.graph import component_labels, connected_components


def test_long_path_converges_in_few_rounds(spark):
    # The two smallest ids sit at opposite ends of a path of 1,000 nodes.
    order = [0, *range(2, 1000), 1]
    nodes = spark.createDataFrame([(n,) for n in order], "node long")
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels, rounds = component_labels(nodes, edges)
    assert rounds < 20
    assert {tuple(r) for r in labels.select("label").distinct().collect()} == {(0,)}
    assert labels.count() == 1000


def test_components_and_sizes(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("b", "a"), ("b", "c"), ("e", "f"), ("g", "g")], "src string, dst string")
    got = {r.node: (r.component, r.component_size) for r in connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1),
                   "e": ("e", 2), "f": ("e", 2), "g": ("g", 1)}
