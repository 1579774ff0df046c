from touchline.llm.components import connected_components


def test_chains_stars_and_odd_links(spark):
    chain = [(i + 1, i) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    odd = [(None, 3), (7, None), (500, 500), (200, 201), (201, 200), (200, 201)]
    links = spark.createDataFrame(chain + star + odd, "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 201: 200}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
