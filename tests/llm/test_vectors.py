import numpy as np

from creditloop.llm.near_vectors import VectorIndexSettings, asked_cells, vector_links


def test_links_equal_all_cosines(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(600, 16))
    for i in range(200, 400):
        points[i] = points[i % 23] + draw.normal(size=16) * 0.12
    points[400:420] = points[5] * 2
    vectors = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = vectors + [(1000 + i, v) for i, v in enumerate(odd)]
    found = vector_links(
        spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cell int"),
        settings=VectorIndexSettings(cell_rows=16, block=64),
    )
    found = {r["vec_id"]: r for r in found.collect()}
    assert len(found) == len(rows)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    got = np.array([found[i]["n_links"] for i in range(len(points))])
    assert (got <= links.sum(1)).all()
    assert got.sum() >= 0.99 * links.sum()
    for i in range(len(odd)):
        assert (found[1000 + i]["n_links"], found[1000 + i]["component_id"], found[1000 + i]["kept"]) == (0, 1000 + i, True)
    assert {found[i]["component_id"] for i in range(400, 420)} == {found[5]["component_id"]}


def test_empty_table(spark):
    assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_correlated_vectors_and_several_lengths(spark):
    draw = np.random.default_rng(8)
    # Points of few directions: neighbours lie further apart in each of them.
    points = draw.normal(size=(3000, 5)) @ draw.normal(size=(5, 48))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, [1.0, 2.0]), (5001, [2.0, 4.0]), (5002, [2.0, -1.0]), (5003, [3.0])]
    got = vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), settings=VectorIndexSettings(cell_rows=32))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert sum(found[i][0] for i in range(len(points))) >= 0.995 * links.sum()
    assert [found[i] for i in range(5000, 5004)] == [(1, 5000), (1, 5000), (0, 5002), (0, 5003)]


def test_of_two_cells_one_asks_the_other():
    cells = np.arange(9)
    asked = {own: set(asked_cells(own, cells).tolist()) for own in cells.tolist()}
    assert all(own in asked[own] for own in asked)
    assert all((b in asked[a]) != (a in asked[b]) for a in asked for b in asked if a != b)
    assert {len(found) for found in asked.values()} == {5}


def test_links_count_for_both_vectors_across_parts_of_cells(spark):
    draw = np.random.default_rng(5)
    points = np.repeat(draw.normal(size=(60, 24)), 20, axis=0) + draw.normal(size=(1200, 24)) * 0.2
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    for settings in (VectorIndexSettings(), VectorIndexSettings(cell_rows=200, block=32, part_bytes=1)):
        got = {r["vec_id"]: r["n_links"] for r in vector_links(rows, settings=settings).collect()}
        assert [got[i] for i in range(len(points))] == links.tolist()
