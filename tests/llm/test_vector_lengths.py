from sparklab.llm.vectors import near_vectors


def test_vectors_of_each_length_are_linked(spark):
    rows = [(1, [1.0, 0.0, 0.0], 0), (2, [1.0, 0.1, 0.0], 0), (3, [0.0, 1.0, 0.0], 0), (4, [1.0, 0.0], 0), (5, [2.0, 0.0], 0), (6, [1.0], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6)}
