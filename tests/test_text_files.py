"""Plain-text readers: id maps, labelled CSVs, vector CSVs and paired matrix files."""

import numpy as np

from tomelab.sources import text_files as TF


def test_id_map_round_trip_in_either_column_order(spark, tmp_path):
    # Made-up id dictionary rows.
    df = spark.createDataFrame([("u1", 0), ("u2", 7), ("u3", 3)], "user_id string, user_id_csv long")
    path = str(tmp_path / "map")
    TF.write_id_map(df, path, ["user_id_csv", "user_id"])
    got = sorted(tuple(r) for r in TF.read_id_map(spark, path, "user_id", "user_id_csv").collect())
    assert got == [("u1", 0), ("u2", 7), ("u3", 3)]


def test_labeled_csv_takes_x_columns_in_header_order(spark, tmp_path):
    p = tmp_path / "ds.csv"
    p.write_text("x_2,id,x_1,y\n1.5,a,2.5,1\n-3,b,bad,0\n")
    got = sorted((list(r.features), r.label) for r in TF.read_labeled_csv(spark, str(p)).collect())
    assert got == [([-3.0, None], 0.0), ([1.5, 2.5], 1.0)]


def test_vector_csv_with_records_spanning_lines(spark, tmp_path):
    p = tmp_path / "wide.csv"
    p.write_text('x,y\n"[ 0.5  1e-3\n -2.  ]",1.25\n"[4 5 6]",-1\n')
    got = sorted((list(r.features), r.label) for r in TF.read_vector_csv(spark, str(p)).collect())
    assert got == [([0.5, 0.001, -2.0], 1.25), ([4.0, 5.0, 6.0], -1.0)]


def test_matrix_files_pair_by_line(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 255, size=(40, 6))
    y = rng.integers(0, 10, size=40)
    (tmp_path / "x.csv").write_text("\n".join(",".join(map(str, row)) for row in x) + "\n")
    (tmp_path / "y.csv").write_text("\n".join(map(str, y)) + "\n")
    got = TF.read_matrix_csv(spark, str(tmp_path / "x.csv"), str(tmp_path / "y.csv")).orderBy("line").collect()
    assert [r.line for r in got] == list(range(40))
    assert np.array_equal(np.array([r.features for r in got]), x) and np.array_equal([r.label for r in got], y)
