"""The index of similar vectors against comparing all pairs, and the jobs built on it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tomelab.operators import similar
from tomelab.plans import models, personalize


def true_nearest(rows, k):
    scores = np.round(similar.unit_rows(rows) @ similar.unit_rows(rows).T, 12)
    np.fill_diagonal(scores, -np.inf)
    ids = np.array([str(i) for i in range(len(rows))])
    return {str(i): ids[np.lexsort((ids, -scores[i]))[:k]].tolist() for i in range(len(rows))}


@pytest.mark.parametrize("groups", [40, 0])
def test_nearly_all_true_neighbours_are_found(spark, tmp_path, monkeypatch, groups):
    monkeypatch.setattr(similar, "CELL_ROWS", 50)
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(1500, 16))
    if groups:
        rows = rng.normal(size=(groups, 16))[rng.integers(0, groups, 1500)] + 0.05 * rows
    table = spark.createDataFrame([(str(i), r.tolist()) for i, r in enumerate(rows)], "id string, vec array<float>")
    got = {}
    for r in similar.nearest_by_cosine(table, 5, str(tmp_path)).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append(r.neighbour_id)
    want = true_nearest(rows.astype(np.float32), 5)
    assert set(got) == set(want) and all(len(set(v) - {i}) == 5 for i, v in got.items())
    assert np.mean([len(set(got[i]) & set(want[i])) / 5 for i in want]) >= 0.95
    centres = similar.fit_centres(similar.unit_rows(rows), 30)
    visits = similar.cells_to_visit(table, table.limit(200).toPandas(), centres, 5, 0.98)
    assert (visits <= 10) if groups else (visits > 10)  # groups that lie apart leave most cells out


def test_ties_zero_vectors_and_small_tables(spark, tmp_path):
    rows = [("b", [1.0, 0.0]), ("a", [2.0, 0.0]), ("c", [0.0, 0.0]), ("10", [1.0, 0.0])]
    table = spark.createDataFrame(rows, "id string, vec array<float>")
    got = [tuple(r)[0:4] for r in similar.nearest_by_cosine(table, 2, str(tmp_path / "a")).orderBy("id", "rank").collect()]
    assert got == [("10", 1, "a", 1.0), ("10", 2, "b", 1.0), ("a", 1, "10", 1.0), ("a", 2, "b", 1.0), ("b", 1, "10", 1.0), ("b", 2, "a", 1.0), ("c", 1, "10", 0.0), ("c", 2, "a", 0.0)]
    assert similar.nearest_by_cosine(table.limit(0), 2, str(tmp_path / "b")).count() == 0


def test_every_rated_book_has_neighbours(spark, sf01):
    got = personalize.nearest_books_job(spark, sf01)
    vectors = {r.id: np.array(r.vec) for r in spark.read.parquet(models.collaborative_model(spark, sf01) + "/book_vectors").collect()}
    codes = {str(r.book_id): r.book_id_csv for r in spark.read.parquet(f"{sf01}/book_map.parquet").collect()}
    rows = got.collect()
    counts = {r["book_id"]: r["count"] for r in got.groupBy("book_id").count().collect()}
    assert rows and set(counts.values()) == {min(10, len(counts) - 1)} and all(r.title for r in rows)
    for r in rows[:200]:
        a, b = vectors[codes[r.book_id]], vectors[codes[r.neighbour_id]]
        assert r.book_id != r.neighbour_id and abs(a @ b / np.linalg.norm(a) / np.linalg.norm(b) - r.similarity) < 1e-5


def test_reader_report_sections(spark, sf01):
    report = personalize.reader_report_job(spark, sf01)
    seen = personalize.recommend.seen_items(personalize.prep.temporal_split_table(spark, sf01))
    lists = report.filter(F.col("section").isin("collaborative", "hybrid"))
    assert report.count() == report.select("user_id", "section", "position").distinct().count() > 0
    assert lists.join(seen, ["user_id", "book_id"]).count() == 0 and lists.filter("shared is null").count() == 0
    sizes = lists.groupBy("user_id").pivot("section").count().collect()
    assert all(r.collaborative == r.hybrid for r in sizes)
    taste = personalize.prep.taste_history_job(spark, sf01).join(personalize.cohort_codes(spark, sf01), "user_id")
    assert report.filter("section in ('liked', 'disliked')").count() == taste.count()
    prompts = personalize.recommend.reader_prompts(report).collect()
    assert all("List A:" in r.prompt and "of 5" in r.prompt for r in prompts)
