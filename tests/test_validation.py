import pytest
from pyspark.sql import functions as F

from cinelift.plans import ingest as I
from cinelift.plans import validation as V
from tests.oracle import assert_same, duck

JOBS = [
    (V.catalog_validation, V.CATALOG_VALIDATION_SQL),
    (V.ratings_validation, V.RATINGS_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), duck(root), sql)


def test_catalog_rules_in_order(spark):
    rows = [
        (1, None), (2, "  "), (3, "!! (x)"), (4, "Alpha"), (5, "Alpha (1999) "),
        (6, "Beta (2001)"), (7, " beta (2001)"), (8, "Gamma (2002)"),
    ]
    df = spark.createDataFrame(rows, "movie_id long, title string")
    got = {r.movie_id: r.reason for r in V.catalog_problems(df).collect()}
    assert got == {1: "missing_title", 2: "missing_title", 3: "no_tokens", 4: "no_year",
                   5: "no_year", 6: "duplicate_title", 7: "duplicate_title"}


def test_catalog_csv_round_trip(spark, tmp_path):
    # Made-up catalogue rows with quotes, commas, newlines and white space to keep.
    text = 'genres,movieId,title\nDrama,1,"The ""Red"", Line (2003)"\n,2,"  two\nlines "\n"",3,\n'
    path = tmp_path / "movies.csv"
    path.write_text(text, encoding="utf-8")
    got = {r.movie_id: r for r in I.ingest_catalog(spark, str(path), str(tmp_path / "t")).collect()}
    assert got[1].title == 'The "Red", Line (2003)' and got[1].genres == "Drama"
    assert got[2].title == "  two\nlines " and got[2].genres is None
    assert got[3].title is None and got[3].genres is None


def test_csv_header_checked(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("id,title,genres\n1,a,b\n")
    with pytest.raises(ValueError):
        I.ingest_catalog(spark, str(path), str(tmp_path / "t"))


def test_ratings_csv_keeps_every_line(spark, tmp_path):
    text = "userId,movieId,rating,timestamp\n1,2,4.5,100\n1,2,4.5,100\n3,,,\n4,5,NaN,1700000000000\n"
    path = tmp_path / "ratings.csv"
    path.write_text(text)
    out = I.ingest_ratings(spark, str(path), str(tmp_path / "t"))
    rows = out.select("user_id", "rating", F.unix_seconds("rated_at").alias("s")).collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r.user_id == 1) == 2
    assert [r for r in rows if r.user_id == 3][0].rating is None
    assert [r for r in rows if r.user_id == 4][0].s == 1700000000000
