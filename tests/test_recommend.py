import pytest

from cinelift.operators import audience, skew
from cinelift.plans import recommend as R
from tests.oracle import assert_same, duck

JOBS = [
    (R.movie_likes, R.MOVIE_LIKES_SQL),
    (R.item_like_counts, R.ITEM_LIKE_COUNTS_SQL),
    (R.seed_id_check, R.SEED_ID_CHECK_SQL),
    (R.seed_fans, R.SEED_FANS_SQL),
    (R.co_like_support, R.CO_LIKE_SUPPORT_SQL),
    (R.candidate_audience, R.CANDIDATE_AUDIENCE_SQL),
    (R.lift_scores, R.LIFT_SCORES_SQL),
    (R.seed_recommend, R.SEED_RECOMMEND_SQL),
    (R.recommend_all_items, R.RECOMMEND_ALL_ITEMS_SQL),
    (R.recommend_exclude_seed, R.RECOMMEND_EXCLUDE_SEED_SQL),
    (R.match_percent_job, R.MATCH_PERCENT_SQL),
    (R.orphan_ratings, R.ORPHAN_RATINGS_SQL),
    (R.movie_lookup, R.MOVIE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), duck(root), sql)


# Fixture R: 27 invented ratings that pin the lift formula's edge cases.
FIXTURE_R = (
    [(u, 1, 5.0) for u in range(1, 11)]
    + [(11, 1, 4.0)]
    + [(u, 2, 4.5) for u in (1, 2, 3, 4, 11, 12)]
    + [(1, 3, 5.0), (2, 3, 5.0), (1, 4, 5.0), (13, 4, 5.0), (1, 5, 4.0), (2, 5, 4.0)]
    + [(u, 99, 4.5) for u in (5, 6, 7, 14)]
)
CATALOGUE = [(i, f"Movie {i} (2000)", "Drama") for i in (1, 2, 3, 4, 5, 6, 7)]


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_audience_sends_users_per_block_not_per_seed(spark):
    # 300 users like movie 0, which 200 seeds want: 60,000 pairs of seed and user.
    fans = spark.range(300).selectExpr("id AS user_id", "0L AS movie_id", "0L AS user_mask")
    wanted = spark.range(200).selectExpr("id AS seed_id", "0L AS movie_id", "0L AS mask")
    a, b = audience.in_blocks(wanted, fans, rows_per_block=100)
    assert (a.count(), b.count()) == (200 * 4, 300 * 3)
    got = audience.users_outside_mask(wanted, fans, rows_per_block=100).collect()
    assert {r.seed_id: r.users for r in got} == dict.fromkeys(range(200), 300)


def test_audience_sends_a_seed_once_per_block_of_users(spark):
    # 20 seeds want the same 50 movies; each of 300 users likes one of them.
    fans = spark.range(300).selectExpr("id AS user_id", "id % 50 AS movie_id", "0L AS user_mask")
    wanted = spark.range(1000).selectExpr("id % 20 AS seed_id", "id DIV 20 AS movie_id", "0L AS mask")
    sets, _ = audience.in_blocks(wanted, fans, rows_per_block=100)
    assert sets.count() == 20 * 4
    got = audience.users_outside_mask(wanted, fans, rows_per_block=100).collect()
    assert {r.seed_id: r.users for r in got} == dict.fromkeys(range(20), 300)


def test_audience_without_rows(spark):
    fans = spark.range(0).selectExpr("id AS user_id", "0L AS movie_id", "0L AS user_mask")
    wanted = spark.range(5).selectExpr("id AS seed_id", "0L AS movie_id", "0L AS mask")
    assert audience.users_outside_mask(wanted, fans).count() == 0


def test_lookup_keeps_every_request_once(spark):
    asked = [(i, None if i % 3 == 0 else i % 3) for i in range(300)]
    requests = spark.createDataFrame(asked, "request_id long, seed_id long")
    answers = spark.createDataFrame([(1, 10), (1, 11)], "seed_id long, movie_id long")
    got = skew.lookup(requests, answers, "seed_id", by="request_id", pairs_per_cell=50)
    want = requests.join(answers, "seed_id", "left")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
