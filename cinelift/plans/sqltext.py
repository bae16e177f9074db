"""Shared fragments of the reference SQL (DuckDB dialect) that the jobs' tests run.

The reference SQL states what a job returns, written independently of the Spark code; tests
compare the two over the same tables.
"""

# RE2 class of Unicode white space (the same set as Java's (?U)\s).
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def strip(x: str) -> str:
    """SQL for x without Unicode white space at either end."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


# Likes: ratings strictly above 4, not NaN, on a known movie id, counted per user and movie.
LIKES_CTE = """likes AS (
  SELECT user_id, movie_id, count(*) AS like_rows
  FROM ratings
  WHERE rating > 4 AND NOT isnan(rating) AND movie_id IS NOT NULL
  GROUP BY user_id, movie_id
)"""
