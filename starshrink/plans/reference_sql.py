"""Reference SQL (DuckDB dialect) that states what the jobs return.

These queries run over the stored tables registered as views under their
table names (ratings, movie_lines, rating_lines, saved_splits). They compute
the same results the Spark jobs compute, but in the most direct form: one
window over a whole stratum, one join per lookup, no attention to skew or
scale. The tests compare each Spark job with its query here.
"""

from __future__ import annotations

# Rows of the rating log that pass every check.
CLEAN_RATINGS = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)
  AND rated_at IS NOT NULL AND rated_at > 0 AND rated_at < 4102444800
"""

# Invalid rows with the first failing check.
RATING_QUARANTINE = """
SELECT user_id, movie_id, rating, rated_at, CASE
  WHEN movie_id IS NULL THEN 'missing_movie'
  WHEN rating IS NULL THEN 'missing_rating'
  WHEN isnan(rating) OR rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2) THEN 'bad_rating'
  WHEN rated_at IS NULL THEN 'missing_time'
  WHEN rated_at <= 0 OR rated_at >= 4102444800 THEN 'bad_time' END AS reason
FROM ratings
WHERE movie_id IS NULL OR rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5
   OR rating * 2 <> floor(rating * 2) OR rated_at IS NULL OR rated_at <= 0 OR rated_at >= 4102444800
"""

# Catalogue lines split at their first two '::', with a strictly parsed id.
CATALOGUE_LINES = r"""
SELECT movie_id, title, genres FROM (
  SELECT CASE WHEN regexp_matches(f0, '^[+-]?[0-9]+$') THEN try_cast(f0 AS BIGINT) END AS movie_id,
         CASE WHEN p1 = 0 THEN '' WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END AS title,
         CASE WHEN p1 = 0 OR p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS genres
  FROM (
    SELECT regexp_replace(CASE WHEN p1 = 0 THEN l ELSE substr(l, 1, p1 - 1) END, '^\s+|\s+$', '', 'g') AS f0,
           p1, rest, instr(rest, '::') AS p2
    FROM (
      SELECT l, instr(l, '::') AS p1,
             CASE WHEN instr(l, '::') = 0 THEN '' ELSE substr(l, instr(l, '::') + 2) END AS rest
      FROM (SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
            FROM movie_lines)
    )
  )
)
"""

# One catalogue row per id: the smallest (title, genres) pair.
CATALOGUE = f"""
SELECT movie_id, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) AS rn
  FROM ({CATALOGUE_LINES}) WHERE movie_id IS NOT NULL
) WHERE rn = 1
"""

CATALOGUE_CONFLICTS = f"""
SELECT movie_id, count(DISTINCT (title, genres)) AS n_versions, count(*) AS n_lines
FROM ({CATALOGUE_LINES}) WHERE movie_id IS NOT NULL
GROUP BY movie_id HAVING count(DISTINCT (title, genres)) >= 2
"""

# Clean ratings with title, genres and the rating time rounded to the nearest 1 January.
ANALYSIS = f"""
SELECT user_id, movie_id, rating, rated_at, title, genres,
       make_timestamp(CAST(CASE WHEN 2 * rated_at >= lo + hi THEN hi ELSE lo END AS BIGINT) * 1000000)
         AS rating_year
FROM (
  SELECT r.*, c.title, c.genres,
         epoch(make_date(year(make_timestamp(r.rated_at * 1000000)), 1, 1)) AS lo,
         epoch(make_date(year(make_timestamp(r.rated_at * 1000000)) + 1, 1, 1)) AS hi
  FROM ({CLEAN_RATINGS}) r LEFT JOIN ({CATALOGUE}) c USING (movie_id)
)
"""

QUARTILE_BREAKS = f"""
SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS break_value
FROM ({ANALYSIS})
"""


def holdout(source: str, salt: str, held_part: str, rest_part: str) -> str:
    """Rows of ``source`` with part: the stratified hash sample after the key repair."""
    return f"""
WITH src AS ({source}),
br AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS b FROM src),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY stratum ORDER BY h) AS rk,
         count(*) OVER (PARTITION BY stratum) AS n
  FROM (
    SELECT src.*,
           len(list_filter(list_slice(br.b, 2, len(br.b) - 1), lambda x: x < src.rating)) AS stratum,
           md5(concat_ws('|', '{salt}', user_id, movie_id, CAST(rating * 2 AS BIGINT), rated_at)) AS h
    FROM src, br
  ) s
),
flagged AS (SELECT *, rk <= (n + 9) // 10 AS sampled FROM ranked),
ku AS (SELECT DISTINCT user_id FROM flagged WHERE NOT sampled),
km AS (SELECT DISTINCT movie_id FROM flagged WHERE NOT sampled)
SELECT user_id, movie_id, rating, rated_at, title, genres, rating_year, stratum, sampled,
       CASE WHEN sampled AND user_id IN (SELECT user_id FROM ku) AND movie_id IN (SELECT movie_id FROM km)
            THEN '{held_part}' ELSE '{rest_part}' END AS part,
       CASE WHEN sampled AND user_id NOT IN (SELECT user_id FROM ku)
                 AND movie_id NOT IN (SELECT movie_id FROM km) THEN 'both'
            WHEN sampled AND user_id NOT IN (SELECT user_id FROM ku) THEN 'user'
            WHEN sampled AND movie_id NOT IN (SELECT movie_id FROM km) THEN 'movie' END AS cause
FROM flagged
"""


SPLIT_DEV_VALIDATION = f"""
SELECT user_id, movie_id, rating, rated_at, title, genres, rating_year, part
FROM ({holdout(ANALYSIS, '1', 'validation', 'dev')})
"""

_FIRST_LEVEL = holdout(ANALYSIS, "1", "validation", "dev")
_SECOND_LEVEL = holdout(
    f"SELECT user_id, movie_id, rating, rated_at, title, genres, rating_year FROM ({_FIRST_LEVEL}) WHERE part = 'dev'",
    "2", "test", "train")

NESTED_SPLIT = f"""
SELECT user_id, movie_id, rating, rated_at, title, genres, rating_year, part
FROM ({_FIRST_LEVEL}) WHERE part = 'validation'
UNION ALL
SELECT user_id, movie_id, rating, rated_at, title, genres, rating_year, part FROM ({_SECOND_LEVEL})
"""

SPLIT_STRATUM_COUNTS = f"""
SELECT 'validation' AS level, CAST(stratum AS INTEGER) AS stratum, count(*) AS n,
       count(*) FILTER (WHERE sampled) AS sampled, count(*) FILTER (WHERE part = 'validation') AS held_out,
       count(*) FILTER (WHERE sampled AND part <> 'validation') AS returned
FROM ({_FIRST_LEVEL}) GROUP BY stratum
UNION ALL
SELECT 'test', CAST(stratum AS INTEGER), count(*), count(*) FILTER (WHERE sampled),
       count(*) FILTER (WHERE part = 'test'), count(*) FILTER (WHERE sampled AND part <> 'test')
FROM ({_SECOND_LEVEL}) GROUP BY stratum
"""

REPAIR_RETURNED_ROWS = f"""
SELECT user_id, movie_id, rating, rated_at, title, genres, rating_year, 'validation' AS level, cause
FROM ({_FIRST_LEVEL}) WHERE sampled AND part <> 'validation'
UNION ALL
SELECT user_id, movie_id, rating, rated_at, title, genres, rating_year, 'test', cause
FROM ({_SECOND_LEVEL}) WHERE sampled AND part <> 'test'
"""


# --- saved partition files ---------------------------------------------------------

SAVED_TYPED = r"""
SELECT file_name,
  CASE WHEN regexp_matches(user_id, '^[+-]?[0-9]+$') THEN try_cast(user_id AS BIGINT) END AS user_id,
  CASE WHEN regexp_matches(movie_id, '^[+-]?[0-9]+$') THEN try_cast(movie_id AS BIGINT) END AS movie_id,
  CASE WHEN regexp_matches(rating, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
       THEN try_cast(rating AS DOUBLE) END AS rating,
  CASE WHEN regexp_matches(rated_at, '^[+-]?[0-9]+$') THEN try_cast(rated_at AS BIGINT) END AS rated_at,
  CASE WHEN title = 'NA' THEN NULL ELSE title END AS title,
  CASE WHEN genres = 'NA' THEN NULL ELSE genres END AS genres,
  CASE WHEN regexp_matches(rating_year, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
       THEN try_strptime(rating_year, '%Y-%m-%dT%H:%M:%SZ') END AS rating_year
FROM saved_splits
"""


def saved_part(file_name: str) -> str:
    """Usable rows of one saved file."""
    return f"""
SELECT user_id, movie_id, rating, rated_at, title, genres, rating_year FROM ({SAVED_TYPED})
WHERE file_name = '{file_name}' AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
"""


TRAIN, TEST, DEV, VALID = (saved_part(n) for n in ("train", "test", "dev", "validation"))

SAVED_SPLIT_SUMMARY = f"""
SELECT file_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
       count(*) FILTER (WHERE title IS NULL) AS n_uncatalogued
FROM ({SAVED_TYPED}) GROUP BY file_name
"""

SAVED_SPLIT_CONSISTENCY = f"""
SELECT user_id, movie_id, rating, rated_at, title, genres, rating_year,
       count(*) FILTER (WHERE file_name = 'dev') AS n_dev,
       count(*) FILTER (WHERE file_name <> 'dev') AS n_train_test
FROM ({SAVED_TYPED}) WHERE file_name IN ('dev', 'train', 'test')
GROUP BY ALL HAVING count(*) FILTER (WHERE file_name = 'dev') <> count(*) FILTER (WHERE file_name <> 'dev')
"""


def _missing(held: str, train: str, label: str) -> str:
    return f"""
SELECT '{label}' AS held_out, h.user_id, h.movie_id, h.rating, h.rated_at,
       CASE WHEN u.user_id IS NULL AND m.movie_id IS NULL THEN 'both'
            WHEN u.user_id IS NULL THEN 'user' ELSE 'movie' END AS missing
FROM ({held}) h
LEFT JOIN (SELECT DISTINCT user_id FROM ({train})) u USING (user_id)
LEFT JOIN (SELECT DISTINCT movie_id FROM ({train})) m USING (movie_id)
WHERE u.user_id IS NULL OR m.movie_id IS NULL
"""


SPLIT_COVERAGE_CHECK = _missing(TEST, TRAIN, "test") + " UNION ALL " + _missing(VALID, DEV, "validation")

YEAR_COVERAGE_CHECK = f"""
SELECT t.rating_year, count(*) AS n_test FROM ({TEST}) t
WHERE NOT EXISTS (SELECT 1 FROM ({TRAIN}) r WHERE r.rating_year IS NOT DISTINCT FROM t.rating_year)
GROUP BY t.rating_year
"""

# --- effects and models ---------------------------------------------------------------

GLOBAL_MEAN = f"SELECT avg(rating) AS mu, count(*) AS n FROM ({TRAIN})"

MOVIE_RESIDUAL_STATS = f"""
SELECT movie_id, sum(rating - (SELECT avg(rating) FROM ({TRAIN}))) AS s, count(*) AS n FROM ({TRAIN}) GROUP BY movie_id
"""


def _chain(fit: str, mu: str, lam: float, extra: str | None = None, extra_name: str = "b_x",
           min_support: int = 0) -> str:
    """CTEs of the sequential fit: mu, bi, bu and optionally bx keyed by ``extra``."""
    out = f"""
fit AS ({fit}),
mu AS (SELECT {mu} AS mu),
bi AS (SELECT movie_id, sum(rating - mu) / (count(*) + {lam}) AS b_i, count(*) AS n FROM fit, mu GROUP BY movie_id),
bu AS (SELECT user_id, sum(rating - mu - b_i) / (count(*) + {lam}) AS b_u, count(*) AS n
       FROM fit JOIN bi USING (movie_id), mu GROUP BY user_id)"""
    if extra:
        out += f""",
bx AS (SELECT {extra} AS k, sum(rating - mu - b_i - b_u) / (count(*) + {lam}) AS {extra_name}, count(*) AS n
       FROM fit JOIN bi USING (movie_id) JOIN bu USING (user_id), mu GROUP BY {extra}
       HAVING count(*) >= {max(min_support, 1)})"""
    return out


_MU_TRAIN = f"(SELECT avg(rating) FROM ({TRAIN}))"


def effects_sql(table: str, lam: float = 0.0, extra: str | None = None, extra_name: str = "b_x",
                min_support: int = 0) -> str:
    body = _chain(TRAIN, _MU_TRAIN, lam, extra, extra_name, min_support)
    if table == "bi":
        return f"WITH {body} SELECT movie_id, b_i, n FROM bi"
    if table == "bu":
        return f"WITH {body} SELECT user_id, b_u, n FROM bu"
    return f"WITH {body} SELECT k AS {extra}, {extra_name}, n FROM bx"


MOVIE_EFFECTS = effects_sql("bi")
USER_EFFECTS = effects_sql("bu")
GENRE_EFFECTS = effects_sql("bx", 0.0, "genres", "b_g")
YEAR_EFFECTS = effects_sql("bx", 0.0, "rating_year", "b_t")
GENRE_EFFECTS_MIN_SUPPORT = effects_sql("bx", 0.0, "genres", "b_h", 1000)

HEAVY_USER_EFFECTS = f"""
WITH {_chain(TRAIN, _MU_TRAIN, 0.0)}
SELECT user_id, sum(rating - mu - b_i) / count(*) AS b_v, count(*) AS n
FROM fit JOIN bi USING (movie_id), mu GROUP BY user_id HAVING count(*) >= 101
"""

GENRE_COMBINATION_STATS = f"""
SELECT genres, count(*) AS n, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, count(*) / (SELECT count(*) FROM ({TRAIN})) AS share
FROM ({TRAIN}) GROUP BY genres
"""

MOVIE_SHRINKAGE = f"""
WITH mu AS (SELECT avg(rating) AS mu FROM ({TRAIN}))
SELECT movie_id, min(title) AS title, count(*) AS n, sum(rating - mu) / count(*) AS b_raw,
       sum(rating - mu) / (count(*) + 3.0) AS b_shrunk
FROM ({TRAIN}), mu GROUP BY movie_id
"""


def _score(method: str, lam: float, pred_rows: str, mu: str = "(SELECT mu FROM mu)") -> str:
    return f"""
SELECT '{method}' AS method, CAST({lam} AS DOUBLE) AS lam, {mu} AS mu,
       CASE WHEN count(pred) = count(*) AND count(*) > 0 THEN sqrt(avg((rating - pred) ^ 2)) END AS rmse,
       count(*) AS n, count(pred) AS n_scored
FROM ({pred_rows})
"""


MODEL_MEAN_ONLY = f"WITH {_chain(TRAIN, _MU_TRAIN, 0.0)} " + _score(
    "Just the average", 0.0, f"SELECT rating, mu AS pred FROM ({TEST}), mu")
MODEL_MEAN_ONLY_AS_WRITTEN = f"WITH {_chain(TRAIN, _MU_TRAIN, 0.0)} " + _score(
    "Just the average", 0.0, f"SELECT rating, mu AS pred FROM ({TRAIN}), mu")
MODEL_MOVIE = f"WITH {_chain(TRAIN, _MU_TRAIN, 0.0)} " + _score(
    "Mean + Movie Effect Model", 0.0, f"SELECT t.rating, mu + b_i AS pred FROM ({TEST}) t LEFT JOIN bi USING (movie_id), mu")
MODEL_MOVIE_USER = f"WITH {_chain(TRAIN, _MU_TRAIN, 0.0)} " + _score(
    "Mean + Movie + User Effects Model", 0.0,
    f"SELECT t.rating, mu + b_i + b_u AS pred FROM ({TEST}) t LEFT JOIN bi USING (movie_id) "
    f"LEFT JOIN bu USING (user_id), mu")
MODEL_MOVIE_SHRUNK = f"WITH {_chain(TRAIN, _MU_TRAIN, 3.0)} " + _score(
    "Mean + Regularized Movie Model", 3.0, f"SELECT t.rating, mu + b_i AS pred FROM ({TEST}) t LEFT JOIN bi USING (movie_id), mu")
MODEL_MOVIE_HEAVY_USER = f"WITH {_chain(TRAIN, _MU_TRAIN, 0.0)}, bv AS ({HEAVY_USER_EFFECTS}) " + _score(
    "Mean + Movie + SuperUser Model", 0.0,
    f"SELECT t.rating, mu + b_i + coalesce(b_v, 0) AS pred FROM ({TEST}) t LEFT JOIN bi USING (movie_id) "
    f"LEFT JOIN bv USING (user_id), mu")
MODEL_MOVIE_USER_GENRE = f"WITH {_chain(TRAIN, _MU_TRAIN, 0.0, 'genres', 'b_g')} " + _score(
    "Mean + Movie + User + Genre Model", 0.0,
    f"SELECT t.rating, mu + b_i + b_u + b_g AS pred FROM ({TEST}) t LEFT JOIN bi USING (movie_id) "
    f"LEFT JOIN bu USING (user_id) LEFT JOIN bx ON bx.k IS NOT DISTINCT FROM t.genres, mu")
MODEL_MOVIE_USER_GENRE_FILTERED = f"WITH {_chain(TRAIN, _MU_TRAIN, 0.0, 'genres', 'b_h', 1000)} " + _score(
    "Mean + Movie + User + Filtered Genre Model", 0.0,
    f"SELECT t.rating, mu + b_i + b_u + coalesce(b_h, 0) AS pred FROM ({TEST}) t LEFT JOIN bi USING (movie_id) "
    f"LEFT JOIN bu USING (user_id) LEFT JOIN bx ON bx.k IS NOT DISTINCT FROM t.genres, mu")

PREDICT_RATINGS = f"""
WITH {_chain(TRAIN, _MU_TRAIN, 0.0)}
SELECT t.user_id, t.movie_id, t.rating, t.rated_at, mu + b_i + b_u AS pred
FROM ({TEST}) t LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu
"""


def lambda_curve(keys: int, extra: str | None = None, fit: str = TRAIN, held: str = TEST,
                 mu: str = _MU_TRAIN) -> str:
    """One row per grid value: the chain refitted at that shrinkage and scored on held-out rows."""
    stage3 = ""
    join3 = ""
    b3 = "0"
    if keys == 3:
        stage3 = f""",
bx AS (SELECT g.lam, {extra} AS k, sum(rating - mu - b_i - b_u) / (count(*) + g.lam) AS b_x
       FROM fit JOIN bi USING (movie_id) JOIN bu ON bu.user_id = fit.user_id AND bu.lam = bi.lam
       JOIN grid g ON g.lam = bi.lam, mu GROUP BY g.lam, {extra})"""
        join3 = f"JOIN bx ON bx.lam = bi.lam AND bx.k IS NOT DISTINCT FROM t.{extra}"
        b3 = "b_x"
    user_stage = ""
    join2 = ""
    b2 = "0"
    if keys >= 2:
        user_stage = """,
bu AS (SELECT bi.lam, user_id, sum(rating - mu - b_i) / (count(*) + bi.lam) AS b_u
       FROM fit JOIN bi USING (movie_id), mu GROUP BY bi.lam, user_id)"""
        join2 = "JOIN bu ON bu.user_id = t.user_id AND bu.lam = bi.lam"
        b2 = "b_u"
    return f"""
WITH grid AS (SELECT CAST(range AS DOUBLE) * 0.25 AS lam FROM range(41)),
fit AS ({fit}),
mu AS (SELECT {mu} AS mu),
bi AS (SELECT g.lam, movie_id, sum(rating - mu) / (count(*) + g.lam) AS b_i FROM fit, mu, grid g GROUP BY g.lam, movie_id)
{user_stage}{stage3}
SELECT g.lam, sqrt(avg((p.rating - p.pred) ^ 2)) AS rmse, count(p.pred) AS n_scored
FROM grid g LEFT JOIN (
  SELECT bi.lam, t.rating, mu + b_i + {b2} + {b3} AS pred
  FROM ({held}) t JOIN bi USING (movie_id) {join2} {join3}, mu
) p ON p.lam = g.lam
GROUP BY g.lam
"""


LAMBDA_CURVE_MOVIE = lambda_curve(1)
LAMBDA_CURVE_MOVIE_USER = lambda_curve(2)
LAMBDA_CURVE_MOVIE_USER_GENRE = lambda_curve(3, "genres")
LAMBDA_CURVE_MOVIE_USER_YEAR = lambda_curve(3, "rating_year")


def tuned(method: str, curve: str, held: str = TEST, mu: str = _MU_TRAIN) -> str:
    """The best grid point of a curve, with rmse NULL unless every held-out row is scored."""
    return f"""
SELECT '{method}' AS method, CAST(c.lam AS DOUBLE) AS lam, {mu} AS mu,
       CASE WHEN c.n_scored = (SELECT count(*) FROM ({held})) THEN c.rmse END AS rmse,
       (SELECT count(*) FROM ({held})) AS n, c.n_scored AS n_scored
FROM ({curve}) c WHERE c.rmse IS NOT NULL AND NOT isnan(c.rmse) ORDER BY c.rmse, c.lam LIMIT 1
"""


MODEL_MOVIE_TUNED = tuned("Mean + Cross-Validated Regularized Movie Model", LAMBDA_CURVE_MOVIE)
MODEL_MOVIE_USER_TUNED = tuned("Mean + Cross-Validated Regularized Movie + User Model", LAMBDA_CURVE_MOVIE_USER)
MODEL_MOVIE_USER_GENRE_TUNED = tuned("Mean + Movie + User + Genre Cross-Validated Regularized Model",
                                     LAMBDA_CURVE_MOVIE_USER_GENRE)
MODEL_MOVIE_USER_YEAR_TUNED = tuned("Mean + Cross-Validated Regularized Movie + User + Time Model",
                                    LAMBDA_CURVE_MOVIE_USER_YEAR)
MODEL_VALIDATED_AS_WRITTEN = tuned("Above model vs. validation data",
                                   lambda_curve(2, fit=DEV, held=VALID, mu=_MU_TRAIN), held=VALID)

# --- rating-log profiles -----------------------------------------------------------------

RATING_VALUE_DISTRIBUTION = f"""
SELECT era, rating, n, n / sum(n) OVER (PARTITION BY era) AS share FROM (
  SELECT CASE WHEN rated_at < 1045526400 THEN 'whole' ELSE 'half' END AS era, rating, count(*) AS n
  FROM ({CLEAN_RATINGS}) GROUP BY ALL)
"""

USER_ACTIVITY_PROFILE = f"""
SELECT user_id, sum(c) AS n_ratings, count(*) AS n_movies, sum(s) / sum(c) AS mean_rating,
       min(f) AS first_rated_at, max(l) AS last_rated_at, count(*) FILTER (WHERE nr >= 2) AS n_rerated
FROM (SELECT user_id, movie_id, count(*) AS c, sum(rating) AS s, min(rated_at) AS f, max(rated_at) AS l,
             count(DISTINCT rating) AS nr FROM ({CLEAN_RATINGS}) GROUP BY ALL)
GROUP BY user_id
"""

MOVIE_RATING_COUNTS = f"""
SELECT r.movie_id, c.title, count(*) AS n, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating,
       count(*) / (SELECT count(*) FROM ({CLEAN_RATINGS})) AS share
FROM ({CLEAN_RATINGS}) r LEFT JOIN ({CATALOGUE}) c USING (movie_id) GROUP BY r.movie_id, c.title
"""

REPEATED_RATING_ROWS = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS n_copies FROM ratings GROUP BY ALL HAVING count(*) >= 2
"""

UNCATALOGUED_MOVIES = f"""
SELECT movie_id, count(*) AS n_ratings, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ({CLEAN_RATINGS}) WHERE movie_id NOT IN (SELECT movie_id FROM ({CATALOGUE})) GROUP BY movie_id
"""

# --- rating drops ------------------------------------------------------------------------

DROP_FIELDS = r"""
SELECT line, len(f) AS nf,
  CASE WHEN regexp_matches(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN try_cast(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) END AS user_id,
  CASE WHEN regexp_matches(regexp_replace(f[2], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN try_cast(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS movie_id,
  CASE WHEN regexp_matches(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '^([0-9]+[.]?[0-9]*|[.][0-9]+)$')
       THEN try_cast(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
  CASE WHEN regexp_matches(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN try_cast(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT) END AS rated_at
FROM (SELECT line, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                                '::') AS f FROM rating_lines)
"""

INGEST_RATING_DROP = f"""
SELECT user_id, movie_id, rating, rated_at FROM ({DROP_FIELDS})
WHERE nf = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
  AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2)
  AND rated_at > 0 AND rated_at < 4102444800
"""

UPSERT_RATING_DROP = f"""
SELECT user_id, movie_id, w.rated_at AS rated_at, w.rating AS rating,
       CASE WHEN w.from_drop THEN 'drop' ELSE 'log' END AS source
FROM (SELECT user_id, movie_id, max({{'rated_at': rated_at, 'rating': rating, 'from_drop': from_drop}}) AS w
      FROM (SELECT *, false AS from_drop FROM ({CLEAN_RATINGS})
            UNION ALL SELECT *, true FROM ({INGEST_RATING_DROP}))
      GROUP BY user_id, movie_id)
"""


# --- the chosen model on DEV, exported and used ------------------------------------------

_BEST_LAMBDA = f"""(SELECT c.lam FROM ({LAMBDA_CURVE_MOVIE_USER}) c
                   WHERE c.rmse IS NOT NULL AND NOT isnan(c.rmse) ORDER BY c.rmse, c.lam LIMIT 1)"""
_MU_DEV = f"(SELECT avg(rating) FROM ({DEV}))"

MODEL_VALIDATED = f"WITH {_chain(DEV, _MU_DEV, _BEST_LAMBDA)} " + _score(
    "Above model vs. validation data", _BEST_LAMBDA,
    f"SELECT t.rating, mu + b_i + b_u AS pred FROM ({VALID}) t LEFT JOIN bi USING (movie_id) "
    f"LEFT JOIN bu USING (user_id), mu")

EXPORT_FITTED_MODEL = f"""
WITH {_chain(DEV, _MU_DEV, _BEST_LAMBDA)}
SELECT 'mean' AS effect, CAST(NULL AS BIGINT) AS id, (SELECT mu FROM mu) AS b, (SELECT count(*) FROM fit) AS n,
       CAST({_BEST_LAMBDA} AS DOUBLE) AS lam
UNION ALL SELECT 'movie', movie_id, b_i, n, CAST({_BEST_LAMBDA} AS DOUBLE) FROM bi
UNION ALL SELECT 'user', user_id, b_u, n, CAST({_BEST_LAMBDA} AS DOUBLE) FROM bu
"""

SCORE_RATING_DROP = f"""
WITH {_chain(DEV, _MU_DEV, _BEST_LAMBDA)}
SELECT d.user_id, d.movie_id, d.rating, d.rated_at, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS pred,
       b_i IS NOT NULL AND b_u IS NOT NULL AS known
FROM ({INGEST_RATING_DROP}) d LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id), mu
"""

_BEST_TRAIN_PREDICTIONS = f"""
WITH {_chain(TRAIN, _MU_TRAIN, _BEST_LAMBDA)}
SELECT t.user_id, t.rating, t.rating_year, mu + b_i + b_u AS pred, bu.n AS c
FROM ({TEST}) t JOIN bi USING (movie_id) JOIN bu USING (user_id), mu
"""

ERROR_BY_RATING_YEAR = f"""
SELECT rating_year, count(*) AS n, sqrt(avg((rating - pred) ^ 2)) AS rmse, avg(pred - rating) AS mean_error
FROM ({_BEST_TRAIN_PREDICTIONS}) GROUP BY rating_year
"""

ERROR_BY_USER_ACTIVITY = f"""
SELECT CASE WHEN c < 10 THEN '1-9' WHEN c < 100 THEN '10-99' WHEN c < 1000 THEN '100-999' ELSE '1000+' END AS bucket,
       count(*) AS n, count(DISTINCT user_id) AS n_users, sqrt(avg((rating - pred) ^ 2)) AS rmse,
       avg(pred - rating) AS mean_error
FROM ({_BEST_TRAIN_PREDICTIONS}) GROUP BY 1
"""


def _literal_variant(lam: str, key: str, method: str, movie_term: str) -> str:
    """Tuned model whose last effect is fitted on rating - mu - b_u0 (b_u0 unshrunk)."""
    return f"""
WITH fit AS ({TRAIN}), mu AS (SELECT {_MU_TRAIN} AS mu), lam AS (SELECT {lam} AS lam),
bi0 AS (SELECT movie_id, sum(rating - mu) / count(*) AS b_i0 FROM fit, mu GROUP BY movie_id),
bu0 AS (SELECT user_id, sum(rating - mu - b_i0) / count(*) AS b_u0 FROM fit JOIN bi0 USING (movie_id), mu
        GROUP BY user_id),
bi AS (SELECT movie_id, sum(rating - mu) / (count(*) + lam) AS b_i FROM fit, mu, lam GROUP BY movie_id, lam),
bu AS (SELECT user_id, sum(rating - mu - b_i) / (count(*) + lam) AS b_u FROM fit JOIN bi USING (movie_id), mu, lam
       GROUP BY user_id, lam),
bx AS (SELECT {key} AS k, sum(rating - mu - b_u0) / (count(*) + lam) AS b_x FROM fit JOIN bu0 USING (user_id), mu, lam
       GROUP BY {key}, lam)
""" + _score(method, "(SELECT lam FROM lam)",
             f"SELECT t.rating, mu + {movie_term} + b_u + b_x AS pred FROM ({TEST}) t "
             "LEFT JOIN bi USING (movie_id) LEFT JOIN bi0 USING (movie_id) LEFT JOIN bu USING (user_id) "
             f"LEFT JOIN bx ON bx.k IS NOT DISTINCT FROM t.{key}, mu")


_BEST_GENRE_LAMBDA = f"""(SELECT c.lam FROM ({LAMBDA_CURVE_MOVIE_USER_GENRE}) c
                         WHERE c.rmse IS NOT NULL AND NOT isnan(c.rmse) ORDER BY c.rmse, c.lam LIMIT 1)"""

MODEL_GENRE_TUNED_AS_WRITTEN = _literal_variant(
    _BEST_GENRE_LAMBDA, "genres", "Mean + Movie + User + Genre Cross-Validated Regularized Model", "b_i")
MODEL_YEAR_TUNED_AS_WRITTEN = _literal_variant(
    "CAST(10.0 AS DOUBLE)", "rating_year", "Mean + Cross-Validated Regularized Movie + User + Time Model", "b_i0")


# --- final results of the streaming jobs (equal to batch aggregates) ------------------------

STREAMING_MOVIE_STATS = f"""
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM ({CLEAN_RATINGS}) GROUP BY movie_id
"""

STREAMING_MONTHLY_ACTIVITY = f"""
SELECT date_trunc('month', make_timestamp(rated_at * 1000000)) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ({CLEAN_RATINGS}) GROUP BY 1
"""

STREAMING_DROP_INGEST = f"SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ({INGEST_RATING_DROP})"

STREAMING_DROP_SCORING = f"""
SELECT date_trunc('month', make_timestamp(rated_at * 1000000)) AS month, count(*) AS n,
       count(*) FILTER (WHERE known) AS n_known, sqrt(avg((rating - pred) ^ 2)) AS rmse
FROM ({SCORE_RATING_DROP}) GROUP BY 1
"""

RECOMMEND_TOP_N = f"""
WITH {_chain(DEV, _MU_DEV, _BEST_LAMBDA)},
seen AS (SELECT DISTINCT user_id, movie_id FROM fit),
titles AS (SELECT movie_id, min(title) AS title FROM fit GROUP BY movie_id),
cand AS (
  SELECT u.user_id, m.movie_id, mu + m.b_i + u.b_u AS pred,
         row_number() OVER (PARTITION BY u.user_id ORDER BY m.b_i DESC, m.movie_id) AS rk
  FROM bu u, bi m, mu
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.movie_id = m.movie_id)
)
SELECT c.user_id, CAST(c.rk AS INTEGER) AS rank, c.movie_id, t.title, c.pred
FROM cand c LEFT JOIN titles t USING (movie_id) WHERE c.rk <= 10
"""


# --- results tables -------------------------------------------------------------------------

def results(models: list[str], methods: list[str] | None = None) -> str:
    """Target row, then one row per model query, with the percent gap to 0.8649."""
    parts = ["SELECT 0 AS position, 'Target RMSE' AS method, 0.8649 AS rmse"]
    for i, sql in enumerate(models, start=1):
        method = f"'{methods[i - 1]}'" if methods else "method"
        parts.append(f"SELECT {i}, {method}, rmse FROM ({sql})")
    body = " UNION ALL ".join(parts)
    return f"""
SELECT CAST(position AS INTEGER) AS position, method, CAST(rmse AS DOUBLE) AS rmse,
       (rmse - 0.8649) / 0.8649 * 100 AS pct_vs_target FROM ({body})
"""


LEADERBOARD = results([
    MODEL_MEAN_ONLY, MODEL_MOVIE, MODEL_MOVIE_USER, MODEL_MOVIE_HEAVY_USER, MODEL_MOVIE_USER_GENRE,
    MODEL_MOVIE_USER_GENRE_FILTERED, MODEL_MOVIE_SHRUNK, MODEL_MOVIE_TUNED, MODEL_MOVIE_USER_TUNED,
    MODEL_VALIDATED, MODEL_MOVIE_USER_GENRE_TUNED, MODEL_MOVIE_USER_YEAR_TUNED])

FINAL_LEADERBOARD = results([MODEL_MEAN_ONLY_AS_WRITTEN, MODEL_MOVIE_USER_TUNED, MODEL_VALIDATED],
                            ["Just the average", "Model", "Above model vs. validation data"])


def _extra_effect_model(method: str, key_sql: str) -> str:
    def keyed(src: str) -> str:
        return f"SELECT *, {key_sql} AS xk FROM ({src})"
    return f"WITH {_chain(keyed(TRAIN), _MU_TRAIN, 0.0, 'xk', 'b_x')} " + _score(
        method, 0.0,
        f"SELECT t.rating, mu + b_i + b_u + b_x AS pred FROM ({keyed(TEST)}) t LEFT JOIN bi USING (movie_id) "
        f"LEFT JOIN bu USING (user_id) LEFT JOIN bx ON bx.k IS NOT DISTINCT FROM t.xk, mu")


MODEL_MOVIE_USER_WEEKDAY = _extra_effect_model(
    "Mean + Movie + User + Weekday Model", "dayofweek(make_timestamp(rated_at * 1000000)) + 1")
MODEL_MOVIE_USER_RELEASE_YEAR = _extra_effect_model(
    "Mean + Movie + User + Release Year Model",
    r"CAST(nullif(regexp_extract(regexp_replace(title, '\s+$', ''), '\(([0-9]{4})\)$', 1), '') AS INTEGER)")

TOP_MOVIES_BY_EFFECT = f"""
WITH s AS ({MOVIE_SHRINKAGE})
SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY round(b_shrunk, 9) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, b_shrunk AS b_i, n FROM s QUALIFY rank <= 10
UNION ALL
SELECT 'worst', CAST(row_number() OVER (ORDER BY round(b_shrunk, 9), movie_id) AS INTEGER), movie_id, title, b_shrunk, n
FROM s QUALIFY row_number() OVER (ORDER BY round(b_shrunk, 9), movie_id) <= 10
"""


def _on_split(sql: str) -> str:
    """A query over the saved files, rewritten to read the nested split's parts."""
    cols = "user_id, movie_id, rating, rated_at, title, genres, rating_year"
    parts = {TRAIN: "'train'", TEST: "'test'", DEV: "'train', 'test'", VALID: "'validation'"}
    for text, names in parts.items():
        sql = sql.replace(text, f"SELECT {cols} FROM split_parts WHERE part IN ({names})")
    return f"WITH split_parts AS MATERIALIZED ({NESTED_SPLIT}) {sql}"


END_TO_END_EVALUATION = _on_split(LEADERBOARD)


LEADERBOARD_AS_WRITTEN = results(
    [MODEL_MEAN_ONLY_AS_WRITTEN, MODEL_MOVIE, MODEL_MOVIE_USER, MODEL_MOVIE_USER, MODEL_MOVIE_USER_GENRE,
     MODEL_MOVIE_USER_GENRE_FILTERED, MODEL_MOVIE_SHRUNK, MODEL_MOVIE_TUNED, MODEL_MOVIE_USER_TUNED,
     MODEL_VALIDATED_AS_WRITTEN, MODEL_GENRE_TUNED_AS_WRITTEN, MODEL_YEAR_TUNED_AS_WRITTEN],
    ["Just the average", "Mean + Movie Effect Model", "Mean + Movie + User Effects Model",
     "Mean + Movie + SuperUser Model", "Mean + Movie + User + Genre Model",
     "Mean + Movie + User + Filtered Genre Model", "Mean + Regularized Movie Model",
     "Mean + Cross-Validated Regularized Movie Model", "Mean + Cross-Validated Regularized Movie + User Model",
     "Above model vs. validation data", "Mean + Movie + User + Genre Cross-Validated Regularized Model",
     "Mean + Cross-Validated Regularized Movie + User + Time Model"])


# --- taste ------------------------------------------------------------------------------

# The log's latest rating of each user and movie, and its distance from the user's mean.
_CENTRED = f"""
SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d
FROM (SELECT user_id, movie_id, max({{'rated_at': rated_at, 'rating': rating}}).rating AS rating
      FROM ({CLEAN_RATINGS}) GROUP BY user_id, movie_id)
"""

SIMILAR_MOVIES = f"""
WITH c AS MATERIALIZED ({_CENTRED}), norms AS (SELECT movie_id, sum(d * d) AS norm FROM c GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.d * b.d) AS product, count(*) AS n_common
          FROM c a JOIN c b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING count(*) >= 10),
near AS (SELECT p.movie_id, similar_id, product / sqrt(x.norm * y.norm) AS similarity, n_common
         FROM pairs p JOIN norms x USING (movie_id) JOIN norms y ON y.movie_id = similar_id WHERE x.norm > 0 AND y.norm > 0)
SELECT n.movie_id, row_number() OVER (PARTITION BY n.movie_id ORDER BY round(similarity, 9) DESC, similar_id) AS rank,
       similar_id, t.title, similarity, n_common
FROM near n LEFT JOIN ({CATALOGUE}) t ON t.movie_id = similar_id
WHERE similarity > 1e-9 QUALIFY rank <= 10
"""


# --- tests beyond one holdout ---------------------------------------------------------------

# Every pair of a shrinkage and a fold is a model of its own, fitted on the rows of the other folds.
CROSS_VALIDATE_SHRINKAGE = f"""
WITH d AS MATERIALIZED (SELECT user_id, movie_id, rating, coalesce(rated_at % 10, 0) AS fold FROM ({DEV})),
grid AS (SELECT k * 0.25 AS lam FROM range(41) g(k)), folds AS (SELECT k AS f FROM range(10) g(k)),
train AS MATERIALIZED (SELECT f, user_id, movie_id, rating - avg(rating) OVER (PARTITION BY f) AS e, avg(rating) OVER (PARTITION BY f) AS mu
                       FROM d JOIN folds ON fold <> f),
bi AS MATERIALIZED (SELECT lam, f, movie_id, sum(e) / (count(*) + lam) AS b_i FROM train, grid GROUP BY lam, f, movie_id),
bu AS MATERIALIZED (SELECT lam, f, user_id, sum(e - b_i) / (count(*) + lam) AS b_u FROM train JOIN bi USING (f, movie_id) GROUP BY lam, f, user_id),
err AS (SELECT bi.lam, fold, pow(rating - mu - b_i - b_u, 2) AS sq
        FROM d JOIN (SELECT DISTINCT f, mu FROM train) m ON m.f = fold JOIN bi ON bi.f = fold AND bi.movie_id = d.movie_id
        JOIN bu ON bu.f = fold AND bu.user_id = d.user_id AND bu.lam = bi.lam),
one AS (SELECT lam, sqrt(avg(sq)) AS rmse FROM err GROUP BY lam, fold),
found AS (SELECT g.lam, sqrt(avg(sq)) AS rmse, count(sq) AS n_scored FROM grid g LEFT JOIN err ON err.lam = g.lam GROUP BY g.lam)
SELECT CAST(lam AS DOUBLE) AS lam, rmse, (SELECT min(rmse) FROM one WHERE one.lam = found.lam) AS rmse_low,
       (SELECT max(rmse) FROM one WHERE one.lam = found.lam) AS rmse_high, n_scored,
       coalesce(lam = (SELECT lam FROM found WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1), false) AS best
FROM found
"""

# One fit for each year, of all rows before it.
BACKTEST_BY_YEAR = f"""
WITH c AS MATERIALIZED (SELECT *, year(make_timestamp(rated_at * 1000000)) AS year FROM ({CLEAN_RATINGS})),
mu AS (SELECT y.year, avg(rating) AS mu, count(*) AS n_train FROM (SELECT DISTINCT year FROM c) y JOIN c ON c.year < y.year GROUP BY y.year),
bi AS MATERIALIZED (SELECT mu.year, movie_id, sum(rating - mu) / (count(*) + 3) AS b_i FROM mu JOIN c ON c.year < mu.year GROUP BY ALL),
bu AS MATERIALIZED (SELECT mu.year, user_id, sum(rating - mu - b_i) / (count(*) + 3) AS b_u
                    FROM mu JOIN c ON c.year < mu.year JOIN bi ON bi.year = mu.year AND bi.movie_id = c.movie_id GROUP BY ALL)
SELECT year, any_value(n_train) AS n_train, count(*) AS n, count(b_i + b_u) AS n_known, any_value(mu) AS mu,
       sqrt(avg(pow(rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0), 2))) AS rmse, sqrt(avg(pow(rating - mu, 2))) AS rmse_mean
FROM c JOIN mu USING (year) LEFT JOIN bi USING (year, movie_id) LEFT JOIN bu USING (year, user_id) GROUP BY year
"""


# --- refresh after a drop -------------------------------------------------------------------

def _effects_of(rows: str) -> str:
    """Mean, movie and user effects at shrinkage 3 of a query's rows, with their counts."""
    return f"""
WITH r AS MATERIALIZED ({rows}), mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM r),
bi AS (SELECT movie_id, sum(rating - mu) / (count(*) + 3) AS b, count(*) AS n FROM r, mu GROUP BY movie_id),
bu AS (SELECT user_id, sum(rating - mu - b) / (count(*) + 3) AS b, count(*) AS n FROM r JOIN bi USING (movie_id), mu GROUP BY user_id)
SELECT 'mean' AS effect, CAST(NULL AS BIGINT) AS id, mu AS b, n FROM mu
UNION ALL SELECT 'movie', movie_id, b, n FROM bi UNION ALL SELECT 'user', user_id, b, n FROM bu
"""


_LATEST_OF_LOG = f"""
SELECT user_id, movie_id, max({{'rated_at': rated_at, 'rating': rating}}).rating AS rating FROM ({CLEAN_RATINGS}) GROUP BY user_id, movie_id
"""

REFRESH_MODEL_AFTER_DROP = f"""
SELECT a.effect, a.id, b.b AS b_before, a.b AS b_after, coalesce(b.n, 0) AS n_before, a.n AS n_after
FROM ({_effects_of(UPSERT_RATING_DROP)}) a LEFT JOIN ({_effects_of(_LATEST_OF_LOG)}) b
  ON a.effect = b.effect AND a.id IS NOT DISTINCT FROM b.id
"""
