"""DuckDB reference queries for the movie jobs. Similarities are computed by brute force."""

from tablemill.plans.movies.features import STOP_WORDS
from tablemill.plans.shared_sql import INTEGER_PATTERN, LINES_CTE, STRIP_REGEX_ARGS

ID_COVERAGE_SQL = """
SELECT *, CASE WHEN NOT in_movies THEN 'orphan' WHEN in_tags AND in_ratings THEN 'full'
               WHEN NOT in_tags AND NOT in_ratings THEN 'cold' ELSE 'partial' END AS coverage
FROM (SELECT movie_id, (movie_id IN (SELECT movie_id FROM movies)) IS TRUE AS in_movies,
             (movie_id IN (SELECT movie_id FROM movie_tags)) IS TRUE AS in_tags,
             (movie_id IN (SELECT movie_id FROM ratings)) IS TRUE AS in_ratings
      FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM movie_tags UNION SELECT movie_id FROM ratings)
      WHERE movie_id IS NOT NULL)
"""

GENRE_MATRIX_SQL = """
SELECT movie_id, genre, count(*)::INT AS occurrences,
       count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY movie_id)) AS weight
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) GROUP BY movie_id, genre
UNION ALL SELECT movie_id, NULL, 0, 0 FROM movies WHERE genres IS NULL
"""

WIDE_GENRE_ROWS_SQL = """
WITH pieces AS (SELECT movie_id, coalesce(string_split(genres, '|'), []) AS own FROM movies),
     header AS (SELECT coalesce(list(DISTINCT genre ORDER BY genre), []) AS genres
                 FROM (SELECT unnest(own) AS genre FROM pieces))
SELECT movie_id, [len([piece FOR piece IN own IF piece = genre])::INT FOR genre IN genres] AS cells,
       list_sort(list_distinct(own)) AS present_genres
FROM pieces, header
"""

TAGGED_DOCUMENTS_SQL = f"""
SELECT movie_id, string_agg(cleaned, ' ' ORDER BY first_row) AS tag_text, count(*) AS tag_count
FROM (SELECT movie_id, lower(regexp_replace(tag, {STRIP_REGEX_ARGS})) AS cleaned, min(row_no) AS first_row
      FROM movie_tags SEMI JOIN movies USING (movie_id) WHERE tag IS NOT NULL GROUP BY ALL)
GROUP BY movie_id
"""

TAG_DOCUMENTS_SQL = f"""
SELECT movie_id, coalesce(tag_text, '') AS tag_text, coalesce(tag_count, 0) AS tag_count
FROM movies LEFT JOIN ({TAGGED_DOCUMENTS_SQL}) USING (movie_id)
"""

_VOCABULARY_CTE = rf"""
texts AS (SELECT movie_id, [word FOR word IN regexp_extract_all(tag_text, '[\pL\pN_]{{2,}}')
                            IF word NOT IN {STOP_WORDS}] AS words FROM ({TAGGED_DOCUMENTS_SQL})),
terms AS (SELECT movie_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
          FROM texts),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS place, count(*) AS term_count,
           count(DISTINCT movie_id) AS movie_count,
           ln((1 + (SELECT count(*) FROM movies)) / (1 + count(DISTINCT movie_id))) + 1 AS idf
    FROM terms GROUP BY term QUALIFY place <= 2000)"""

TAG_VOCABULARY_SQL = f"WITH {_VOCABULARY_CTE} SELECT * FROM vocabulary"

TAG_TFIDF_SQL = f"""
WITH {_VOCABULARY_CTE}
SELECT movie_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight
FROM (SELECT movie_id, term, count(*) * idf AS raw FROM terms JOIN vocabulary USING (term)
      GROUP BY movie_id, term, idf)
"""

HYBRID_FEATURES_SQL = f"""
SELECT movie_id, 'tag' AS block, term AS feature, 0.7 * weight AS weight FROM ({TAG_TFIDF_SQL})
UNION ALL SELECT movie_id, 'genre', genre, 0.3 * weight FROM ({GENRE_MATRIX_SQL}) WHERE genre IS NOT NULL
"""

BAYESIAN_RATING_SQL = """
WITH stats AS (
    SELECT movie_id, count(*) FILTER (isfinite(rating)) AS rating_count,
           avg(rating) FILTER (isfinite(rating)) AS mean_rating
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT *, (rating_count * mean_rating + prior_count * prior_mean) / (rating_count + prior_count) AS weighted_rating
FROM stats, (SELECT avg(mean_rating) AS prior_mean, quantile_cont(rating_count, 0.9) AS prior_count FROM stats)
"""

RATING_STATS_SQL = (
    f"SELECT * EXCLUDE (prior_mean, prior_count) FROM ({BAYESIAN_RATING_SQL})"
)

TOP_RATED_PER_GENRE_SQL = f"""
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY round(weighted_rating, 9) DESC, movie_id))::INT AS place,
       movie_id, title, rating_count, weighted_rating
FROM movies JOIN ({GENRE_MATRIX_SQL}) USING (movie_id) JOIN ({BAYESIAN_RATING_SQL}) USING (movie_id)
WHERE genre IS NOT NULL AND rating_count > 0 QUALIFY place <= 10
"""

_SEARCHES_CTE = f"""{LINES_CTE},
searches AS (
    SELECT file_id, line_no, split_part(line, chr(9), 1) AS search_text,
           CASE line[length(search_text) + 2:] WHEN '1' THEN 'genre' WHEN '2' THEN 'tags' ELSE 'hybrid' END
               AS search_mode
    FROM lines WHERE kind = 'searches' AND search_text <> ''),
matched AS (
    SELECT searches.*, count(movie_id) AS match_count, list(movie_id) AS containing,
           list(movie_id) FILTER (lower(title) = lower(search_text)) AS equal
    FROM searches LEFT JOIN movies ON contains(lower(title), lower(search_text)) GROUP BY ALL),
resolved AS (
    SELECT file_id, line_no, search_text, search_mode, match_count,
           CASE WHEN match_count = 0 THEN 'not_found' WHEN match_count = 1 OR len(equal) = 1 THEN 'resolved'
                ELSE 'ambiguous' END AS status,
           CASE WHEN match_count = 1 THEN containing[1] WHEN len(equal) = 1 THEN equal[1] END AS movie_id
    FROM matched)"""

TITLE_MATCHES_SQL = f"""
WITH {_SEARCHES_CTE}
SELECT DISTINCT lower(search_text) AS search_text, movie_id, title
FROM searches JOIN movies ON contains(lower(title), lower(search_text))
"""

RESOLVED_TITLES_SQL = (
    f"WITH {_SEARCHES_CTE} SELECT * EXCLUDE (search_mode) FROM resolved"
)

# Computes recommendations. Expects a preceding CTE named wanted with columns (search_mode, movie_id, n).
_RECOMMENDATIONS_CTE = f"""
features AS (
    SELECT 'genre' AS search_mode, movie_id, genre AS feature, weight FROM ({GENRE_MATRIX_SQL}) WHERE weight > 0
    UNION ALL SELECT 'tags', * FROM ({TAG_TFIDF_SQL})
    UNION ALL SELECT 'hybrid', movie_id, block || feature, weight FROM ({HYBRID_FEATURES_SQL})),
units AS (
    SELECT * REPLACE (weight / sqrt(sum(weight ** 2) OVER (PARTITION BY search_mode, movie_id)) AS weight)
    FROM features SEMI JOIN wanted USING (search_mode)),
cosines AS (
    SELECT search_mode, a.movie_id, b.movie_id AS recommended_id, sum(a.weight * b.weight) AS cosine
    FROM units a JOIN units b USING (search_mode, feature) GROUP BY ALL),
selected AS (
    SELECT search_mode, movie_id, recommended_id, title, coalesce(cosine, 0) AS similarity
    FROM wanted JOIN (SELECT movie_id AS recommended_id, title FROM movies) ON movie_id <> recommended_id
    LEFT JOIN cosines USING (search_mode, movie_id, recommended_id)
    QUALIFY row_number() OVER (PARTITION BY search_mode, movie_id
                               ORDER BY round(similarity, 9) DESC, recommended_id) <= n),
recommendations AS (
    SELECT search_mode, movie_id,
           (row_number() OVER (PARTITION BY search_mode, movie_id ORDER BY round(weighted_rating, 9) DESC NULLS LAST,
                               round(similarity, 9) DESC, recommended_id))::INT AS place,
           recommended_id, title, similarity, weighted_rating
    FROM selected LEFT JOIN (SELECT 'hybrid' AS search_mode, movie_id AS recommended_id, weighted_rating
                             FROM ({BAYESIAN_RATING_SQL})) USING (search_mode, recommended_id))"""

SIMILAR_BY_GENRE_SQL = f"""
WITH wanted AS (SELECT 'genre' AS search_mode, movie_id, 5 AS n FROM movies), {_RECOMMENDATIONS_CTE}
SELECT * EXCLUDE (search_mode, weighted_rating) FROM recommendations
"""

SIMILAR_BY_TAGS_SQL = f"""
WITH wanted AS (SELECT 'tags' AS search_mode, movie_id, 5 AS n FROM movies), {_RECOMMENDATIONS_CTE}
SELECT * EXCLUDE (search_mode, weighted_rating) FROM recommendations
"""

SIMILAR_HYBRID_SQL = f"""
WITH wanted AS (SELECT 'hybrid' AS search_mode, movie_id, 5 AS n FROM movies), {_RECOMMENDATIONS_CTE}
SELECT * EXCLUDE (search_mode) FROM recommendations
"""

SEARCH_RESULTS_SQL = f"""
WITH {_SEARCHES_CTE},
wanted AS (SELECT DISTINCT search_mode, movie_id, 10 AS n FROM resolved), {_RECOMMENDATIONS_CTE}
SELECT file_id, line_no, coalesce(place, 0) AS place, search_mode, status, movie_id, recommended_id, title,
       similarity, weighted_rating
FROM resolved LEFT JOIN recommendations USING (search_mode, movie_id)
"""

TITLE_CHOICES_SQL = f"""
WITH {_SEARCHES_CTE},
asking AS (SELECT * REPLACE (lower(search_text) AS search_text) FROM searches
           SEMI JOIN (FROM resolved WHERE status = 'ambiguous') USING (file_id, line_no)),
candidates AS (
    SELECT DISTINCT search_text, choice_no, movie_id, title
    FROM asking JOIN (SELECT *, row_number() OVER (ORDER BY movie_id) - 1 AS choice_no FROM movies)
    ON contains(lower(title), search_text)),
numbers AS (
    SELECT row_no, file_id, line_no, try_cast(typed AS BIGINT) AS choice_no
    FROM (SELECT *, regexp_replace(reply, {STRIP_REGEX_ARGS}) AS typed FROM search_replies)
    WHERE regexp_full_match(typed, {INTEGER_PATTERN})),
chosen AS (
    SELECT DISTINCT ON (file_id, line_no) search_text, file_id, line_no, choice_no, search_mode, movie_id
    FROM asking JOIN numbers USING (file_id, line_no) JOIN candidates USING (search_text, choice_no) ORDER BY row_no),
wanted AS (SELECT DISTINCT search_mode, movie_id, 10 AS n FROM chosen), {_RECOMMENDATIONS_CTE}
SELECT 'recommendation' AS row_kind, search_text, file_id, line_no, choice_no, place, search_mode, movie_id,
       recommended_id, title, similarity, weighted_rating
FROM chosen JOIN recommendations USING (search_mode, movie_id)
UNION ALL BY NAME SELECT 'candidate' AS row_kind, * FROM candidates
UNION ALL BY NAME SELECT 'waiting' AS row_kind, * FROM asking ANTI JOIN chosen USING (file_id, line_no)
"""

SIMILAR_TO_LAST_RATED_SQL = f"""
SELECT user_id, place, movie_id, recommended_id, title, similarity, weighted_rating
FROM (SELECT DISTINCT ON (user_id) user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      ORDER BY rated_at DESC NULLS LAST, movie_id)
JOIN ({SIMILAR_HYBRID_SQL}) USING (movie_id)
"""

NEXT_LIKE_HITS_SQL = f"""
WITH modes AS (SELECT unnest(['genre', 'tags', 'hybrid']) AS search_mode),
wanted AS (SELECT search_mode, movie_id, 5 AS n FROM modes, movies), {_RECOMMENDATIONS_CTE},
likes AS (
    SELECT user_id, movie_id, min(rated_at) AS liked_at FROM ratings SEMI JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating) AND rating >= 4 GROUP BY ALL),
pairs AS (
    SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY liked_at, movie_id) AS recommended_id
    FROM likes QUALIFY recommended_id IS NOT NULL),
hit AS (SELECT search_mode, place FROM pairs JOIN recommendations USING (movie_id, recommended_id)),
totals AS (
    SELECT search_mode, (SELECT count(*) FROM pairs) AS trials, count(place) AS hits,
           coalesce(sum(1 / place), 0) AS reciprocal_ranks,
           (SELECT count(DISTINCT recommended_id) FROM recommendations r WHERE r.search_mode = modes.search_mode)
               AS movies_shown
    FROM modes LEFT JOIN hit USING (search_mode) GROUP BY modes.search_mode)
SELECT search_mode, trials, hits, hits / nullif(trials, 0) AS hit_rate,
       reciprocal_ranks / nullif(trials, 0) AS mean_reciprocal_rank, movies_shown,
       movies_shown / nullif((SELECT count(*) FROM movies), 0) AS coverage
FROM totals
"""
