"""DuckDB SQL equivalents of the jobs in ``titles``."""

from avaluo.plans.listings_sql import LISTINGS_CTES, format_each
from avaluo.plans.preparation_sql import LOG_TRANSFORMED_CTES


def _build_term_ctes(table: str) -> str:
    """Build CTEs for each title's terms (``terms``) and the frequent terms in it (``matches``)."""
    return rf"""
tokens AS (
    SELECT split, id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT split, id, regexp_extract_all(titulo, '[\pL\pN_]+') AS found FROM {table})
),
terms AS (
    SELECT split, id, row_number() OVER (PARTITION BY split, id ORDER BY place)::INT AS position,
           translate(token, 'áéíóúü', 'aeiouu') AS term
    FROM tokens
    ANTI JOIN (SELECT word FROM stop_words UNION SELECT lower(tipodepropiedad) FROM train)
      ON token = word
    WHERE NOT regexp_full_match(token, '\pN+')
),
vocabulary AS (SELECT term FROM terms WHERE split = 'train' GROUP BY term HAVING count(*) > 600),
matches AS (
    SELECT split, id, term
    FROM {table} JOIN vocabulary ON contains(translate(titulo, 'áéíóúü', 'aeiouu'), term)
)"""


def _build_feature_hashing_sql(table: str, terms_table: str, width: int) -> str:
    bucket_sum = (
        f"coalesce(sum(if(h < 2 ^ 31, 1, -1)) FILTER (1 + h % {width} = {{0}}), 0)::INT"
    )
    return f"""
SELECT split, id, {format_each(bucket_sum + " AS fh{0}", range(1, width + 1))}
FROM {table} LEFT JOIN (SELECT *, ('0x' || md5(term)[:8])::BIGINT AS h FROM {terms_table})
     USING (split, id)
GROUP BY split, id"""


TITLE_TERMS = f"{LISTINGS_CTES}, {_build_term_ctes('listings')} SELECT * FROM terms"

TOP_TITLE_TERMS = f"""{LISTINGS_CTES}, {_build_term_ctes("listings")}
SELECT term, count(*) AS occurrences,
       row_number() OVER (ORDER BY occurrences DESC, term)::INT AS rank
FROM terms GROUP BY term QUALIFY rank <= 20"""

TITLE_KEYWORD_FLAGS = f"""{LISTINGS_CTES}, {_build_term_ctes("listings")}
SELECT split, id, coalesce(string_agg(term, ' ' ORDER BY term), '') AS terms,
       count(term)::INT AS n_terms
FROM listings LEFT JOIN matches USING (split, id) GROUP BY split, id"""

HASH_TERM_COUNTS = f"{LISTINGS_CTES}, {_build_term_ctes('listings')} {_build_feature_hashing_sql('listings', 'terms', 20)}"

PREPARE_TEXT = f"{LOG_TRANSFORMED_CTES}, {_build_term_ctes('logged')} {_build_feature_hashing_sql('logged', 'matches', 30)}"

LOGGED_TERM_COUNTS = f"""{LOG_TRANSFORMED_CTES}, {_build_term_ctes("logged")}
SELECT term, count(*) AS occurrences FROM terms WHERE split = 'train' GROUP BY term"""
