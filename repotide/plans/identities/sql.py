"""DuckDB SQL implementations of the identity analyses."""

from repotide.plans.sql import MONTH, ascii_lower, authored_commits

_EMAIL = ascii_lower("email")

AUTHORS_BY_EMAIL = f"""
    SELECT * FROM raw_authors
    WHERE ends_with({_EMAIL}, 'anvil.example') OR contains({_EMAIL}, 'acme')"""

AUTHOR_ALIAS_EXPANSION = f"""
    SELECT alias.* FROM ({AUTHORS_BY_EMAIL}) AS seed, raw_authors AS alias
    WHERE alias.name = seed.name"""

EXPAND_ALIASES = f"SELECT DISTINCT * FROM ({AUTHOR_ALIAS_EXPANSION})"

_LINKS = f"""
    keys AS (
        SELECT id, CASE WHEN replace(name, ' ', '') <> '' THEN name END AS name,
               CASE WHEN replace(email, ' ', '') <> '' THEN {_EMAIL} END AS email
        FROM raw_authors),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM keys a JOIN keys b USING (name)
        UNION SELECT a.id, b.id FROM keys a JOIN keys b USING (email))"""

COMPANY_ALIAS_CLOSURE = f"""
    WITH RECURSIVE {_LINKS},
    reached(id, hops, seed_id) USING KEY (id) AS (
        SELECT id, 0, id FROM ({AUTHORS_BY_EMAIL})
        UNION ALL
        SELECT other, min(hops) + 1, min(seed_id) FROM reached JOIN links USING (id)
        WHERE other NOT IN (SELECT id FROM recurring.reached) GROUP BY other)
    SELECT * FROM reached"""

AUTHOR_IDENTITY_GROUPS = f"""
    WITH RECURSIVE {_LINKS},
    reached(origin, id) AS (
        SELECT id, id FROM keys UNION SELECT origin, other FROM reached JOIN links USING (id))
    SELECT origin AS id, min(id) AS group_id, count(*) AS group_size,
           count(DISTINCT email) AS emails
    FROM reached JOIN keys USING (id) GROUP BY origin"""

COMMITTERS_BY_PERSON = f"""
    SELECT repo_id, strftime(month, '{MONTH}') AS month, count(DISTINCT raw_author) AS identities,
           count(DISTINCT person) AS persons,
           count(DISTINCT person) FILTER (month = list_min(months)) AS persons_new,
           count(DISTINCT person) FILTER (list_contains(months, (month - INTERVAL 1 MONTH)::DATE))
               AS persons_recurrent
    FROM (
        SELECT repo_id, month, raw_author, coalesce(group_id, raw_author) AS person,
               list(month) OVER (PARTITION BY repo_id, person) AS months
        FROM {authored_commits("2023-08-16")} LEFT JOIN ({AUTHOR_IDENTITY_GROUPS}) ON id = raw_author)
    GROUP BY ALL"""

COMPANY_COMMIT_SHARE = f"""
    SELECT repo_id, month, count(*) AS commits, count(*) FILTER (inside) AS company_commits,
           count(*) FILTER (inside) / count(*) AS company_share,
           count(DISTINCT raw_author) FILTER (inside) AS company_committers,
           count(DISTINCT raw_author) FILTER (NOT inside) AS other_committers
    FROM (
        SELECT DISTINCT repo_id, sha, raw_author, strftime(author_date, '{MONTH}') AS month,
               raw_author IN (SELECT id FROM ({AUTHORS_BY_EMAIL})
                              UNION SELECT id FROM ({EXPAND_ALIASES})) AS inside
        FROM commits WHERE author_date::DATE BETWEEN '2023-08-16' AND '2025-03-31')
    GROUP BY ALL"""

FREQUENT_COMMIT_DOMAINS = f"""
    SELECT domain, count(*) AS commit_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM (SELECT regexp_extract({_EMAIL}, '@([^@]*)$', 1) AS domain
          FROM commits JOIN raw_authors ON id = raw_author)
    WHERE domain <> '' GROUP BY domain QUALIFY commit_rows >= 0.005 * total_rows"""
