"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id,
           octet_length(encode(coalesce(html, '')))::BIGINT AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

URL_VERDICTS = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS address FROM pages
), parts AS (
    SELECT page_id, address,
           translate(regexp_extract(address, '^[^/?#]*'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(address, '^[^/?#]*([^?#]*)', 1) AS path
    FROM addresses
), fitted AS (
    SELECT *,
           (SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict},
                           length(r.host || r.path))
            FROM rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS site,
           CASE WHEN regexp_matches(address, '(?is)/cart/.*[^a-z0-9]checkout($|[^a-z0-9])')
                    THEN '/cart/*^checkout^'
                WHEN regexp_matches(address, '(?i)/wp-login\.php($|[^a-z0-9])')
                    THEN '/wp-login.php^'
                ELSE '^' || list_filter(['viagra', 'casino', 'porn'], lambda word: list_contains(
                    regexp_extract_all(lower(address), '[a-z0-9]+'), word))[1] || '^'
           END AS pattern
    FROM parts p
)
SELECT page_id, host, path, site.rule AS rule,
       coalesce(site.verdict, CASE WHEN pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN site IS NULL THEN pattern END AS pattern
FROM fitted
"""

FILL_IN_MIDDLE = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), start, 8))::BIGINT
            FOR start IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1:low], ''), '') AS prefix,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:], ''), '') AS suffix,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""
