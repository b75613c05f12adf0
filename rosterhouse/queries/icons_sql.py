"""SQL equivalents of the queries in ``queries.icons`` that do not require an HTML parser."""

TROOP_TITLES = r"""
    SELECT listing_id, (place - 1)::INT AS position, title,
           lower(regexp_replace(title, '[^\pL\pN]', '_', 'g')) AS slug,
           'https://wiki.example/wiki/' || replace(title, ' ', '_') AS page_url
    FROM (SELECT listing_id, category, generate_subscripts(categorymembers, 1) AS place,
                 unnest(categorymembers, recursive := true)
          FROM wiki_categories)
    WHERE category IN ('Category:Elixir Troops', 'Category:Dark Elixir Troops',
                       'Category:Super Troops', 'Category:Heroes')
      AND NOT regexp_matches(lower(title), '/|temporary|event|seasonal|obstacle|party|pumpkin'
                                           || '|royal ghost|santa|ice wizard|giant skeleton')"""

BINARY_OBJECT_READ = """
    SELECT sha256(url)[1] || '/' || sha256(url) || '.bin' AS object_key,
           octet_length(content) AS byte_count, sha256(content) AS sha256,
           starts_with(hex(content), '89504E470D0A1A0A') AS is_png
    FROM wiki_images WHERE octet_length(content) > 0"""
