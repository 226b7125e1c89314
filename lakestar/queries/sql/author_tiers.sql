-- The total downloads of an author in each tier.
FROM (VALUES
    ('Tier 1 - Major', 100000000, 'infinity'::DOUBLE),
    ('Tier 2 - Notable', 10000000, 99999999),
    ('Tier 3 - Growing', 1000000, 9999999),
    ('Tier 4 - Emerging', '-infinity'::DOUBLE, 999999)
) AS tiers(author_tier, lowest, highest)
